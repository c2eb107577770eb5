"""Model fitting and scoring with DataFrame inputs and outputs."""
