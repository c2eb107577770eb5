"""Command-line entry points: ``python -m tabmill.jobs.<name> --help``."""
