"""DuckDB reference SQL for the campaign queries."""

from tabmill.plans.common_sql import flag, label_correlations, number

_FEATURES = {
    "age": number("age"),
    "single": flag("marital = 'single'"),
    "married": flag("marital = 'married'"),
    "divorced": flag("marital = 'divorced'"),
    "edu_primary": flag("education = 'primary'"),
    "edu_secondary": flag("education = 'secondary'"),
    "edu_tertiary": flag("education = 'tertiary'"),
    "no_default": flag("in_default = 'no'"),
    "no_balance": flag("balance = 'no'"),
    "no_loan": flag("loan = 'no'"),
}

ENCODED_CONTACTS = f"""
SELECT contact_id, {flag("y = 'no'")} AS outcome,
    {", ".join(f"{value} AS {name}" for name, value in _FEATURES.items())}
FROM campaign_contacts"""

REFUSAL_CORRELATIONS = f"""
WITH encoded AS ({ENCODED_CONTACTS})
{label_correlations("encoded", "outcome", _FEATURES)}"""
