"""DuckDB reference queries for the final results of the card streaming jobs."""

from tabmill.plans.card_models_sql import SCORED_DELIVERY
from tabmill.plans.cards_sql import (
    PARSED_ACCOUNTS,
    MARRIAGE_AND_EDUCATION,
    default_rates,
)

DEFAULT_RATES = default_rates(PARSED_ACCOUNTS, MARRIAGE_AND_EDUCATION)

DEFAULT_SCORES = f"SELECT line_id, custid, prediction FROM ({SCORED_DELIVERY})"
