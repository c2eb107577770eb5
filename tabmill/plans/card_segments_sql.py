"""DuckDB reference SQL for the cardholder demographics."""

from tabmill.plans.cards_sql import KNOWN_ACCOUNTS
from tabmill.plans.common_sql import z_score

_DEMOGRAPHICS = ("sex", "education", "marriage", "age_range")

SCALED_DEMOGRAPHICS = f"""
SELECT custid, [{", ".join(_DEMOGRAPHICS)}] AS features,
    [{", ".join(map(z_score, _DEMOGRAPHICS))}] AS scaled_features
FROM (SELECT *, round_even(age / 10, 0) * 10 AS age_range FROM ({KNOWN_ACCOUNTS})
      WHERE isfinite(sex) AND isfinite(education) AND isfinite(marriage) AND isfinite(age))"""
