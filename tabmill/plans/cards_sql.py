"""DuckDB reference SQL for the credit card queries."""

from tabmill.plans.common_sql import (
    correlation,
    split_csv_fields,
    number,
    has_valid_quoting,
    whole_number,
)

_HISTORY = [
    f"{prefix}{month}"
    for prefix in ("pay_", "bill_amt", "pay_amt")
    for month in range(1, 7)
]
_COLUMNS = [
    "custid",
    "limit_bal",
    "sex",
    "education",
    "marriage",
    "age",
    *_HISTORY,
    "defaulted",
]
FEATURES = ["limit_bal", "education", "marriage", "age", *_HISTORY, "sex"]


def _parse_sex_sql(text: str) -> str:
    return f"CASE {text} WHEN 'M' THEN 1 WHEN 'F' THEN 2 ELSE {number(text)} END"


def _parse_field_sql(name: str) -> str:
    parser = {"custid": whole_number, "sex": _parse_sex_sql}.get(name, number)
    return parser(f"f[{_COLUMNS.index(name) + 1}]")


_FIRST_BAD_COLUMN = " ".join(
    f"WHEN f[{position}] IS NOT NULL AND ({_parse_field_sql(name)}) IS NULL THEN '{name}'"
    for position, name in enumerate(_COLUMNS, start=1)
    if name != "sex"
)

_VALIDATED_LINES = f"""
    SELECT *, CASE
        WHEN trim(raw_line, ' ') = '' THEN 'blank'
        WHEN NOT {has_valid_quoting(",")} THEN 'quoting'
        WHEN lower(f[1]) = 'custid' THEN 'header'
        WHEN len(f) <> 25 THEN 'field_count'
        WHEN first_bad IS NOT NULL THEN 'bad_number' END AS reason
    FROM (SELECT *, CASE {_FIRST_BAD_COLUMN} END AS first_bad
          FROM (SELECT *, {split_csv_fields(",")} AS f FROM card_lines))"""

KNOWN_ACCOUNTS = f"SELECT * REPLACE ({_parse_sex_sql('sex')} AS sex) FROM card_accounts"

PARSED_ACCOUNTS = f"""
SELECT line_id, {", ".join(f"{_parse_field_sql(name)} AS {name}" for name in _COLUMNS)}
FROM ({_VALIDATED_LINES}) WHERE reason IS NULL"""

REJECTED_LINES = f"""
SELECT line_id, file_id, line_no, reason, if(reason = 'bad_number', first_bad, NULL) AS bad_column,
    raw_line
FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL"""

REJECT_COUNTS = f"""
SELECT reason, bad_column, count(*) AS n_lines FROM ({REJECTED_LINES}) GROUP BY ALL"""


def default_rates(accounts_sql: str, group_exprs: str) -> str:
    return f"""
    SELECT *, round(defaults * 100 / total) AS per_default
    FROM (SELECT {group_exprs}, count(*) AS total,
              sum(defaulted) FILTER (isfinite(defaulted)) AS defaults
          FROM ({accounts_sql}) GROUP BY ALL)"""


MARRIAGE_AND_EDUCATION = """
    CASE marriage WHEN 1 THEN 'Single' WHEN 2 THEN 'Married' ELSE 'Others' END AS marriage_name,
    CASE education WHEN 1 THEN 'Graduate' WHEN 2 THEN 'University' WHEN 3 THEN 'High School'
        ELSE 'Others' END AS education_name"""

RATES_BY_SEX = default_rates(
    KNOWN_ACCOUNTS, "if(sex = 1, 'Male', 'Female') AS sex_name"
)

RATES_BY_MARRIAGE_EDUCATION = default_rates(KNOWN_ACCOUNTS, MARRIAGE_AND_EDUCATION)

RATES_BY_PAY_DELAY = default_rates(
    f"SELECT *, {' + '.join(f'abs(pay_{month})' for month in range(1, 7))} AS s FROM card_accounts",
    "round_even(if(isfinite(s), s, NULL) / 6, 0) AS avg_pay_dur",
)

CORRELATION_MATRIX = f"""
WITH cells AS (
    SELECT row_id, unnest({[*FEATURES, "defaulted"]}) AS name,
        unnest([{", ".join(FEATURES)}, defaulted]) AS x
    FROM (SELECT *, row_number() OVER () AS row_id FROM ({KNOWN_ACCOUNTS}))),
pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, isfinite(a.x) AND isfinite(b.x) AS complete,
        if(complete, a.x, NULL) AS x_a, if(complete, b.x, NULL) AS x_b
    FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.name <> b.name)
SELECT column_a, column_b, count(x_a) AS n, {correlation("x_a", "x_b")} AS correlation
FROM pairs GROUP BY ALL"""


def with_feature_list(accounts_sql: str) -> str:
    """Build SQL that selects accounts with all features finite and adds a ``features`` list."""
    return f"""
    SELECT *, [{", ".join(FEATURES)}] AS features FROM ({accounts_sql})
    WHERE {" AND ".join(f"isfinite({name})" for name in FEATURES)}"""


FEATURE_VECTORS = f"""
SELECT custid, defaulted::INT AS label, features,
    list_transform(features, lambda x: abs(x)) AS abs_features
FROM ({with_feature_list(KNOWN_ACCOUNTS)}) WHERE defaulted IN (0, 1)"""
