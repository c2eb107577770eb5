"""DuckDB reference SQL for the upload ingestion queries."""

from tabmill.plans.common_sql import (
    split_csv_fields,
    number,
    text_bayes_predictions,
    union_all,
    has_valid_quoting,
    whole_number,
)
from tabmill.plans.messages_sql import SPAM_MODEL

# Expected column names for the feeds that have a header.
_FUEL_NUMBERS = (
    "mpg cylinders displacement horsepower weight acceleration modelyear".split()
)
_HEADERS = {
    "car": "make fueltype aspire doors body drive cylinders hp rpm mpg-city mpg-hwy price".split(),
    "fuel": [*_FUEL_NUMBERS, "name"],
    "campaign": "age marital education default balance loan y note".split(),
}


def _get_separator(feed: str) -> str:
    return ";" if feed == "campaign" else ","


def _records_sql(feed: str) -> str:
    separator = _get_separator(feed)
    return f"""(
        SELECT line_id, file_id, line_no, {split_csv_fields(separator)} AS f FROM upload_lines
        WHERE feed = '{feed}' AND trim(raw_line, ' ') <> '' AND {has_valid_quoting(separator)})"""


def _header_names_sql(feed: str) -> str:
    separator = _get_separator(feed)
    return f"""(
        SELECT DISTINCT file_id,
            list_transform({split_csv_fields(separator)}, lambda x: coalesce(lower(x), '')) AS names
        FROM upload_lines
        WHERE feed = '{feed}' AND line_no = 1 AND {has_valid_quoting(separator)})"""


def _columns_by_header_sql(feed: str) -> str:
    """Build a subquery selecting ``line_id`` and a string column per expected header name."""
    columns = (
        f"""f[list_position(names, '{name}')] AS "{name}" """ for name in _HEADERS[feed]
    )
    return f"""(
        SELECT line_id, {", ".join(columns)}
        FROM {_records_sql(feed)} JOIN {_header_names_sql(feed)} USING (file_id) WHERE line_no <> 1)"""


HEADER_AUDIT = union_all(
    f"""SELECT feed, file_id, n_lines, names IS NOT NULL AS is_readable,
        if(is_readable, list_filter({expected}, lambda x: x NOT IN names), NULL) AS missing,
        list_filter(names, lambda x, i: x NOT IN {expected} AND list_position(names, x) = i)
            AS surplus
    FROM (SELECT feed, file_id, count(*) FILTER (line_no <> 1) AS n_lines
          FROM upload_lines WHERE feed = '{feed}' GROUP BY ALL)
    LEFT JOIN {_header_names_sql(feed)} USING (file_id)"""
    for feed, expected in _HEADERS.items()
)

CARS = f"""
SELECT * RENAME ("mpg-city" AS mpg_city, "mpg-hwy" AS mpg_hwy) FROM {_columns_by_header_sql("car")}"""

_BAD_FUEL_CELLS = " + ".join(
    f"if(t.{name} <> '?' AND ({number(f't.{name}')}) IS NULL, 1, 0)"
    for name in _FUEL_NUMBERS
)

FUEL_TESTS = f"""
SELECT line_id, {", ".join(f"{number(name)} AS {name}" for name in _FUEL_NUMBERS)},
    nullif(name, '?') AS car_name, {_BAD_FUEL_CELLS} AS bad_cells
FROM {_columns_by_header_sql("fuel")} t"""

FUEL_TESTS_BY_POSITION = f"""
SELECT line_id,
    {", ".join(f"{number(f'f[{n}]')} AS {name}" for n, name in enumerate(_FUEL_NUMBERS, 1))},
    nullif(f[8], '?') AS car_name, coalesce(names = {_HEADERS["fuel"]}, false) AS header_matches
FROM {_records_sql("fuel")} LEFT JOIN {_header_names_sql("fuel")} USING (file_id) WHERE line_no <> 1"""

CAMPAIGN_CONTACTS = f"""
SELECT line_id, {number("age")} AS age, marital, education, "default" AS in_default,
    {number("balance")} AS balance, loan, y, note
FROM {_columns_by_header_sql("campaign")}"""

MESSAGES = f"""
SELECT line_id, if(f[1] = 'spam', 1, 0) AS label, f[2] AS message, len(f) > 2 AS was_cut
FROM {_records_sql("sms")}"""

RATINGS = f"""
SELECT line_id, {whole_number("f[1]")} AS user_id, {whole_number("f[2]")} AS item_id,
    {number("f[3]")} AS rating
FROM {_records_sql("rating")}"""

SCORED_MESSAGES = f"""
WITH {SPAM_MODEL}, uploaded AS ({MESSAGES})
SELECT line_id, label, prediction
FROM uploaded JOIN ({text_bayes_predictions("SELECT message AS text FROM uploaded")})
    ON message IS NOT DISTINCT FROM text"""

CUSTOMERS = f"""
SELECT line_id, record ->> 'name' AS name, record ->> 'gender' AS gender,
    {whole_number("(record ->> 'deptid')")} AS deptid, {whole_number("(record ->> 'age')")} AS age,
    {number("(record ->> 'salary')")} AS salary
FROM (SELECT line_id, TRY_CAST(raw_line AS JSON) AS record FROM customer_lines)
WHERE json_type(record) = 'OBJECT'"""
