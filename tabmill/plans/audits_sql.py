"""DuckDB reference SQL for the input audits."""

from tabmill.plans.audits import BATCH_INPUTS, NUMERIC_TEXT_COLUMNS
from tabmill.plans.common_sql import number, union_all

SCHEMA_PROFILE = union_all(
    f"""SELECT '{table}' AS table_name, name AS column_name, (cid + 1)::INT AS ordinal,
        replace(lower(type), 'varchar', 'string') AS data_type,
        (SELECT count(*) FROM {table}) AS n_rows, (SELECT count(*) FROM {table}) - filled AS n_nulls
    FROM pragma_table_info('{table}')
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME name VALUE filled)
        USING (name)""" for table in BATCH_INPUTS
)

CAST_AUDIT = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(x) AS n_numbers,
        count(*) FILTER (coalesce(trim(cell, ' '), '') IN ('', '?')) AS n_missing,
        count(*) - n_numbers - n_missing AS n_invalid, min(x) AS min_value, max(x) AS max_value
    FROM (SELECT {column} AS cell, {number(column)} AS x FROM {table})"""
    for table, columns in NUMERIC_TEXT_COLUMNS.items()
    for column in columns
)
