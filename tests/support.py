"""Shared test helpers."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
import numpy as np
import pytest

from tabmill.sources.tables import create_small_df

LINE_SCHEMA = "line_id bigint, file_id bigint, line_no bigint, raw_line string"


def run_sql(data_dir, sql):
    """Run DuckDB SQL against the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    if isinstance(value, list | tuple):
        return (1, [_sort_key(element) for element in value])
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 6))
    return (0, 0) if value is None else (1, value)


def _values_match(actual, expected):
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return actual == expected


def collect_tuples(table):
    """Return the rows of an Arrow table or DataFrame as tuples."""
    if hasattr(table, "toArrow"):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(actual, expected):
    """Assert that a DataFrame has the expected rows, in any order and within float tolerance."""
    actual, expected = (
        sorted(rows, key=_sort_key) for rows in (collect_tuples(actual), expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate an expression over a ``value`` column and return the results in input order."""
    df = create_small_df(
        spark, enumerate(values), f"place int, value {data_type}"
    ).repartition(2)
    return [
        result for _, result in sorted(collect_tuples(df.select("place", expression)))
    ]


def build_line_rows(*files):
    """Build rows matching `LINE_SCHEMA` from one list of lines per file."""
    return [
        (100 * file_id + line_no, file_id, line_no, line)
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(lines, start=1)
    ]


def get_query_plan(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def assert_proportion(mask, expected):
    assert np.mean(mask) == pytest.approx(expected, abs=0.01 + 2 / math.sqrt(len(mask)))


def accuracy(pdf, prediction_col="prediction"):
    return (pdf["label"] == pdf[prediction_col]).mean()


def majority_class_fraction(pdf):
    return pdf["label"].value_counts(normalize=True).max()
