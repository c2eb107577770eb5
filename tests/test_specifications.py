"""Test that every query with reference SQL returns the same rows as DuckDB."""

import pytest

from tests.specifications import REFERENCE_QUERIES
from tests.support import assert_rows, collect_tuples, run_sql

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_QUERIES, ids=lambda query: query.__name__
)


def assert_matches_specification(spark, query, data_dir):
    actual = query(spark, str(data_dir)).toArrow()
    expected = run_sql(data_dir, REFERENCE_QUERIES[query])
    assert actual.column_names == expected.column_names
    assert expected.num_rows > 0
    assert_rows(actual, collect_tuples(expected))


@parametrize_queries
def test_matches_reference_on_sample_tables(spark, data_dir, query):
    assert_matches_specification(spark, query, data_dir)


@parametrize_queries
def test_matches_reference_on_edge_case_rows(spark, odd_dir, query):
    assert_matches_specification(spark, query, odd_dir)
