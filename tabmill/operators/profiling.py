"""Column profiling. Each operator scans its input once, regardless of the number of columns."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tabmill.functions.numbers import is_finite, parse_double
from tabmill.operators.projection import select_with_pushdown_barrier, stack

MISSING_VALUE_TOKENS = ("", "?")

# Limits the quantile sketch's rank error to 1/1000 of the row count.
QUANTILE_ACCURACY = 1000


def get_numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def _describe(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row of aggregates per ``column_name``, even for empty input."""
    return df.agg(
        stack("column_name", {column: build_aggs(column) for column in columns})
    )


def profile_schema(df: DataFrame) -> DataFrame:
    """Return each column's one-based ``ordinal``, ``data_type``, ``n_rows`` and ``n_nulls``."""
    rows_sql = ", ".join(
        f"(r'{name}', {ordinal}, r'{data_type}', count(1), count(1) - count(`{name}`))"
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    profile_df = df.selectExpr(f"inline(array({rows_sql}))")
    return profile_df.toDF("column_name", "ordinal", "data_type", "n_rows", "n_nulls")


def audit_numeric_casts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the numeric, missing and unparseable values in each string column."""
    parsed_df = select_with_pushdown_barrier(
        df,
        *(parse_double(F.col(column)).alias(column) for column in columns),
        *(
            F.coalesce(F.trim(column).isin(*MISSING_VALUE_TOKENS), F.lit(True)).alias(
                f"_missing_{column}"
            )
            for column in columns
        ),
    )

    def build_audit_aggs(column: str) -> dict[str, Column]:
        n_numbers = F.count(column)
        n_missing = F.count_if(f"_missing_{column}")
        return {
            "n_numbers": n_numbers,
            "n_missing": n_missing,
            "n_invalid": F.count(F.lit(1)) - n_numbers - n_missing,
            "min_value": F.min(column),
            "max_value": F.max(column),
        }

    return _describe(parsed_df, columns, build_audit_aggs)


def compute_column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``mean`` and sample ``stddev`` over each column's non-null values.

    Constant columns are detected by min and max, since rounding can yield a tiny nonzero stddev.
    """

    def build_moment_aggs(column: str) -> dict[str, Column]:
        varies = (F.min(column) < F.max(column)).cast("double")
        return {
            "n": F.count(column),
            "mean": F.avg(column),
            "stddev": F.stddev(column) * varies,
        }

    return _describe(
        select_with_pushdown_barrier(df, *columns), columns, build_moment_aggs
    )


def compute_quantile_cuts(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> DataFrame:
    """Compute approximate equal-frequency bin edges from each column's finite values.

    Returns ``column_name``, ``cut_no`` (one-based), ``n`` and ``cut_value``.
    """
    long_df = df.unpivot([], list(columns), "column_name", "value").where(
        is_finite(F.col("value"))
    )
    probabilities = [cut_no / n_bins for cut_no in range(1, n_bins)]
    quantiles_df = long_df.groupBy("column_name").agg(
        F.count("*").alias("n"),
        F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias("cuts"),
    )
    cuts_df = quantiles_df.select(
        "column_name", "n", F.posexplode("cuts").alias("place", "cut_value")
    )
    return cuts_df.select(
        "column_name", (F.col("place") + 1).alias("cut_no"), "n", "cut_value"
    )
