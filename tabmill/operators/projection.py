"""Projection helpers for avoiding repeated expression evaluation and stacking columns into rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_with_pushdown_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Like ``df.select``, but block predicate pushdown so expensive columns are evaluated once.

    Spark pushes a filter below a plain projection by inlining the projected expressions, so
    parsing would run once per reference. A single-row generator keeps the filter above it.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def with_column_pushdown_barrier(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add a column, blocking pushdown on that column only; see `select_with_pushdown_barrier`."""
    return df.withColumn(name, F.explode(F.array(column)))


def stack(key_col: str, rows: Mapping[str, Mapping[str, Column]]) -> Column:
    """Return a generator emitting one row per entry: its name in ``key_col``, then its columns."""
    structs = [
        F.struct(
            F.lit(name).alias(key_col),
            *(value.alias(field) for field, value in row.items())
        )
        for name, row in rows.items()
    ]
    return F.inline(F.array(*structs))
