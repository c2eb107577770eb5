"""Count duplicate rows and assign them identifiers in tables without a primary key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmill.operators.skew import repartition_for_compute
from tabmill.storage import materialize, store

DUPLICATES_PER_CHUNK = 20_000


def compute_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Materialize the distinct values of ``columns`` with their row counts as ``weight``.

    Encoded, binned or rounded features reduce to a few rows regardless of table size, and a model
    that supports sample weights produces the same fit from them.
    """
    return materialize(df.groupBy(*columns).agg(F.count("*").alias("weight")))


def with_duplicate_index(df: DataFrame, output_col: str) -> DataFrame:
    """Add a zero-based index within each group of duplicate rows.

    Duplicates are counted before the shuffle and exploded after it, with large groups split across
    multiple tasks.
    """
    chunk_size = DUPLICATES_PER_CHUNK
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    overflow_offsets = F.explode(
        F.expr(f"sequence({chunk_size}L, _copies - 1, {chunk_size})")
    )
    overflow_df = counts_df.where(F.col("_copies") > chunk_size).withColumn(
        "_first", overflow_offsets
    )
    chunks_df = counts_df.withColumn("_first", F.lit(0)).union(
        repartition_for_compute(overflow_df, *df.columns, "_first")
    )
    indices = F.expr(f"sequence(_first, least(_first + {chunk_size}, _copies) - 1)")
    return chunks_df.select(*df.columns, F.explode(indices).alias(output_col))


def with_row_hash(df: DataFrame, output_col: str) -> DataFrame:
    """Add a deterministic row hash for sampling and partitioning a table without a primary key.

    The hash covers the row's values and its duplicate index, so it is independent of row order,
    file layout and other rows in the table.
    """
    indexed_df = with_duplicate_index(df, "_copy")
    return indexed_df.select(
        *df.columns, F.xxhash64(*indexed_df.columns).alias(output_col)
    )


def materialize_with_row_hash(df: DataFrame, output_col: str) -> DataFrame:
    """Apply `with_row_hash` to a table without a primary key and store the result."""
    return store(with_row_hash(df, output_col))
