"""Deterministic, hash-based train/test splits and cross-validation folds.

``randomSplit`` samples by row position, so its result depends on the file layout and can change
when a task is retried. These functions assign each row by hashing its ID columns with a seed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.operators.copies import with_row_hash
from tabmill.storage import store

TRAIN = "train"
TEST = "test"
DEFAULT_SEED = 42


def hash_to_uniform(id_cols: Sequence[str], seed: int) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the ID columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *id_cols), 11) / 2.0**53


def assign_split(
    id_cols: Sequence[str], train_share: float, seed: int = DEFAULT_SEED
) -> Column:
    """Assign each row to ``train`` or ``test``. Rows with the same ID get the same split."""
    if not 0 <= train_share <= 1:
        raise ValueError(f"train share {train_share} is not between 0 and 1")
    return F.when(hash_to_uniform(id_cols, seed) < train_share, TRAIN).otherwise(TEST)


def assign_fold(
    id_cols: Sequence[str], n_folds: int, seed: int = DEFAULT_SEED
) -> Column:
    """Assign rows to folds of approximately equal size, numbered from 0."""
    return F.floor(hash_to_uniform(id_cols, seed) * n_folds).cast("int")


def filter_train_rows(df: DataFrame, split_col: str = "split") -> DataFrame:
    return df.where(F.col(split_col) == TRAIN)


def filter_test_rows(df: DataFrame, split_col: str = "split") -> DataFrame:
    return df.where(F.col(split_col) == TEST)


def count_split_rows(df: DataFrame) -> DataFrame:
    """Return a single row with the counts ``n_rows``, ``n_train`` and ``n_test``."""
    return df.agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("split") == TRAIN).alias("n_train"),
        F.count_if(F.col("split") == TEST).alias("n_test"),
    )


def split_keyless(
    df: DataFrame, train_share: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``split`` column to a table with no primary key and store the result.

    Row hashes are dropped first: they do not compress and would dominate a narrow table's size.
    """
    hashed = with_row_hash(df, "_row")
    return store(
        hashed.withColumn("split", assign_split(["_row"], train_share, seed)).drop(
            "_row"
        )
    )


def write_split(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitions ``path/split=train`` and ``path/split=test`` and read them back."""
    df.write.partitionBy("split").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
