"""Helpers for iterative training: deterministic input partitioning and concurrent fits."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_FITS = 8

ROWS_PER_PARTITION = 500_000

# For parallelism, small inputs are still split into up to 8 partitions, each at least 2% full.
SMALL_PARTITIONS = 8
MIN_FILL_RATIO = 0.02


def partition_count(n_rows: int, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """Derive the partition count from the data alone, so models don't depend on cluster size."""
    full_partitions = n_rows / rows_per_partition
    small_partitions = min(SMALL_PARTITIONS, full_partitions / MIN_FILL_RATIO)
    return math.ceil(max(1, small_partitions, full_partitions))


def repartition_deterministically(
    df: DataFrame, key_cols: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition and sort within partitions by ``key_cols``. Only identical rows may share a key.

    MLlib samples by partition and row position. Seeded fits and recomputed partitions are
    therefore only reproducible if the row layout is independent of the input files and the
    cluster size.
    """
    return df.repartition(partition_count(n_rows), *key_cols).sortWithinPartitions(
        *key_cols
    )


def run_concurrently(
    spark: SparkSession, fit_fns: Iterable[Callable[[], object]]
) -> list:
    """Run independent fits in a thread pool, so one can use the cores while another waits."""
    with ThreadPoolExecutor(MAX_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_fn)) for fit_fn in fit_fns
        ]
        return [future.result() for future in futures]
