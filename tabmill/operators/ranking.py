"""Row numbers and running totals without a single-partition window."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabmill.storage import materialize

# monotonically_increasing_id() stores the row index in these low bits and the partition ID above.
ROW_BITS = 33


def rank_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers ordered by ``order_by``, which should have no ties.

    Each range partition is numbered independently, and only partition sizes are collected. The
    partitions are materialized first because their boundaries are sampled and could change on
    recomputation. This also makes the result cheap to reuse.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", ROW_BITS).cast("int")
    sizes = dict(partitioned_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = F.lit(np.fromiter(offsets, np.int64))[partition_id]
    return partitioned_df.withColumn(
        output_col, offset + F.col("_id") % 2**ROW_BITS
    ).drop("_id")


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add a running total for each named expression in ``totals``, excluding the current row.

    Like `rank_rows`, this materializes range partitions. It collects one row of sums per partition.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    sums_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(totals[name]).alias(name) for name in totals)
    )
    partition_sums = {row["_range"]: row.asDict() for row in sums_df.collect()}
    n_partitions = max(partition_sums, default=0) + 1
    window = Window.partitionBy("_range").orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)

    def running_total(name: str) -> Column:
        sums = (partition_sums.get(i, {}).get(name) or 0 for i in range(n_partitions))
        offset = F.lit(np.array(list(accumulate(sums, initial=0))))[F.col("_range")]
        return offset + F.coalesce(F.sum(totals[name]).over(preceding_window), F.lit(0))

    repartitioned_df = partitioned_df.repartitionById(n_partitions, "_range")
    return repartitioned_df.withColumns(
        {name: running_total(name) for name in totals}
    ).drop("_range")
