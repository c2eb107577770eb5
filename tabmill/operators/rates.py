"""Event rates by group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.functions.numbers import finite_or_null


def compute_event_rates(
    df: DataFrame, group_cols: Sequence[Column | str], flag_col: str
) -> DataFrame:
    """Compute ``total`` rows, ``events`` (sum of finite flags) and rounded ``percent`` per group.

    Also supports streaming DataFrames. Partial aggregation keeps large groups from causing skew.
    """
    counts = df.groupBy(*group_cols).agg(
        F.count("*").alias("total"),
        F.sum(finite_or_null(F.col(flag_col))).alias("events"),
    )
    return counts.withColumn("percent", F.round(F.col("events") * 100 / F.col("total")))
