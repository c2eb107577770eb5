"""Per-group distribution drift relative to a baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.functions.numbers import is_finite
from tabmill.functions.vectors import to_array
from tabmill.operators.ranking import with_running_totals
from tabmill.operators.skew import LookupTable
from tabmill.storage import materialize, store


def _compute_value_counts(
    df: DataFrame, columns: Sequence[str], *by: Column
) -> DataFrame:
    """Count occurrences of each finite ``value`` per column index (``number``) and ``by`` group."""
    long_df = df.select(*by, F.posexplode(to_array(columns)).alias("number", "value"))
    return store(
        long_df.where(is_finite(F.col("value"))).groupBy(long_df.columns).count()
    )


def _compute_baseline_stats(counts_df: DataFrame) -> DataFrame:
    """Return ``n_baseline``, ``baseline_mean`` and ``deviation`` (null if constant) per column."""
    weight = F.col("count")
    mean = F.sum(weight * F.col("value")) / F.sum(weight)
    means_df = counts_df.groupBy("number").agg(mean.alias("mean"))
    sum_squares = F.sum(weight * (F.col("value") - F.col("mean")) ** 2)
    return (
        counts_df.join(F.broadcast(means_df), "number")
        .groupBy("number", F.col("mean").alias("baseline_mean"))
        .agg(
            F.sum(weight).alias("n_baseline"),
            F.when(F.count("*") > 1, F.sqrt(sum_squares / (F.sum(weight) - 1))).alias(
                "deviation"
            ),
        )
    )


def _with_baseline_ranks(
    counts_df: DataFrame, baseline_counts_df: DataFrame
) -> DataFrame:
    """Add cumulative baseline counts ``below`` (exclusive) and ``up_to`` (inclusive) each value.

    Both include all baseline values from preceding columns. Each baseline row is duplicated to
    sort before and after equal group values, so a single sort produces both counts.
    """
    duplicated_df = baseline_counts_df.withColumn("turn", F.explode(F.lit([0, 2])))
    combined_df = counts_df.withColumn("turn", F.lit(1)).unionByName(
        duplicated_df, allowMissingColumns=True
    )
    totals = {
        "up_to": F.expr("if(turn = 0, count, 0)"),
        "below": F.expr("if(turn = 2, count, 0)"),
    }
    return with_running_totals(
        combined_df, ["number", "value", "turn", "group"], totals
    ).where("turn = 1")


def compute_drift_by_group(
    baseline_df: DataFrame, df: DataFrame, by: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``n``, ``n_baseline``, ``mean_shift`` and ``distance`` per group and ``feature``.

    Only finite values are used. The mean shift is measured in baseline standard deviations, and
    the distance is the exact Kolmogorov-Smirnov statistic. Both are null when undefined. Group keys
    must not be null. Value counts are accumulated over range partitions, so no single task has to
    sort an entire group or column.
    """
    baseline_counts_df = _compute_value_counts(baseline_df, columns)
    counts_df = _compute_value_counts(df, columns, df[by].alias("group"))
    stats = {
        row.number: row for row in _compute_baseline_stats(baseline_counts_df).collect()
    }

    def lookup_by_feature(values: list, data_type: str) -> Column:
        return F.lit(values).cast(f"array<{data_type}>")[F.col("number")]

    def get_baseline_stat(name: str) -> list:
        return [stats[i][name] if i in stats else None for i in range(len(columns))]

    sample_sizes = [size or 0 for size in get_baseline_stat("n_baseline")]
    n_baseline = lookup_by_feature(sample_sizes, "bigint")
    baseline_offset = lookup_by_feature(
        [sum(sample_sizes[:i]) for i in range(len(sample_sizes))], "bigint"
    )

    keys, weight = ["group", "number"], F.col("count")
    ranked_df = _with_baseline_ranks(counts_df, baseline_counts_df)
    cumulative_df = store(
        with_running_totals(ranked_df, [*keys, "value"], {"own_below": weight})
    )
    group_aggs = F.sum(weight).alias("n"), F.min("own_below").alias("start")
    group_stats_df = materialize(cumulative_df.groupBy(keys).agg(*group_aggs))

    def cdf_diff(group_rank: Column, baseline_col: str) -> Column:
        group_cdf = (group_rank - F.col("start")) / F.col("n")
        return F.abs(
            group_cdf - F.try_divide(F.col(baseline_col) - baseline_offset, n_baseline)
        )

    max_diff = F.greatest(
        cdf_diff(F.col("own_below"), "below"),
        cdf_diff(F.col("own_below") + weight, "up_to"),
    )
    metrics_df = (
        LookupTable.of_stored(group_stats_df, keys)
        .attach(cumulative_df, loads=group_stats_df)
        .groupBy(*keys, "n")
        .agg(
            F.max(max_diff).alias("distance"),
            F.sum(weight * F.col("value")).alias("total"),
        )
    )
    shift = F.col("total") / F.col("n") - lookup_by_feature(
        get_baseline_stat("baseline_mean"), "double"
    )
    features = F.posexplode(F.lit(list(columns))).alias("number", "feature")
    group_features_df = (
        df.select(df[by].alias("group")).distinct().select("group", features)
    )
    return group_features_df.join(metrics_df, keys, "left").select(
        F.col("group").alias(by),
        "feature",
        F.zeroifnull("n").alias("n"),
        n_baseline.alias("n_baseline"),
        F.try_divide(
            shift, lookup_by_feature(get_baseline_stat("deviation"), "double")
        ).alias("mean_shift"),
        "distance",
    )
