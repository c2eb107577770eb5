"""Pearson correlation and co-moments, over the rows where both values are finite."""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabmill.arrays import to_matrix
from tabmill.functions.vectors import all_finite, to_array
from tabmill.operators.projection import select_with_pushdown_barrier


def _pearson(cross: Column, spread_a: Column, spread_b: Column) -> Column:
    return F.try_divide(cross, F.sqrt(spread_a) * F.sqrt(spread_b))


def _create_single_row_df(beside: DataFrame, *expressions: str) -> DataFrame:
    return beside.sparkSession.range(1, numPartitions=1).selectExpr(*expressions)


def compute_label_correlations(
    df: DataFrame, label: str, features: Sequence[str]
) -> DataFrame:
    """Correlate the label with every feature in one scan: ``feature``, ``n``, ``correlation``.

    The correlation is null if either side is constant, where ``corr`` would raise an error.
    """
    values = select_with_pushdown_barrier(
        df,
        F.col(label).cast("double").alias("y"),
        F.array(*features).cast("array<double>").alias("xs"),
    )
    # One all-null row makes every feature appear, even if it has no usable row.
    padding = _create_single_row_df(
        df, "double(NULL)", f"array_repeat(double(NULL), {len(features)})"
    )
    cells = values.union(padding).select(
        "y", F.posexplode_outer("xs").alias("place", "x")
    )
    x, y = (F.when(all_finite(["x", "y"]), F.col(side)) for side in "xy")
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = F.when(
        both_vary, _pearson(F.covar_pop(x, y), F.var_pop(x), F.var_pop(y))
    )
    return (
        cells.groupBy("place")
        .agg(F.count(x).alias("n"), correlation.alias("correlation"))
        .select(
            F.lit(list(features))[F.col("place")].alias("feature"), "n", "correlation"
        )
    )


class _PairMoments(NamedTuple):
    """Square matrices. Entry (a, b) describes column a over the rows where a and b are finite."""

    n: np.ndarray
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    squares: np.ndarray
    cross: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Self:
        values = np.ascontiguousarray(to_matrix(batch[0]).T)
        finite = np.isfinite(values)
        present = finite.astype(float)
        n = present @ present.T

        # Working around the batch's own means keeps large values from cancelling.
        shift = (values.sum(axis=1, where=finite) / np.maximum(n.diagonal(), 1))[
            :, None
        ]
        centred = np.where(finite, values - shift, 0.0)
        offset = centred @ present.T / np.maximum(n, 1)
        return cls(
            n=n,
            mean=shift + offset,
            low=_pairwise_min(values, finite),
            high=-_pairwise_min(-values, finite),
            squares=centred**2 @ present.T - n * offset**2,
            cross=centred @ centred.T - n * offset * offset.T,
        )

    def merge(self, other: Self) -> Self:
        """Combine two sets of rows with the pairwise update of Chan, Golub and LeVeque."""
        n = self.n + other.n
        other_share = other.n / np.maximum(n, 1)
        gap = other.mean - self.mean
        return _PairMoments(
            n=n,
            mean=self.mean + gap * other_share,
            low=np.minimum(self.low, other.low),
            high=np.maximum(self.high, other.high),
            squares=self.squares + other.squares + self.n * other_share * gap**2,
            cross=self.cross + other.cross + self.n * other_share * gap * gap.T,
        )


def _pairwise_min(values: np.ndarray, finite: np.ndarray) -> np.ndarray:
    """Complete rows count for every pair alike, so only the others are looked at pair by pair."""
    complete = finite.all(axis=0)
    shared = values.min(axis=1, where=complete, initial=np.inf)
    values, finite = values[:, ~complete], finite[:, ~complete]
    rest = [
        values.min(axis=1, where=finite & partner, initial=np.inf) for partner in finite
    ]
    return np.minimum(shared, rest).T


_PER_COLUMN_STATS = ("mean", "low", "high", "squares")
_PARTIAL_SCHEMA = "a bigint, b bigint, n double, cross double, " + ", ".join(
    f"{name}_a double, {name}_b double" for name in _PER_COLUMN_STATS
)


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    summaries = map(_PairMoments.of, batches)
    first = next(summaries, None)
    if first is None:
        return
    total = reduce(_PairMoments.merge, summaries, first)
    a, b = np.triu_indices(len(total.n))
    columns = {"a": a, "b": b, "n": total.n[a, b], "cross": total.cross[a, b]}
    for name in _PER_COLUMN_STATS:
        matrix = getattr(total, name)
        columns |= {f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]}
    yield pa.record_batch(columns)


def compute_co_moments(df: DataFrame, vector: Column, width: int) -> DataFrame:
    """Second moments of every pair of an array's elements, by their places ``a <= b``, in one scan.

    Returns ``n``, ``mean_a``, the summed squared deviations ``squares_a`` and ``squares_b``
    (exactly 0 for a constant) and the summed products of deviations ``cross``. Hundreds of pairs
    are too many aggregates for generated code, so each task sums up its partition with matrix
    products and only those summaries are shuffled.
    """
    values = df.select(vector.cast("array<double>"))
    # One all-null row makes every pair appear, even for an empty table.
    padding = _create_single_row_df(df, f"array_repeat(double(NULL), {width})")
    partials = values.union(padding).mapInArrow(
        _compute_partition_moments, _PARTIAL_SCHEMA
    )

    n, pair = F.col("n"), Window.partitionBy("a", "b")
    gap = {side: F.col(f"mean_{side}") - F.col(f"grand_{side}") for side in "ab"}

    def grand_mean(side: str) -> Column:
        return F.try_divide(
            F.sum(n * F.col(f"mean_{side}")).over(pair), F.sum(n).over(pair)
        )

    def squares(side: str) -> Column:
        total = F.sum(F.col(f"squares_{side}") + n * gap[side] * gap[side])
        return F.when(F.min(f"low_{side}") < F.max(f"high_{side}"), total).otherwise(
            0.0
        )

    return (
        partials.withColumns({"grand_a": grand_mean("a"), "grand_b": grand_mean("b")})
        .groupBy("a", "b")
        .agg(
            F.sum(n).cast("bigint").alias("n"),
            F.max("grand_a").alias("mean_a"),
            squares("a").alias("squares_a"),
            squares("b").alias("squares_b"),
            F.sum(F.col("cross") + n * gap["a"] * gap["b"]).alias("cross"),
        )
    )


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``n`` and ``correlation`` for every ordered pair ``column_a``, ``column_b``."""
    names = F.lit(list(columns))
    both_orders = F.expr(
        "inline(array(struct(a AS i, b AS j), struct(b AS i, a AS j)))"
    )
    correlation = _pearson(F.col("cross"), F.col("squares_a"), F.col("squares_b"))
    return (
        compute_co_moments(df, to_array(columns), len(columns))
        .where("a < b")
        .select(both_orders, "n", correlation.alias("correlation"))
        .select(
            names[F.col("i")].alias("column_a"),
            names[F.col("j")].alias("column_b"),
            "n",
            "correlation",
        )
    )
