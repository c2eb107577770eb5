"""Ordinary least squares with an intercept, for a whole table or per group.

One aggregation computes the sufficient statistics for both the fit and its errors: the count,
means and scatter matrix (the summed products of deviations). Any number of models therefore takes
one scan, and a heavily skewed group is still aggregated in parallel across all tasks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tabmill.arrays import to_matrix
from tabmill.functions.vectors import dot
from tabmill.operators.skew import get_shuffle_partitions
from tabmill.operators.splitting import TRAIN
from tabmill.storage import materialize

# Eigenvalues of the feature correlation matrix at or below this threshold are treated as zero.
RANK_TOLERANCE = 1e-11


def _aggregate_moments(
    grouped: GroupedData, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate each group's count, means and the upper triangle of its scatter matrix.

    A constant column is detected by its min and max, and gets its exact mean and zero scatter.
    """

    def scatter_sql(a: str, b: str) -> str:
        both_vary = f"min(`{a}`) < max(`{a}`) AND min(`{b}`) < max(`{b}`)"
        return f"if({both_vary}, covar_pop(`{a}`, `{b}`) * count(1), 0)"

    def mean_sql(a: str) -> str:
        return f"coalesce(if(min(`{a}`) < max(`{a}`), avg(`{a}`), min(`{a}`)), 0)"

    means = ", ".join(map(mean_sql, columns))
    triangle = ", ".join(
        scatter_sql(a, b) for a, b in combinations_with_replacement(columns, 2)
    )
    return grouped.agg(
        F.count("*").alias("n"),
        F.expr(f"array({means})").alias("means"),
        F.expr(f"array({triangle})").alias("scatter"),
        *extra_aggs,
    )


class _Fits(NamedTuple):
    intercepts: np.ndarray
    coefficients: np.ndarray
    is_unique: np.ndarray


class _Moments(NamedTuple):
    """The moments of a batch of groups. The label is the last column."""

    n: np.ndarray
    means: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> Self:
        means = to_matrix(batch["means"])
        i, j = np.triu_indices(means.shape[1])
        scatter = np.empty((*means.shape, means.shape[1]))
        scatter[:, i, j] = scatter[:, j, i] = to_matrix(batch["scatter"])
        return cls(batch["n"].to_numpy().astype(float), means, scatter)

    @classmethod
    def of_no_rows(cls, n_columns: int) -> Self:
        return cls(
            np.zeros(1), np.zeros((1, n_columns)), np.zeros((1, n_columns, n_columns))
        )

    def take(self, indexer: np.ndarray | slice) -> Self:
        return _Moments(*(values[indexer] for values in self))

    def merged(self, other: Self) -> Self:
        """Merge each group's moments with those of the corresponding group in ``other``."""
        n = self.n + other.n
        delta = other.means - self.means
        weight = other.n / np.maximum(n, 1)
        between_scatter = np.einsum("g,gi,gj->gij", self.n * weight, delta, delta)
        means = self.means + weight[:, None] * delta
        return _Moments(n, means, self.scatter + other.scatter + between_scatter)

    def _shifted(self, offset: int) -> Self:
        return _Moments(
            *(np.concat([np.zeros_like(v[:offset]), v[:-offset]]) for v in self)
        )

    def _of_earlier(self) -> Self:
        prefix = self._shifted(1)
        for power in range(len(self.n).bit_length()):
            prefix = prefix.merged(prefix._shifted(2**power))
        return prefix

    def of_others(self) -> Self:
        """Return, for each group, the combined moments of all other groups.

        Merges prefixes and suffixes, since subtracting a group with an outlier from the total
        would cause catastrophic cancellation.
        """
        reverse = slice(None, None, -1)
        return self._of_earlier().merged(self.take(reverse)._of_earlier().take(reverse))

    def solve(self) -> _Fits:
        """Solve the standardised normal equations, taking the minimum-norm solution if singular."""
        norms = np.sqrt(self.scatter.diagonal(axis1=1, axis2=2)[:, :-1])
        scale = 1 / np.where(norms > 0, norms, np.inf)
        correlation = np.einsum(
            "gi,gij,gj->gij", scale, self.scatter[:, :-1, :-1], scale
        )
        eigenvalues, eigenvectors = np.linalg.eigh(np.nan_to_num(correlation))
        is_nonzero = eigenvalues > RANK_TOLERANCE
        projections = np.einsum(
            "gij,gi->gj", eigenvectors, scale * self.scatter[:, :-1, -1]
        )
        projections /= np.where(is_nonzero, eigenvalues, np.inf)
        coefficients = scale * np.einsum("gij,gj->gi", eigenvectors, projections)
        intercepts = self.means[:, -1] - (coefficients * self.means[:, :-1]).sum(axis=1)
        return _Fits(intercepts, coefficients, is_nonzero.all(axis=1))

    def squared_error(self, fits: _Fits) -> np.ndarray:
        residual_coefs = np.column_stack([-fits.coefficients, np.ones(len(self.n))])
        bias = (residual_coefs * self.means).sum(axis=1) - fits.intercepts
        residual_scatter = np.einsum(
            "gi,gij,gj->g", residual_coefs, self.scatter, residual_coefs
        )
        return np.maximum(residual_scatter, 0) + self.n * bias**2

    def rmse(self, fits: _Fits) -> np.ndarray:
        return np.sqrt(self.squared_error(fits) / self.n)

    def r2(self, fits: _Fits) -> np.ndarray:
        """Return R-squared per group, or NaN where the label is constant."""
        ss_total = self.scatter[:, -1, -1]
        return 1 - self.squared_error(fits) / np.where(ss_total > 0, ss_total, np.nan)


def _null_unless(is_valid: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.array(values, mask=~is_valid | np.isnan(values))


def _fit_columns(features: Sequence[str]) -> list[str]:
    return ["intercept", *(f"coef_{feature}" for feature in features), "r2"]


def _describe_fits(
    moments: _Moments, fits: _Fits, is_valid: np.ndarray
) -> list[pa.Array]:
    values = [fits.intercepts, *fits.coefficients.T, moments.r2(fits)]
    return [_null_unless(is_valid, value) for value in values]


def _key_ddl(df: DataFrame, key: str) -> str:
    return f"`{key}` {df.schema[key].dataType.simpleString()}"


class Score(NamedTuple):
    """Regression metrics. ``r2`` is None if the label is constant."""

    n: int
    rmse: float
    r2: float | None


@dataclass(frozen=True)
class LinearModel:
    """A linear model fitted on the training split, with a `Score` for each ``split``."""

    features: Sequence[str]
    coefficients: Sequence[float]
    intercept: float
    scores: dict[str, Score]

    @classmethod
    def fit(cls, df: DataFrame, label: str, features: Sequence[str]) -> Self:
        table = _aggregate_moments(df.groupBy("split"), [*features, label]).toArrow()
        split_names = table["split"].to_pylist()
        split_moments = {
            name: _Moments.of(table.slice(i, 1)) for i, name in enumerate(split_names)
        }
        train_moments = split_moments.get(TRAIN, _Moments.of_no_rows(len(features) + 1))
        fits = train_moments.solve()

        def evaluate(moments: _Moments) -> Score:
            r2 = moments.r2(fits).item()
            return Score(
                int(moments.n[0]),
                moments.rmse(fits).item(),
                None if np.isnan(r2) else r2,
            )

        scores = {name: evaluate(moments) for name, moments in split_moments.items()}
        return cls(
            features, fits.coefficients[0].tolist(), fits.intercepts.item(), scores
        )

    def prediction(self) -> Column:
        return dot(self.features, self.coefficients) + self.intercept


def fit_overall(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Fit one model and return its ``n``, ``intercept``, ``coef_<feature>`` and training ``r2``."""
    table = _aggregate_moments(df.groupBy(), [*features, label]).toArrow()
    moments = _Moments.of(table)
    values = _describe_fits(moments, moments.solve(), moments.n > 0)
    result = pa.table([table["n"], *values], ["n", *_fit_columns(features)])
    return df.sparkSession.createDataFrame(result)


def fit_by_group(
    df: DataFrame, label: str, features: Sequence[str], by: str, min_rows: int = 1
) -> DataFrame:
    """Fit one model per group, with the same output columns as `fit_overall` plus the group key.

    The fit columns are null if the group has fewer than ``min_rows`` rows or no unique solution.
    """
    fit_cols = _fit_columns(features)

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moments = _Moments.of(batch)
            fits = moments.solve()
            values = _describe_fits(
                moments, fits, (moments.n >= min_rows) & fits.is_unique
            )
            yield pa.record_batch(
                [batch[by], batch["n"], *values], [by, "n", *fit_cols]
            )

    schema = ", ".join(
        [_key_ddl(df, by), "n bigint", *(f"`{name}` double" for name in fit_cols)]
    )
    return _aggregate_moments(df.groupBy(by), [*features, label]).mapInArrow(
        fit_batches, schema
    )


def leave_one_group_out(
    df: DataFrame, label: str, features: Sequence[str], by: str
) -> DataFrame:
    """Run leave-one-group-out cross-validation, giving ``n_train``, ``n_test``, ``rmse``, ``r2``.

    One scan computes the moments of every group and of hash buckets of groups. A group's training
    moments combine the other buckets with the other groups in its own bucket. The metrics are null
    where the solution is not unique.
    """
    bucket = F.pmod(F.hash(by), F.lit(get_shuffle_partitions(df.sparkSession)))
    keyed_df = df.withColumns({"_bucket": bucket, "_group": F.col(by)})
    keys = ["_bucket", "_group"]
    is_bucket = (F.grouping("_group") == 1).alias("is_bucket")
    grouped = keyed_df.groupingSets([keys, keys[:1]], *keys)
    moments_df = materialize(_aggregate_moments(grouped, [*features, label], is_bucket))
    buckets = moments_df.where("is_bucket").toArrow()
    bucket_ids = buckets["_bucket"].to_numpy()
    out_of_bucket_moments = (
        _Moments.of(buckets).of_others() if buckets.num_rows else None
    )

    def evaluate_bucket(groups: pa.Table) -> pa.Table:
        test_moments = _Moments.of(groups)
        other_buckets = out_of_bucket_moments.take(
            bucket_ids == groups["_bucket"][0].as_py()
        )
        train_moments = test_moments.of_others().merged(other_buckets)
        fits = train_moments.solve()
        return pa.table(
            {
                by: groups["_group"],
                "n_train": train_moments.n.astype(np.int64),
                "n_test": groups["n"],
                "rmse": _null_unless(fits.is_unique, test_moments.rmse(fits)),
                "r2": _null_unless(fits.is_unique, test_moments.r2(fits)),
            }
        )

    schema = (
        f"{_key_ddl(df, by)}, n_train bigint, n_test bigint, rmse double, r2 double"
    )
    return (
        moments_df.where("NOT is_bucket")
        .groupBy("_bucket")
        .applyInArrow(evaluate_bucket, schema)
    )
