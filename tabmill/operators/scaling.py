"""Z-score standardization and its inverse transform."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.operators.profiling import compute_column_moments

# About 11 decimal digits: ample precision, yet coarse enough to hide floating-point summation error.
PRECISION_BITS = 38


@dataclass(frozen=True)
class Standardizer:
    """Standardizes columns using their mean and sample standard deviation.

    The statistics are embedded in the plan as literals, so scaling needs no join or shuffle.
    Constant columns scale to 0, and nulls are preserved.
    """

    columns: Sequence[str]
    means: Sequence[float]
    stddevs: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        moments = {
            row.column_name: row
            for row in compute_column_moments(df, columns).collect()
        }
        means = [moments[column].mean or 0.0 for column in columns]
        stddevs = [moments[column].stddev or 0.0 for column in columns]
        return cls(columns, means, stddevs)

    @classmethod
    def fit_weighted(cls, weighted_df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit using ``weight`` as a frequency weight. Materialize the input, as it is read twice."""
        values = [F.col(column) for column in columns]
        weight = F.col("weight")

        def count(value: Column) -> Column:
            return F.sum(F.when(value.isNotNull(), weight))

        def mean(value: Column) -> Column:
            return F.coalesce(F.sum(value * weight) / count(value), F.lit(0.0))

        def stddev(value: Column, column_mean: float) -> Column:
            variance = F.sum((value - column_mean) ** 2 * weight) / (count(value) - 1)
            return F.when(F.min(value) < F.max(value), F.sqrt(variance)).otherwise(0.0)

        means = list(weighted_df.agg(*map(mean, values)).first())
        return cls(
            columns, means, list(weighted_df.agg(*map(stddev, values, means)).first())
        )

    def steadied(self) -> Self:
        """Round off the low-order bits of the statistics, which depend on summation order."""
        step = np.ldexp(1.0, np.frexp(self.stddevs)[1] - PRECISION_BITS)
        means = np.where(self.stddevs, np.rint(self.means / step) * step, self.means)
        stddevs = np.rint(self.stddevs / step) * step
        return replace(self, means=means.tolist(), stddevs=stddevs.tolist())

    @property
    def scaled_columns(self) -> list[str]:
        return [f"z_{column}" for column in self.columns]

    @property
    def _divisors(self) -> list[float]:
        return [stddev or np.inf for stddev in self.stddevs]

    def scale(self, df: DataFrame) -> DataFrame:
        """Add the z-score of each column as ``z_<column>``."""
        z_scores = (
            (F.col(column) - mean) / divisor
            for column, mean, divisor in zip(self.columns, self.means, self._divisors)
        )
        return df.withColumns(dict(zip(self.scaled_columns, z_scores)))

    def restore(self, df: DataFrame) -> DataFrame:
        """Compute each column in original units from its ``z_<column>``."""
        values = (
            F.col(column) * stddev + mean
            for column, mean, stddev in zip(
                self.scaled_columns, self.means, self.stddevs
            )
        )
        return df.withColumns(dict(zip(self.columns, values)))

    def scale_points(self, points: ArrayLike) -> np.ndarray:
        """Standardize a local array of points, such as predefined cluster centers."""
        return (np.asarray(points, dtype=float) - self.means) / self._divisors

    def restore_points(self, points: ArrayLike) -> np.ndarray:
        return np.asarray(points, dtype=float) * self.stddevs + self.means
