"""A common interface for feature vectors stored as separate columns or as one array column.

Separate columns work best for a few features, since the arithmetic runs as generated code. With
dozens of features the generated code is too large for the JVM to compile, so they stay in one
array column and NumPy does the arithmetic on Arrow batches.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabmill.arrays import matrix_to_lists, to_matrix
from tabmill.functions import vectors


@dataclass(frozen=True)
class FeatureColumns:
    """Features stored as one column per feature."""

    names: Sequence[str]

    @property
    def columns(self) -> Sequence[str]:
        return self.names

    def array(self) -> Column:
        return vectors.to_array(self.names)

    def dot_products(self, directions: np.ndarray) -> Column:
        """Return an array of dot products, one per row of ``directions``."""
        return F.array(
            *(vectors.dot(self.names, direction) for direction in directions)
        )

    def squared_distances(self, points: np.ndarray) -> Column:
        """Return an array of squared Euclidean distances, one per row of ``points``."""
        return vectors.squared_distances(self.names, points)


@dataclass(frozen=True)
class FeatureArray:
    """Features stored in a single array column and named ``x0``, ``x1``, ..."""

    column: str
    width: int

    @property
    def names(self) -> Sequence[str]:
        return [f"x{i}" for i in range(self.width)]

    @property
    def columns(self) -> Sequence[str]:
        return [self.column]

    def array(self) -> Column:
        return F.col(self.column).cast("array<double>")

    def dot_products(self, directions: np.ndarray) -> Column:
        return self._sums(np.multiply, directions)

    def squared_distances(self, points: np.ndarray) -> Column:
        return self._sums(lambda rows, point: (rows - point) ** 2, points)

    def _sums(self, term_fn: Callable, operands: np.ndarray) -> Column:
        """Return an array with the row-wise sum of ``term_fn`` for each operand.

        Unlike a matrix product, row-wise summation rounds identical vectors identically.
        """

        @F.arrow_udf("array<double>")
        def sum_terms(batch: pa.Array) -> pa.Array:
            rows = to_matrix(batch)
            return matrix_to_lists(
                np.column_stack([term_fn(rows, x).sum(axis=1) for x in operands])
            )

        return sum_terms(self.column)


Features = FeatureColumns | FeatureArray
