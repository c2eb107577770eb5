"""Vector arithmetic over a list of numeric columns.

Features stay in plain columns, where Parquet can prune them and generated code can read them.
The expressions are assembled as SQL text because the Column API makes several calls to the JVM
per operator, which adds up to seconds for a few hundred terms.
"""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F


def _double(value: float) -> str:
    return f"double('{float(value)!r}')"


def _array(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def _sum(terms: Sequence[str]) -> str:
    """Add up in a balanced tree, so that wide vectors do not nest deeply."""
    if len(terms) == 1:
        return terms[0]
    half = len(terms) // 2
    return f"({_sum(terms[:half])} + {_sum(terms[half:])})"


def all_finite(columns: Iterable[str]) -> Column:
    """True where no column is null, NaN or infinite: only a finite value times 0 is 0.

    Each column gets a test of its own. The optimizer would copy a single test of n columns 2**n
    times as soon as they are renamed, and run out of memory.
    """
    return F.expr(" AND ".join(f"`{column}` * 0d <=> 0d" for column in columns))


def to_array(columns: Iterable[str], absolute: bool = False) -> Column:
    """The columns, or their absolute values, as an array."""
    return F.expr(
        _array(f"abs(`{column}`)" if absolute else f"`{column}`" for column in columns)
    )


def to_vector(columns: Iterable[str]) -> Column:
    """The columns as a dense ML vector. None of them may be null."""
    return array_to_vector(to_array(columns))


def literal_matrix(matrix: np.ndarray) -> Column:
    """A small matrix as an array of its rows."""
    return F.expr(
        f"{_array(_array(map(_double, row)) for row in matrix)}::array<array<double>>"
    )


def dot(
    columns: Sequence[str], weights: Iterable[float], absolute: bool = False
) -> Column:
    """The weighted sum of the columns, or of their absolute values."""
    values = [f"abs(`{column}`)" if absolute else f"`{column}`" for column in columns]
    return F.expr(
        _sum([f"{x} * {_double(w)}" for x, w in zip(values, weights, strict=True)])
    )


def squared_distances(columns: Sequence[str], points: np.ndarray) -> Column:
    """An array of the squared Euclidean distances between the columns and some fixed points."""

    def distance(point: np.ndarray) -> str:
        gaps = zip(columns, point, strict=True)
        return _sum([f"pow(`{column}` - {_double(x)}, 2)" for column, x in gaps])

    return F.expr(f"{_array(map(distance, points))}::array<double>")


def arg_min(values: Column) -> Column:
    """The place, from 0, of an array's smallest element. Ties go to the first."""
    return (F.array_position(values, F.array_min(values)) - 1).cast("int")


def arg_max(values: Column) -> Column:
    """The place, from 0, of an array's largest element. Ties go to the first."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")
