"""Executor-side helpers for converting Arrow list columns to NumPy and segmenting arrays."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Lists = pa.Array | pa.ChunkedArray


def flatten(lists: Lists) -> np.ndarray:
    """Concatenate all lists into one array. Null doubles become NaN."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(offsets if len(offsets) else [0], values)


def to_matrix(lists: Lists) -> np.ndarray:
    """Stack the lists as the rows of a matrix. All lists must have the same length."""
    return flatten(lists).reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    n_rows, n_cols = matrix.shape
    return to_list_array(matrix.ravel(), np.arange(n_rows + 1) * n_cols)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of contiguous segments with the given sizes."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def spans(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def batch_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return batch slices whose sizes, excluding each batch's last, sum to less than ``limit``."""
    batch_ids = sizes_to_offsets(sizes)[:-1] // limit
    boundaries = np.flatnonzero(np.diff(batch_ids, prepend=-1, append=-1))
    return [slice(*pair) for pair in pairwise(boundaries.tolist())]
