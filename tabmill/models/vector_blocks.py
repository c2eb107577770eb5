"""Partition vectors into blocks by direction and norm, and compute per-block score upper bounds.

Each block has a bounding box around its unit vectors, as in a k-d tree. The distance from a
normalized query to that box bounds the cosine similarity. Combined with the block's range of
norms, it also bounds the dot product.
"""

from typing import NamedTuple, Self

import numpy as np

# Tolerance for dot product rounding error, relative to the product of the norms.
ROUNDING_TOLERANCE = 1e-12

# Breaks ties so duplicate vectors can be split; also the rounding tolerance for comparing norms.
JITTER = 1e-9

COSINES_PER_BATCH = 2**15


def compute_norms_and_unit_vectors(
    vectors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return norms and unit vectors, avoiding overflow and underflow. Zero vectors stay zero."""
    scales = abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(scales > 0, scales, 1)
    scaled_norms = np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
    norms = np.minimum(scales, np.finfo(float).max / 2 / scaled_norms) * scaled_norms
    return norms.ravel(), scaled / scaled_norms


class PartitionTree(NamedTuple):
    """A complete binary tree of splits. Node k has children 2k and 2k + 1."""

    sample_lengths: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, noise: np.ndarray, depth: int) -> Self:
        """Split each node at the median of its highest-variance axis. ``noise`` is uniform."""
        norms = np.sort(compute_norms_and_unit_vectors(sample)[0])
        tree = cls(norms, np.zeros(2**depth, int), np.zeros(2**depth))
        coords = tree._positions(sample, noise)
        rows_by_node = {1: np.arange(len(sample))}
        for node in range(1, 2**depth):
            rows = rows_by_node.pop(node)
            is_right = np.empty(0, bool)
            if len(rows):
                tree.axes[node] = coords[rows].var(axis=0).argmax()
                values = coords[rows, tree.axes[node]]
                tree.cuts[node] = np.median(values)
                is_right = values > tree.cuts[node]
            rows_by_node[2 * node], rows_by_node[2 * node + 1] = (
                rows[~is_right],
                rows[is_right],
            )
        return tree

    def _positions(self, vectors: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Return jittered coordinates: the unit vector and the log fraction of larger sample norms.

        The log scale separates the few high-norm vectors, which dominate most search results, from
        the rest.
        """
        norms, unit_vectors = compute_norms_and_unit_vectors(vectors)
        norm_ranks = self.sample_lengths.searchsorted(norms * (1 + JITTER), "right")
        tail_fraction = 1 - norm_ranks / len(self.sample_lengths)
        coords = np.column_stack(
            [unit_vectors, np.log(tail_fraction + 1 / len(self.cuts))]
        )
        return coords + JITTER * noise[:, None]

    def blocks(self, vectors: np.ndarray, noise: np.ndarray) -> np.ndarray:
        coords = self._positions(vectors, noise)
        rows = np.arange(len(vectors))
        nodes = np.ones(len(vectors), np.int32)
        for _ in range(len(self.cuts).bit_length() - 1):
            nodes = 2 * nodes + (coords[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - len(self.cuts)


class BlockBounds(NamedTuple):
    """The unit vector bounding box and the minimum and maximum norm of each block."""

    lows: np.ndarray
    highs: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray

    @classmethod
    def around(cls, vectors: np.ndarray, offsets: np.ndarray) -> Self:
        """Compute bounds for the contiguous blocks of ``vectors`` that start at ``offsets``."""
        norms, unit_vectors = compute_norms_and_unit_vectors(vectors)
        ops = np.minimum, np.maximum
        return cls(
            *(
                op.reduceat(array, offsets)
                for array in (unit_vectors, norms)
                for op in ops
            )
        )

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the dot product for each query and block."""
        norms, unit_vectors = compute_norms_and_unit_vectors(queries)
        cosines = np.full((len(queries), len(self.lows)), 1 + ROUNDING_TOLERANCE)
        batch_size = COSINES_PER_BATCH // len(self.lows) + 1
        bbox = self.lows.T.copy(), self.highs.T.copy()
        for batch in (
            slice(i, i + batch_size) for i in range(0, len(queries), batch_size)
        ):
            for values, lows, highs in zip(unit_vectors[batch].T[:, :, None], *bbox):
                cosines[batch] -= (
                    values - np.minimum(np.maximum(values, lows), highs)
                ) ** 2 / 2
        with np.errstate(over="ignore"):
            return (
                cosines
                * np.where(cosines > 0, self.longest, self.shortest)
                * norms[:, None]
            )
