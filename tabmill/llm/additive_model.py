"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables: one per binned feature and one per selected feature pair.
The tables are fitted by cyclic boosting. Each round adds one shallow tree to each table in turn,
with a learning rate small enough that the update order has little effect.
"""

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple, Self

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    n_rounds: int = 60
    learning_rate: float = 0.1
    n_bins: int = 64
    n_pairs: int = 8
    n_pair_bins: int = 16
    leaf_penalty: float = 1.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class Term(NamedTuple):
    """A main effect or pairwise interaction: a log-odds ``table`` with one axis per feature."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, values: np.ndarray, features: tuple[int, ...], n_bins: int) -> Self:
        cuts = tuple(_cut_points(values[:, feature], n_bins) for feature in features)
        return cls(features, cuts, np.zeros([len(edges) + 1 for edges in cuts]))

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = map(np.searchsorted, self.cuts, values.T[list(self.features)])
        return np.ravel_multi_index(tuple(bins), self.table.shape)


def _cut_points(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges: half quantile-based, and half equal-width to capture gaps in the range.

    Each edge is the midpoint of two adjacent observed values.
    """
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.empty(0)
    levels = np.linspace(0, 1, n_bins // 2, endpoint=False)
    candidates = np.concat(
        [np.quantile(values, levels), distinct[0] + levels * np.ptp(distinct)]
    )
    upper_idx = np.unique(
        np.searchsorted(distinct, candidates, "right").clip(1, len(distinct) - 1)
    )
    return (distinct[upper_idx - 1] + distinct[upper_idx]) / 2


def _leaf_sums(
    cells: np.ndarray, values: np.ndarray, shape: tuple[int, ...]
) -> np.ndarray:
    """Sum ``values`` per leaf for every candidate tree that splits each axis once."""
    sums = np.bincount(cells, values, np.prod(shape)).reshape(1, *shape)
    for axis in range(1, sums.ndim):
        left_sums = sums.cumsum(axis)
        sums = np.concat([left_sums, left_sums.take([-1], axis) - left_sums])
    return sums


def _best_tree(
    term: Term,
    cells: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the gain and table of the best Newton step with two leaves, or four for a pair."""
    probabilities = sigmoid(log_odds)
    shape = term.table.shape
    gradients = _leaf_sums(cells, labels - probabilities, shape)
    hessians = _leaf_sums(cells, probabilities * (1 - probabilities), shape) + penalty
    gains = (gradients**2 / hessians).sum(axis=0)
    splits = np.unravel_index(gains.argmax(), shape)
    leaves = sum(
        (bins > splits[axis]) << axis for axis, bins in enumerate(np.indices(shape))
    )
    return gains.max(), (gradients / hessians)[:, *splits][leaves]


class AdditiveModel(NamedTuple):
    intercept: float
    terms: list[Term]

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> Self:
        """Fit the main effects, then the pairwise interactions that best explain the residuals.

        ``values`` has one row per example and ``labels`` are 0 or 1. With no training examples,
        the model predicts a probability of 0.5.
        """
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        log_odds = np.full(len(labels), intercept)
        penalty = params.leaf_penalty

        def boost(terms: list[Term]) -> list[Term]:
            term_cells = [(term, term.cells(values)) for term in terms]
            for _ in range(params.n_rounds):
                for term, cells in term_cells:
                    _, tree = _best_tree(term, cells, labels, log_odds, penalty)
                    term.table[...] += params.learning_rate * tree
                    log_odds[...] += (params.learning_rate * tree).take(cells)
            return terms

        def compute_gain(term: Term) -> float:
            return _best_tree(term, term.cells(values), labels, log_odds, penalty)[0]

        features = range(values.shape[1])
        main_terms = boost(
            [Term.blank(values, (feature,), params.n_bins) for feature in features]
        )
        pairs = combinations(features, 2)
        interactions = [Term.blank(values, pair, params.n_pair_bins) for pair in pairs]
        top_interactions = sorted(interactions, key=compute_gain, reverse=True)[
            : params.n_pairs
        ]
        return cls(intercept, main_terms + boost(top_interactions))

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        return sigmoid(
            self.intercept + sum(t.table.take(t.cells(values)) for t in self.terms)
        )
