"""Per-shard task logic for the Pitman-Yor language model.

In Chinese restaurant process terms, each *context* (the previous token) has a restaurant whose
*dishes* are the next tokens, and all share the *root* restaurant as their parent. A *joiner* is a
customer seated at an occupied table; every other customer opens a table and sends a customer to the
parent. Seating arrangements are stored as joiner counts, which are mostly zero.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tabmill.arrays import sizes_to_offsets, batch_slices
from tabmill.llm.exchange import (
    BucketRequests,
    Route,
    pack,
    pack_keys,
    unpack,
    unpack_keys,
)
from tabmill.llm.seating import draw_tables, draw_log_gammas
from tabmill.llm.words import GOLDEN_RATIO_64, HashedWords, byte_sizes, mix64

SHARD_SCHEMA = """doc_ids array<bigint>, is_training array<boolean>,
    sizes binary, words binary, tokens binary, n_words bigint, n_tokens bigint"""
SEATING_SCHEMA = """shard bigint, words binary, contexts binary, dishes binary,
    customers binary, joiners binary, joiner_sum binary,
    reports array<struct<shard bigint, bucket int, keys binary, counts binary>>"""
LEXICON_SCHEMA = """bucket int, keys binary, counts binary,
    n_words bigint, customers bigint, tables bigint"""
SCORE_SCHEMA = """doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint,
    unigram_score double, score double"""

# End-of-text token, which is also the context of the next text's first word.
END = np.uint64(0)

_CONTEXT_DRAW, _PARENT_DRAW, _SEATING_DRAW, _ROOT_DRAW = range(4)


@dataclass(frozen=True)
class PitmanYorParams:
    """Prior hyperparameters for both levels, and the Gibbs burn-in and sample counts."""

    discount: float = 0.85
    strength: float = 50.0
    root_discount: float = 0.6
    root_strength: float = 50.0
    burn_in: int = 3
    n_samples: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and 0 < self.root_discount < 1):
            raise ValueError("discounts must lie strictly between 0 and 1")
        if min(self.strength, self.root_strength, self.n_samples) <= 0:
            raise ValueError("strengths and the number of samples must be positive")


class RootTotals(NamedTuple):
    """Root restaurant totals. The base distribution is uniform over known words plus one unknown."""

    n_words: int
    customers: int
    tables: int

    def weights(
        self, customers: np.ndarray, tables: np.ndarray, prior: PitmanYorParams
    ) -> np.ndarray:
        """Return unnormalized root probabilities, scaled by root strength plus total customers."""
        base_weight = (prior.root_strength + prior.root_discount * self.tables) / (
            self.n_words + 1
        )
        return customers - prior.root_discount * tables + base_weight

    def reseat(
        self,
        words: np.ndarray,
        customers: np.ndarray,
        prior: PitmanYorParams,
        sweep: int,
    ) -> np.ndarray:
        """Sample root table counts for the given words."""
        stream = [prior.seed, sweep, _ROOT_DRAW]
        discount = prior.root_discount
        aux_gamma = np.random.default_rng(stream).gamma(
            prior.root_strength / discount + self.tables
        )
        log_rates = np.full(
            len(words), np.log(discount * aux_gamma / (self.n_words + 1))
        )
        return draw_tables(customers, log_rates, discount, words, stream)


class Lexicon(NamedTuple):
    """A bucket's sorted training ``words`` and their statistics, one statistic per ``facts`` row.

    Row 0 holds word counts. Three rows follow for each sampled sweep (or for the latest sweep during
    burn-in): joiners with the word as context, joiners with it as dish, and its root table count.
    """

    bucket: int
    words: np.ndarray
    facts: np.ndarray

    @classmethod
    def start(cls, rows: pa.Table) -> Self:
        """Initialize from per-shard word counts, with no joiners and one root table per word."""
        words, (counts,) = BucketRequests.of(rows).merged()
        word_stats = np.zeros((4, len(words)), np.int64)
        word_stats[0], word_stats[3] = counts, 1
        return cls(rows["bucket"][0].as_py(), words, word_stats)

    @classmethod
    def from_row(cls, row: pa.Table) -> Self:
        stored = BucketRequests.of(row)
        return cls(row["bucket"][0].as_py(), stored.keys, stored.counts())

    def to_row(self) -> pa.Table:
        counts, *_, dish_joiners, tables = self.facts
        root = RootTotals(len(self.words), (counts - dish_joiners).sum(), tables.sum())
        values = [np.int32(self.bucket), pack_keys(self.words), pack(self.facts), *root]
        return pa.table(
            [[value] for value in values], ["bucket", "keys", "counts", *root._fields]
        )

    def reseat(
        self, reports: pa.Table, root: RootTotals, prior: PitmanYorParams, sweep: int
    ) -> Self:
        """Aggregate the joiner counts reported by each shard and resample the root table counts."""
        requests = BucketRequests.of(reports)
        joiners = np.zeros((2, len(self.words)), np.int64)
        if requests.sizes:
            indices = self.words.searchsorted(requests.keys)
            joiners[:] = [
                np.bincount(indices, row, len(self.words)) for row in requests.counts()
            ]
        tables = root.reseat(self.words, self.facts[0] - joiners[1], prior, sweep)
        retained_stats = self.facts if sweep - 1 > prior.burn_in else self.facts[:1]
        return self._replace(facts=np.vstack([retained_stats, joiners, tables]))


def pair_keys(contexts: np.ndarray, dishes: np.ndarray) -> np.ndarray:
    return mix64(contexts * GOLDEN_RATIO_64 + dishes)


def encode(batch: pa.RecordBatch, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Tokenize a batch of ``doc_id``, ``text`` and ``is_training``, yielding one row per shard."""
    for shard_slice in batch_slices(byte_sizes(batch["text"]), shard_bytes):
        docs = batch[shard_slice]
        hashed_words = HashedWords.of(docs["text"])
        terminated_hashes = np.insert(hashed_words.hashes, hashed_words.bounds[1:], END)
        words, tokens = np.unique(terminated_hashes, return_inverse=True)
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
                "is_training": pa.ListArray.from_arrays(
                    [0, len(docs)], docs["is_training"]
                ),
                "sizes": [pack(hashed_words.sizes + 1)],
                "words": [pack_keys(words)],
                "tokens": [pack(tokens)],
                "n_words": [len(words)],
                "n_tokens": [len(tokens)],
            }
        )


class Pairs(NamedTuple):
    """A shard's distinct (context, dish) bigrams sorted by key, and each token's bigram index."""

    contexts: np.ndarray
    dishes: np.ndarray
    of_token: np.ndarray


class Shard(NamedTuple):
    """Dictionary-encoded texts: ``tokens`` are indices into the sorted hashes in ``words``."""

    sizes: np.ndarray
    words: np.ndarray
    tokens: np.ndarray
    is_learned: np.ndarray

    @classmethod
    def from_row(cls, row: pa.Table | pa.RecordBatch) -> Self:
        sizes, tokens = (unpack(row[name][0].as_py()) for name in ("sizes", "tokens"))
        is_training = np.repeat(row["is_training"][0].as_py(), sizes)
        return cls(sizes, unpack_keys(row["words"][0].as_py()), tokens, is_training)

    def _token_keys(self) -> np.ndarray:
        hashes = self.words[self.tokens]
        return pair_keys(np.roll(hashes, 1), hashes)

    def pairs(self) -> Pairs:
        keys, pair_indices = np.unique(self._token_keys(), return_inverse=True)
        positions = np.empty(len(keys), np.int32)
        positions[pair_indices] = np.arange(len(pair_indices), dtype=np.int32)
        return Pairs(self.tokens[positions - 1], self.tokens[positions], pair_indices)

    def pair_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys of all `pairs` and their counts in the shard's training texts."""
        token_keys = self._token_keys()
        keys, counts = np.unique(token_keys, return_counts=True)
        held_out_keys, held_out_counts = np.unique(
            token_keys[~self.is_learned], return_counts=True
        )
        counts[keys.searchsorted(held_out_keys)] -= held_out_counts
        return keys, counts

    def word_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct words in the shard's training texts and their counts."""
        counts = np.bincount(self.tokens[self.is_learned], minlength=len(self.words))
        return self.words[counts > 0], counts[counts > 0]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, sizes_to_offsets(self.sizes)[:-1])


class Seating(NamedTuple):
    """Sampler state for repeated bigrams. Singletons always have one table and are not stored."""

    words: np.ndarray
    contexts: np.ndarray
    dishes: np.ndarray
    customers: np.ndarray
    joiners: np.ndarray
    joiner_sum: np.ndarray

    @classmethod
    def start(cls, shard: Shard, customers: np.ndarray, is_owner: np.ndarray) -> Self:
        """Initialize the repeated bigrams owned by a shard, with one table per customer."""
        pairs = shard.pairs()
        owned = np.flatnonzero(is_owner * customers > 1)
        owned = owned[np.argsort(pairs.contexts[owned], stable=True)]
        used_words, word_indices = np.unique(
            [pairs.contexts[owned], pairs.dishes[owned]], return_inverse=True
        )
        return cls(
            shard.words[used_words],
            *word_indices,
            customers[owned],
            *np.zeros((2, len(owned)), np.int64)
        )

    @classmethod
    def from_row(cls, row: pa.Table | pa.RecordBatch) -> Self:
        words, *packed_arrays = (row[name][0].as_py() for name in cls._fields)
        return cls(unpack_keys(words), *map(unpack, packed_arrays))

    def to_row(self, shard_id: int, route: Route) -> pa.Table:
        """Serialize to a row whose ``reports`` send joiner counts to `Lexicon` and request word stats."""
        word_indices = self.contexts, self.dishes
        joiners = np.array(
            [
                np.bincount(indices, self.joiners, len(self.words))
                for indices in word_indices
            ]
        )
        reports = route.send(shard_id, self.words, joiners).to_struct_array()
        values = [shard_id, pack_keys(self.words), *map(pack, self[1:])]
        row = pa.table([[value] for value in values], ["shard", *self._fields])
        return row.append_column(
            "reports", pa.ListArray.from_arrays([0, len(reports)], reports)
        )

    @property
    def keys(self) -> np.ndarray:
        return pair_keys(self.words[self.contexts], self.words[self.dishes])

    def reseat(
        self,
        word_stats: np.ndarray,
        root: RootTotals,
        prior: PitmanYorParams,
        sweep: int,
    ) -> Self:
        """Run one blocked Gibbs step, given the latest `Lexicon` statistics for these words.

        Auxiliary gamma variables replace each restaurant's total table count and each word's parent
        probability. All bigrams are conditionally independent given these variables.
        """
        counts, context_joiners, dish_joiners, root_tables = word_stats
        discount = prior.discount
        stream = [prior.seed, sweep]
        context_shapes = prior.strength / discount + counts - context_joiners
        parent_shapes = root.weights(counts - dish_joiners, root_tables, prior)
        log_rates = (
            draw_log_gammas(context_shapes, self.words, [*stream, _CONTEXT_DRAW])[
                self.contexts
            ]
            + draw_log_gammas(parent_shapes, self.words, [*stream, _PARENT_DRAW])[
                self.dishes
            ]
            + np.log(discount / (prior.root_strength + root.customers))
        )
        seating_stream = [*stream, _SEATING_DRAW]
        tables = draw_tables(
            self.customers, log_rates, discount, self.keys, seating_stream
        )
        joiners = self.customers - tables
        retained_joiners = joiners * (sweep > prior.burn_in)
        return self._replace(
            joiners=joiners, joiner_sum=self.joiner_sum + retained_joiners
        )


def predict(
    pairs: Pairs,
    customers: np.ndarray,
    joiner_sums: np.ndarray,
    word_stats: np.ndarray,
    roots: list[RootTotals],
    prior: PitmanYorParams,
) -> np.ndarray:
    """Return P(dish | context) for each bigram, averaged over the Gibbs samples.

    ``word_stats`` holds the `Lexicon` statistics for the words of the shard containing ``pairs``.
    """
    counts = word_stats[0]
    samples = word_stats[1:].reshape(len(roots), 3, -1)
    weights = customers - prior.discount * (customers - joiner_sums / len(roots))
    for root, (context_joiners, dish_joiners, root_tables) in zip(roots, samples):
        backoff_weights = prior.strength + prior.discount * (counts - context_joiners)
        parent_probs = root.weights(counts - dish_joiners, root_tables, prior)
        parent_probs /= (prior.root_strength + root.customers) * len(roots)
        weights += backoff_weights[pairs.contexts] * parent_probs[pairs.dishes]
    return weights / (prior.strength + counts[pairs.contexts])
