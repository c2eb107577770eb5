"""A BM25 inverted index with block-max WAND retrieval (Ding and Suel, 2011).

Scores are normalized by each entry's self-score, so a single threshold between 0 and 1 works for
both short and long entries. Blocks are aligned across posting lists (Dimopoulos, Nepomnyachiy and
Suel, 2013), which allows the search to be vectorized over many queries in NumPy.

Frequent terms have postings in nearly every block, but cannot reach the threshold on their own.
Their posting lists are never scanned, only probed at the blocks selected by a query's rarer terms.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabmill.arrays import sizes_to_offsets, batch_slices, spans
from tabmill.llm.words import HashedWords

K1, B = 1.2, 0.75
BLOCK_SIZE = 8
CURSORS_PER_STEP = 2**17

# An entry's most frequent terms are non-essential while their total impact is below this fraction
# of the threshold. Its essential terms must supply the rest. This affects speed, not results.
NON_ESSENTIAL_FRACTION = 0.6
ROUNDING_TOLERANCE = 1e-9


class Hits(NamedTuple):
    queries: np.ndarray
    entries: np.ndarray
    scores: np.ndarray


class CollectionStats(NamedTuple):
    """Statistics for the full collection, of which an index may cover only one partition.

    ``holders`` is the document frequency of each indexed term, ordered by unsigned term hash.
    """

    n_entries: int
    mean_size: float
    holders: np.ndarray


class EssentialBlocks(NamedTuple):
    """For each term, the ``blocks`` with essential postings and their maximum impact per block."""

    bounds: np.ndarray
    blocks: np.ndarray
    maxima: np.ndarray

    @classmethod
    def of(
        cls, terms: np.ndarray, blocks: np.ndarray, impacts: np.ndarray, n_terms: int
    ) -> Self:
        pairs, pair_ids = np.unique(terms << 32 | blocks, return_inverse=True)
        maxima = np.zeros(len(pairs))
        np.maximum.at(maxima, pair_ids, impacts)
        return cls(
            sizes_to_offsets(np.bincount(pairs >> 32, minlength=n_terms)),
            pairs % 2**32,
            maxima,
        )


def _essential_posting_indices(
    entries: np.ndarray,
    doc_freqs: np.ndarray,
    impacts: np.ndarray,
    non_essential_limit: float,
) -> np.ndarray:
    """Return the indices of the essential postings."""
    order = np.lexsort((-doc_freqs, entries))
    totals = np.cumulative_sum(impacts[order], include_initial=True)
    starts = sizes_to_offsets(np.bincount(entries))[entries[order]]
    return order[totals[1:] - totals[starts] > non_essential_limit - ROUNDING_TOLERANCE]


class Bm25Index(NamedTuple):
    """An inverted index that stores postings in ``cells``, one per non-empty (block, term) pair.

    Cells are keyed by block, then term. Each stores the term's ``impacts`` on the block's entries,
    the block maximum, and a skip pointer from every slot to the next one that holds a posting.
    """

    terms: np.ndarray
    cells: np.ndarray
    impacts: np.ndarray
    block_maxima: np.ndarray
    next_slots: np.ndarray
    leads: EssentialBlocks
    threshold: float

    @classmethod
    def build(
        cls, entries: HashedWords, stats: CollectionStats, threshold: float
    ) -> Self:
        """Build an index. Requires at least one entry, and no entry may be empty."""
        n_entries = len(entries.sizes)
        terms, term_ids = np.unique(entries.hashes, return_inverse=True)
        postings, term_freqs = np.unique(
            term_ids * n_entries + entries.text_numbers, return_counts=True
        )
        term, entry = np.divmod(postings, n_entries)
        doc_freqs = stats.holders[term]
        idf = np.log1p((stats.n_entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_ratio = entries.sizes[entry] / stats.mean_size
        weights = (
            idf * term_freqs * (K1 + 1) / (term_freqs + K1 * (1 - B + B * length_ratio))
        )
        impact = weights / np.bincount(entry, weights)[entry]
        block = entry // BLOCK_SIZE

        cells, cell = np.unique(block << 32 | term, return_inverse=True)
        impacts = np.zeros((len(cells), BLOCK_SIZE))
        impacts[cell, entry % BLOCK_SIZE] = impact
        slots = np.full((len(cells), BLOCK_SIZE + 1), BLOCK_SIZE, np.int8)
        slots[cell, entry % BLOCK_SIZE] = entry % BLOCK_SIZE
        next_slots = np.minimum.accumulate(slots[:, ::-1], axis=1)[:, ::-1].copy()
        essential = _essential_posting_indices(
            entry, doc_freqs, impact, NON_ESSENTIAL_FRACTION * threshold
        )
        essential_blocks = EssentialBlocks.of(
            term[essential], block[essential], impact[essential], len(terms)
        )
        return cls(
            terms,
            cells,
            impacts,
            impacts.max(1),
            next_slots,
            essential_blocks,
            threshold,
        )

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term ID of each word hash, or -1 if it is not in the vocabulary."""
        return pc.index_in(hashes, pa.array(self.terms)).fill_null(-1).to_numpy()

    def search(self, queries: np.ndarray, terms: np.ndarray) -> Hits:
        """Return all entries scoring at least the threshold per query. Terms may be unsorted."""
        pairs = np.sort(queries.astype(np.int64) << 32 | terms)
        queries, terms = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 2**32)
        sizes = np.bincount(queries)
        starts = sizes_to_offsets(sizes)

        hits = [Hits(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for query_ids, blocks in self.visits(queries, terms):
            for batch in batch_slices(sizes[query_ids], CURSORS_PER_STEP):
                batch_queries = query_ids[batch]
                batch_terms = terms[spans(starts[batch_queries], sizes[batch_queries])]
                hits += self._wand(
                    batch_queries, blocks[batch], batch_terms, sizes[batch_queries]
                )
        return Hits(*map(np.concat, zip(*hits)))

    def visits(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidate (query, block) pairs whose essential terms could score enough for a hit.

        ``queries`` must be in ascending order, with no duplicate terms within a query.
        """
        essential = self.leads
        bounds = sizes_to_offsets(np.bincount(queries))
        n_blocks = essential.bounds[terms + 1] - essential.bounds[terms]
        for batch in batch_slices(
            np.diff(sizes_to_offsets(n_blocks)[bounds]), CURSORS_PER_STEP
        ):
            term_slice = slice(bounds[batch.start], bounds[batch.stop])
            indices = spans(essential.bounds[terms[term_slice]], n_blocks[term_slice])
            pairs = (
                np.repeat(queries[term_slice], n_blocks[term_slice]) << 32
                | essential.blocks[indices]
            )
            pairs, pair_ids = np.unique(pairs, return_inverse=True)
            upper_bounds = np.bincount(pair_ids, essential.maxima[indices])
            yield np.divmod(
                pairs[upper_bounds >= (1 - NON_ESSENTIAL_FRACTION) * self.threshold],
                2**32,
            )

    def _wand(
        self,
        queries: np.ndarray,
        blocks: np.ndarray,
        terms: np.ndarray,
        n_terms: np.ndarray,
    ) -> Iterator[Hits]:
        """Run WAND on each (query, block) pair, with one cursor per query term in the block.

        The pivot is the first entry at which the cursors' cumulative block maxima reach the
        threshold. Only pivots are scored, and a search ends when no pivot remains.
        """
        active = np.arange(len(queries))
        slots = np.zeros(len(queries), np.int64)
        search_ids = np.repeat(active, n_terms)
        cell_keys = blocks[search_ids] << 32 | terms
        cells = self.cells.searchsorted(cell_keys)
        cursors = np.flatnonzero(self.cells.take(cells, mode="clip") == cell_keys)
        cells = cells[cursors]
        search_ids = search_ids[cursors]
        while len(active):
            cursor_positions = (
                search_ids * (BLOCK_SIZE + 1)
                + self.next_slots[cells, slots[search_ids]]
            )
            maxima = np.bincount(
                cursor_positions,
                self.block_maxima[cells],
                len(active) * (BLOCK_SIZE + 1),
            )
            meets_threshold = (
                maxima.reshape(-1, BLOCK_SIZE + 1)[:, :BLOCK_SIZE].cumsum(axis=1)
                >= self.threshold
            )
            is_active = meets_threshold[:, -1]
            cursors = np.flatnonzero(is_active[search_ids])
            active = active[is_active]
            search_ids = sizes_to_offsets(is_active)[search_ids[cursors]]
            cells = cells[cursors]
            pivots = meets_threshold.argmax(axis=1)[is_active]

            scores = np.bincount(
                search_ids, self.impacts[cells, pivots[search_ids]], len(active)
            )
            is_hit = scores >= self.threshold
            hits = active[is_hit]
            yield Hits(
                queries[hits],
                blocks[hits] * BLOCK_SIZE + pivots[is_hit],
                scores[is_hit],
            )
            slots = pivots + 1
