"""Per-task kernels for near-duplicate detection: TF-IDF, weighted MinHash and pair verification."""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabmill.arrays import sizes_to_offsets, to_list_array, flatten, spans
from tabmill.llm.words import GOLDEN_RATIO_64, HashedWords, mix64

SKETCH_SCHEMA = """node binary, mass double, rarity double,
    shingles array<bigint>, weights array<double>, bands array<bigint>"""
LINK_SCHEMA = "node binary, other binary"

SHINGLES_PER_STEP = 256

# Prevents rounding error from rejecting a similarity exactly at the threshold.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, a pair at the threshold shares a band with probability 0.99995.

    ``idf_smoothing`` is added to the corpus size and to every document frequency. Without it,
    duplicates would down-weight their shared shingles relative to their edits and go undetected.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    idf_smoothing: float = 100
    n_bands: int = 25
    band_rows: int = 5
    seed: int = 42

    def idf(self, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        return 1 + np.log(
            (n_docs + self.idf_smoothing) / (doc_freqs + self.idf_smoothing)
        )

    def is_reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (intersection > 0) & (
            intersection >= (self.threshold - TOLERANCE) * union
        )


class Postings(NamedTuple):
    """Inverted index from sorted, distinct shingles to the documents that contain them.

    ``sequence`` lists shingle indices in document order, with ``sizes`` entries per document.
    """

    shingles: np.ndarray
    n_texts: np.ndarray
    texts: np.ndarray
    frequencies: np.ndarray
    sequence: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, words: pa.ChunkedArray, width: int) -> Self:
        hashes = mix64(flatten(words).astype(np.uint64) + GOLDEN_RATIO_64)
        ngrams = HashedWords(hashes, pc.list_value_length(words).to_numpy()).shingles(
            width
        )
        shingles, indices = np.unique(ngrams.hashes, return_inverse=True)
        keys, term_freqs = np.unique(
            indices * len(words) + ngrams.text_numbers, return_counts=True
        )
        shingle_ids, doc_ids = np.divmod(keys, len(words))
        return cls(
            shingles,
            np.bincount(shingle_ids),
            doc_ids,
            term_freqs,
            indices,
            ngrams.sizes,
        )

    def edits(self, doc_freqs: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each posting's count within edits and each document's median document frequency.

        An edit is an interior run of at most ``2 * width`` shingles, each with a document frequency
        below half the document's median. Longer, leading and trailing runs count as original text.
        """
        freqs = doc_freqs[self.sequence]
        offsets = sizes_to_offsets(self.sizes)
        n_rows = len(self.sizes)
        docs = np.repeat(np.arange(n_rows), self.sizes)
        scale = doc_freqs.max(initial=0) + 1
        medians = (
            np.append(np.sort(docs * scale + freqs), 0)[offsets[:-1] + self.sizes // 2]
            % scale
        )
        is_rare = 2 * freqs < medians[docs]
        starts, ends = (
            np.flatnonzero(np.diff(is_rare, prepend=0, append=0)).reshape(-1, 2).T
        )
        is_interior = (starts > offsets[docs[starts]]) & (
            ends < offsets[docs[starts] + 1]
        )
        is_edit = is_interior & (ends - starts <= 2 * width)
        positions = spans(starts[is_edit], (ends - starts)[is_edit])
        keys = (
            np.repeat(np.arange(len(self.shingles)), self.n_texts) * n_rows + self.texts
        )
        edited_postings = keys.searchsorted(
            self.sequence[positions] * n_rows + docs[positions]
        )
        return np.bincount(edited_postings, minlength=len(keys)), medians


def consistent_samples(
    shingles: np.ndarray, weights: np.ndarray, n_samples: int, seed: int
) -> np.ndarray:
    """Draw hashed samples from a vector by improved consistent weighted sampling (Ioffe, 2010).

    The probability that two vectors' samples collide equals their weighted Jaccard similarity.
    Each sample needs five random numbers per shingle, and each 64-bit hash provides four.
    """
    salts = np.random.PCG64(seed).random_raw(5 * n_samples // 4 + 1)
    min_log_a = np.full(n_samples, np.inf)
    samples = np.zeros(n_samples, np.uint64)
    log_weights = np.log(weights).astype(np.float32)[:, None]
    columns = np.arange(n_samples)
    for start in range(0, len(shingles), SHINGLES_PER_STEP):
        chunk = slice(start, start + SHINGLES_PER_STEP)
        bits = mix64(shingles[chunk, None] + salts).view(np.uint16)[:, : 5 * n_samples]
        u1, u2, u3, u4, beta = np.hsplit(
            (bits + np.float32(0.5)) * np.float32(2**-16), 5
        )
        r = -np.log(u1 * u2)
        levels = np.floor(log_weights[chunk] / r + beta)
        log_a = np.log(-np.log(u3 * u4)) - r * (levels - beta + 1)
        best = log_a.argmin(axis=0)
        candidates = (
            shingles[chunk][best]
            + levels[best, columns].astype(int).view(np.uint64) * GOLDEN_RATIO_64
        )
        samples = np.where(log_a[best, columns] < min_log_a, candidates, samples)
        min_log_a = np.minimum(min_log_a, log_a[best, columns])
    return mix64(samples + salts[:n_samples])


def compute_sketches(
    shard: pa.Table, doc_freqs: np.ndarray, n_docs: int, config: SimilarityConfig
) -> pa.Table:
    """Compute LSH band keys for a shard's documents, plus the data needed for exact verification.

    ``doc_freqs`` counts, over all ``n_docs`` documents, those containing each shingle of the
    shard's `Postings`. A shingle unique to one document cannot be in an intersection, so it
    contributes to ``mass`` and the samples but is omitted from ``shingles``. Documents with too
    much unique content to reach the threshold are dropped.
    """
    postings = Postings.of(shard["words"], config.shingle_words)
    n_edited, medians = postings.edits(doc_freqs, config.shingle_words)
    doc_freqs = np.repeat(doc_freqs, postings.n_texts)
    idf = config.idf(doc_freqs, n_docs)
    edit_weights = config.idf(medians, n_docs) / config.shingle_words
    weights = (postings.frequencies - n_edited) * idf + n_edited * edit_weights[
        postings.texts
    ]

    def sum_by_doc(values: np.ndarray) -> np.ndarray:
        return np.bincount(postings.texts, values, len(shard)).astype(float)

    mass = sum_by_doc(weights)
    summed_idf = sum_by_doc(postings.frequencies * idf)
    is_candidate = config.is_reached(sum_by_doc(weights * (doc_freqs > 1)), mass)
    indices = np.flatnonzero(is_candidate[postings.texts])
    indices = indices[np.argsort(postings.texts[indices], stable=True)]
    shingles, weights = (
        np.repeat(postings.shingles, postings.n_texts)[indices],
        weights[indices],
    )
    offsets = sizes_to_offsets(
        np.bincount(postings.texts, minlength=len(shard))[is_candidate]
    )

    n_samples = config.n_bands * config.band_rows
    samples = [
        consistent_samples(
            shingles[start:end], weights[start:end], n_samples, config.seed
        )
        for start, end in pairwise(offsets)
    ]
    bands = np.array(samples, np.uint64).reshape(-1, config.band_rows).sum(axis=1)
    is_shared = doc_freqs[indices] > 1
    shared_offsets = sizes_to_offsets(is_shared)[offsets]
    return pa.table(
        {
            "node": shard["node"].filter(is_candidate),
            "mass": mass[is_candidate],
            "rarity": summed_idf[is_candidate]
            / sum_by_doc(postings.frequencies)[is_candidate],
            "shingles": to_list_array(
                shingles[is_shared].view(np.int64), shared_offsets
            ),
            "weights": to_list_array(weights[is_shared], shared_offsets),
            "bands": to_list_array(
                bands.view(np.int64), np.arange(len(offsets)) * config.n_bands
            ),
        }
    )


def verify_tile_candidates(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Verify a tile's probes against its targets and return edges between matching components.

    Only edges that merge two components are returned, so there are fewer edges than input rows.
    """
    shingles = flatten(tile["shingles"])
    weights = flatten(tile["weights"])
    sizes = pc.list_value_length(tile["shingles"]).to_numpy()
    mass = tile["mass"].to_numpy()
    offsets = sizes_to_offsets(sizes)
    row_ids = np.repeat(np.arange(len(tile)), sizes)
    is_target = tile["is_target"].to_numpy()
    index = np.flatnonzero(is_target[row_ids])
    index = index[np.argsort(shingles[index])]
    indexed_shingles = shingles[index]

    components = tile["component"].combine_chunks().dictionary_encode()
    labels = components.indices.to_numpy().copy()
    edges = []
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        is_candidate = is_target & (labels != labels[probe])
        if not is_candidate.any():
            continue
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        starts = np.searchsorted(indexed_shingles, shingles[probe_slice], "left")
        n_matches = (
            np.searchsorted(indexed_shingles, shingles[probe_slice], "right") - starts
        )
        matches = index[spans(starts, n_matches)]
        min_weights = np.minimum(
            weights[matches], np.repeat(weights[probe_slice], n_matches)
        )
        intersection = np.bincount(row_ids[matches], min_weights, len(tile))
        is_similar = config.is_reached(intersection, mass + mass[probe] - intersection)
        matched_labels = np.unique(labels[is_candidate & is_similar])
        edges += [(labels[probe], label) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[probe]
    endpoints = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table(
        [components.dictionary.take(end) for end in endpoints], ["node", "other"]
    )
