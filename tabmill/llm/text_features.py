"""Features that measure how closely a text resembles prose, computed per batch on executors."""

import string

import numpy as np
import pyarrow as pa

from tabmill.llm.words import HashedWords, byte_sizes, iter_text_chunks, joined_bytes

# Byte categories. The fraction of a text's bytes in each category is a feature.
BYTE_KINDS = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "brackets": b"()[]{}<>",
    "symbols": b"#$%&*+=@\\^_`|~",
    "non_ascii": bytes(range(128, 256)),
}
WORD_FEATURES = (
    "log_words",
    "bytes_per_word",
    "distinct_words",
    "commonest_word",
    "distinct_pairs",
    "commonest_pair",
    "distinct_phrases",
)
FEATURES = (*BYTE_KINDS, "closed_lines", *WORD_FEATURES)

PHRASE_WORDS = 5

_BYTE_KIND_TABLE = bytes(
    next(
        (kind for kind, members in enumerate(BYTE_KINDS.values()) if byte in members),
        255,
    )
    for byte in range(256)
)


def _byte_features(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = joined_bytes(texts)
    kinds = np.frombuffer(data.translate(_BYTE_KIND_TABLE), np.uint8)
    sizes = np.diff(offsets)
    n_kinds = len(BYTE_KINDS) + 1
    flat_indices = np.repeat(np.arange(len(texts)) * n_kinds, sizes) + np.minimum(
        kinds, n_kinds - 1
    )
    counts = (
        np.bincount(flat_indices, minlength=len(texts) * n_kinds)
        .reshape(-1, n_kinds)
        .T[:-1]
    )

    codes = np.frombuffer(data, np.uint8)
    line_ends = np.flatnonzero(codes == ord("\n"))
    text_indices = np.searchsorted(offsets, line_ends, "right") - 1
    has_terminal_punct = np.isin(codes[line_ends - 1], list(b".!?\"'"))
    return [
        *(counts / sizes),
        np.bincount(text_indices, has_terminal_punct) / np.bincount(text_indices),
    ]


def _repetition_ratios(ngrams: HashedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram ratio and the repeat ratio of its most frequent n-gram."""
    text_bits = len(ngrams.sizes).bit_length()
    keys = (ngrams.text_numbers.astype(np.uint64) << (64 - text_bits)) | (
        ngrams.hashes >> text_bits
    )
    keys, counts = np.unique(keys, return_counts=True)
    text_indices = (keys >> (64 - text_bits)).astype(np.int64)
    max_repeats = np.zeros(len(ngrams.sizes), np.int64)
    np.maximum.at(max_repeats, text_indices, counts - 1)
    sizes = np.maximum(ngrams.sizes, 1)
    return np.bincount(text_indices, minlength=len(sizes)) / sizes, max_repeats / sizes


def _word_features(texts: pa.Array) -> list[np.ndarray]:
    words = HashedWords.of(texts)
    return [
        np.log1p(words.sizes),
        byte_sizes(texts) / np.maximum(words.sizes, 1),
        *_repetition_ratios(words),
        *_repetition_ratios(words.shingles(2)),
        _repetition_ratios(words.shingles(PHRASE_WORDS))[0],
    ]


def text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of finite `FEATURES` values per text."""
    chunk_features = [
        np.column_stack(_byte_features(chunk) + _word_features(chunk))
        for chunk in iter_text_chunks(texts)
    ]
    return np.concat([np.empty((0, len(FEATURES))), *chunk_features])
