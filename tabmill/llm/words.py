"""Texts as bytes and as hashed words, a whole batch at a time, inside tasks."""

import string
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabmill.arrays import sizes_to_offsets, batch_slices, spans
from tabmill.llm.documents import WHITESPACE

# Arrays over so much text stay in the processor's cache, and bound a task's memory.
CHUNK_BYTES = 2**19

# The increment of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_PREFIX_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def make_translation_table(separators: str) -> bytes:
    """A translation table that lower-cases A-Z and turns ASCII separators into spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


NON_WHITESPACE = make_translation_table(WHITESPACE)
LETTERS_AND_DIGITS = make_translation_table(WHITESPACE + string.punctuation)
LETTERS = make_translation_table(WHITESPACE + string.punctuation + string.digits)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, by the last step of SplitMix64."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """The size of each text with a closing line break."""
    return pc.binary_length(texts).fill_null(0).to_numpy() + 1


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Whole texts, about `CHUNK_BYTES` at a time."""
    return (texts[part] for part in batch_slices(byte_sizes(texts), CHUNK_BYTES))


def fold_unicode(texts: pa.Array) -> pa.Array:
    """Lower-case all scripts, and blank out Latin-1, general and CJK punctuation."""
    punctuation = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
    return pc.replace_substring_regex(pc.utf8_lower(texts), punctuation, " ")


def joined_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The texts in UTF-8, each closed by a line break, and their bounds."""
    pieces = texts.fill_null("").cast(pa.binary()).to_numpy(zero_copy_only=False)
    return b"\n".join([*pieces, b""]), sizes_to_offsets(byte_sizes(texts))


def _hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the start of every word between spaces. Words are read 8 bytes at a time."""
    data += b" " * 8
    edges = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != ord(" "), prepend=False)
    )
    starts, ends = edges[::2], edges[1::2]
    n_pieces = (ends - starts + 7) >> 3
    places = np.repeat(starts, n_pieces) + 8 * spans(0, n_pieces)
    remaining = np.repeat(ends, n_pieces) - places
    pieces = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[places]
    pieces &= _PREFIX_BYTE_MASKS.take(remaining, mode="clip")
    pieces += remaining.view(np.uint64) * GOLDEN_RATIO_64
    return np.add.reduceat(mix64(pieces), sizes_to_offsets(n_pieces)[:-1]), starts


class HashedWords(NamedTuple):
    """The 64-bit ``hashes`` of the words of some texts in order, and each text's word count."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes = NON_WHITESPACE) -> Self:
        hashes = [np.empty(0, np.uint64)]
        sizes = [np.empty(0, np.int64)]
        for chunk in iter_text_chunks(texts):
            data, bounds = joined_bytes(chunk)
            chunk_hashes, starts = _hash_words(data.translate(table))
            hashes.append(chunk_hashes)
            sizes.append(np.diff(np.searchsorted(starts, bounds)))
        return cls(np.concat(hashes), np.concat(sizes))

    @property
    def bounds(self) -> np.ndarray:
        return sizes_to_offsets(self.sizes)

    @property
    def text_numbers(self) -> np.ndarray:
        """For each word, the place of its text."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def shingles(self, width: int) -> Self:
        """Hash every run of ``width`` words. A shorter text is one run, an empty one has none."""
        padded = np.insert(self.hashes, np.repeat(self.bounds[1:], width), 0)
        runs = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
        for place in range(width):
            runs = mix64(runs + padded[place : place + len(runs)])
        sizes = np.maximum(self.sizes - width + 1, np.minimum(self.sizes, 1))
        return type(self)(
            runs[spans(sizes_to_offsets(self.sizes + width)[:-1], sizes)], sizes
        )
