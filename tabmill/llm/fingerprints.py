"""Incremental multiset hashing of a text's paragraphs (AdHash; Bellare and Micciancio, 1997).

Each paragraph (a non-empty line) is hashed to a vector of 128 signed 16-bit integers. A fingerprint
is the sum of these vectors modulo 2**32, stored as an int array. It ignores paragraph order, counts
duplicates, and can be updated after an edit without reading the rest of the text.

Rows are processed independently. Null, empty and newline-only texts have an all-zero fingerprint.
The risk of accidental collisions is negligible, but an attacker could construct one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.llm.documents import text_or_empty
from tabmill.operators.projection import select_with_pushdown_barrier

LANES = 128


def _split_paragraphs(text: Column) -> Column:
    return F.array_remove(F.split(text_or_empty(text), "\n"), "")


def _add(lanes: Column, paragraphs: Column, sign: int) -> Column:
    """Add or subtract paragraph hashes. Each is one SHA-256, expanded to all lanes by xxHash64."""

    def add_hash(acc: Column, seed: Column) -> Column:
        return F.transform(
            acc, lambda lane, i: lane + sign * F.shiftright(F.xxhash64(i, seed), 48)
        )

    seeds = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))
    return F.aggregate(seeds, lanes.cast("array<bigint>"), add_hash)


def _wrap_to_int32(lanes: Column) -> Column:
    return F.transform(
        lanes, lambda lane: F.shiftright(F.shiftleft(lane, 32), 32).cast("int")
    )


def fingerprint(text: Column) -> Column:
    return _wrap_to_int32(
        _add(F.array_repeat(F.lit(0), LANES), _split_paragraphs(text), 1)
    )


def update_fingerprint(old_fp: Column, deleted: Column, inserted: Column) -> Column:
    """Update a fingerprint for deleted and inserted whole paragraphs, given as text or null."""
    return _wrap_to_int32(
        _add(
            _add(old_fp, _split_paragraphs(deleted), -1), _split_paragraphs(inserted), 1
        )
    )


def update_fingerprint_from_edit(
    old_fp: Column, old_text: Column, new_text: Column
) -> Column:
    """Update a fingerprint after an edit, hashing only the paragraphs that changed or moved."""

    def diff_paragraphs(text: Column, other: Column) -> Column:
        paragraph_arrays = _split_paragraphs(text), _split_paragraphs(other)
        return F.array_join(
            F.zip_with(*paragraph_arrays, lambda a, b: F.when(~a.eqNullSafe(b), a)),
            "\n",
        )

    return update_fingerprint(
        old_fp, diff_paragraphs(old_text, new_text), diff_paragraphs(new_text, old_text)
    )


def merge(left: Column, right: Column) -> Column:
    """Merge two fingerprints into the fingerprint of their combined paragraphs."""
    return _wrap_to_int32(F.zip_with(left, right, lambda a, b: a.cast("bigint") + b))


def to_hex(fp: Column) -> Column:
    """Format a fingerprint as a hex string with eight digits per lane."""
    digits = F.transform(
        fp, lambda lane: F.lpad(F.hex(lane.bitwiseAND(2**32 - 1)), 8, "0")
    )
    return F.array_join(digits, "")


def estimate_cosine_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity (0 to 1) of two texts' paragraph counts from fingerprints.

    Fingerprints are random projections of those counts, so the standard error is at most 0.09.
    Equal fingerprints score exactly 1, and an empty text scores 0 against any non-empty text.
    """

    def dot(a: Column, b: Column) -> Column:
        products = F.zip_with(a, b, lambda x, y: x.cast("double") * y)
        return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)

    estimate = F.try_divide(
        dot(left, right), F.sqrt(dot(left, left) * dot(right, right))
    )
    clipped = F.least(F.greatest(estimate, F.lit(0.0)), F.lit(1.0))
    return F.when(left == right, 1.0).otherwise(clipped)


def compare_versions(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Estimate the similarity of each ``text`` to its ``edited`` version and to an ``other`` text.

    Returns ``doc_id`` and the passthrough columns, followed by ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_other``.
    """
    text, edited, other, text_fp = map(F.col, ("text", "edited", "other", "own"))
    input_cols = (
        F.struct("doc_id", *passthrough_cols).alias("kept"),
        text,
        edited,
        other,
    )
    fingerprinted = select_with_pushdown_barrier(
        docs, *input_cols, fingerprint(text).alias("own")
    )
    comparison_fps = update_fingerprint_from_edit(text_fp, text, edited).alias(
        "edited"
    ), fingerprint(other).alias("other")
    return select_with_pushdown_barrier(
        fingerprinted, "kept", text_fp, *comparison_fps
    ).select(
        "kept.*",
        text_fp.alias("fingerprint"),
        edited.alias("edited_fingerprint"),
        estimate_cosine_similarity(text_fp, edited).alias("near_edited"),
        estimate_cosine_similarity(text_fp, other).alias("near_other"),
    )
