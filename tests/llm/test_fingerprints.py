"""Tests for multiset fingerprints."""

import hashlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tabmill.llm.__main__ import main
from tabmill.llm.fingerprints import (
    LANES,
    compare_versions,
    fingerprint,
    estimate_cosine_similarity,
    merge,
    update_fingerprint,
)
from tests.llm.support import (
    DOC_SCHEMA,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, evaluate_expression

# Spark hashes multiple values by chaining their hashes, starting from seed 42.
LANE_SEEDS = [
    xxhash.xxh64_intdigest(lane.to_bytes(4, "little"), 42) for lane in range(LANES)
]


def text_at(index):
    return F.col("value")[index]


def expected_fingerprint(text):
    lanes = np.zeros(LANES, np.int64)
    for paragraph, count in Counter(filter(None, (text or "").split("\n"))).items():
        digest = hashlib.sha256(paragraph.encode()).digest()
        hashes = [xxhash.xxh64_intdigest(digest, seed) for seed in LANE_SEEDS]
        lanes += count * (np.array(hashes, np.uint64).view(np.int64) >> 48)
    return lanes.astype(np.int32).tolist()


def generate_paragraphs(seeds):
    return "\n".join(generate_text(seed, 8) for seed in seeds)


def test_fingerprint_is_sum_of_paragraph_hashes(spark):
    texts = [
        None,
        "",
        "\n\n",
        "é😀",
        "a\n\nb",
        "x\n" * 70_000,
        generate_paragraphs(range(3000)),
    ]
    expected = list(map(expected_fingerprint, texts))
    assert evaluate_expression(spark, fingerprint(F.col("value")), texts) == expected


def test_fingerprint_ignores_order_but_counts_duplicates(spark):
    texts = ["a\nb\nb", "b\na\n\nb", "a\nb", "a\na\nb", "a\nb\nb "]
    first, shuffled, *others = evaluate_expression(
        spark, fingerprint(F.col("value")), texts
    )
    assert first == shuffled
    assert len(set(map(tuple, [first, *others]))) == 4


def test_incremental_update_matches_full_recompute(spark):
    edits = [["a\nb\nc", "b", "d\ne"], ["a", "a", None], [None, None, "a"]]
    update_expr = update_fingerprint(fingerprint(text_at(0)), text_at(1), text_at(2))
    updated = evaluate_expression(spark, update_expr, edits, "array<string>")
    assert updated == list(map(expected_fingerprint, ["a\nc\nd\ne", "", "a"]))


def test_merge_matches_fingerprint_of_combined_text(spark):
    merged = merge(fingerprint(text_at(0)), fingerprint(text_at(1)))
    expected = expected_fingerprint("b\nb\na")
    assert evaluate_expression(spark, merged, [["a\nb", "b"]], "array<string>") == [
        expected
    ]


def test_cosine_similarity_approximates_paragraph_overlap(spark):
    pairs = [
        [generate_paragraphs(range(40)), generate_paragraphs(range(n, n + 40))]
        for n in (0, 4, 20, 40)
    ]
    estimate = estimate_cosine_similarity(
        fingerprint(text_at(0)), fingerprint(text_at(1))
    )
    similarities = evaluate_expression(
        spark, estimate, [*pairs, ["", None], ["", "a"]], "array<string>"
    )
    assert similarities[1:4] == pytest.approx([0.9, 0.5, 0], abs=0.2)
    assert (similarities[0], *similarities[4:]) == (1, 1, 0)


def test_compare_versions_handles_edge_case_rows(table):
    rows = [
        (None, None, "a", ""),
        (1, "a\nb\nb", "b\nb\n\na", None),
        *[(2, "a", None, "a")] * 2,
    ]
    docs = with_conflicting_columns(
        table(f"{DOC_SCHEMA}, edited string, other string", rows)
    )
    expected = [
        (
            doc_id,
            expected_fingerprint(text),
            expected_fingerprint(edited),
            *similarities,
        )
        for (doc_id, text, edited, _), similarities in zip(
            rows, [(0, 1), (1, 0), (0, 1), (0, 1)]
        )
    ]
    assert_rows(compare_versions(docs), expected)
    assert compare_versions(docs.limit(0)).isEmpty()


def test_cli_writes_sample_fingerprints(spark, small_dir, tmp_path):
    main(["document_fingerprints", small_dir, "--output", str(tmp_path)])
    rows = read_sample_rows(small_dir)
    expected = [(row["doc_id"], expected_fingerprint(row["text"])) for row in rows]
    assert_rows(spark.read.parquet(f"{tmp_path}/document_fingerprints"), expected)
