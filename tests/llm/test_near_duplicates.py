"""Tests for near-duplicate detection against a brute-force reference, and for its individual steps."""

import math
import random
from collections import Counter
from itertools import combinations, groupby
from statistics import median_high

import numpy as np
import pytest

from tabmill.llm.components import connected_components
from tabmill.llm.near_duplicates import drop_near_duplicates, find_duplicate_classes
from tabmill.llm.queries import near_duplicate_classes
from tabmill.llm.weighted_minhash import consistent_samples
from tabmill.llm.words import mix64
from tabmill.storage import ScratchSpace
from tests.llm.support import (
    DOC_SCHEMA,
    edited,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def compute_shingle_weights(shingles, doc_freq, n_texts):
    def idf(n):
        return 1 + math.log((n_texts + 100) / (n + 100))

    median = median_high(doc_freq[s] for s in shingles)
    weights = Counter()
    runs = [
        (rare, list(run))
        for rare, run in groupby(shingles, lambda s: 2 * doc_freq[s] < median)
    ]
    for i, (is_rare, run) in enumerate(runs):
        is_edit = is_rare and len(run) <= 10 and 0 < i < len(runs) - 1
        for shingle in run:
            weights[shingle] += idf(median) / 5 if is_edit else idf(doc_freq[shingle])
    return weights


def brute_force_duplicate_clusters(docs):
    min_id_by_text = {text: doc_id for doc_id, text in sorted(docs, reverse=True)}
    words_by_text = {text: text.encode().lower().split() for text in min_id_by_text}
    shingles_by_text = {
        text: [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))]
        for text, words in words_by_text.items()
    }
    doc_freq = Counter(
        shingle for shingles in shingles_by_text.values() for shingle in set(shingles)
    )
    weights = {
        text: compute_shingle_weights(shingles, doc_freq, len(shingles_by_text))
        for text, shingles in shingles_by_text.items()
    }
    total_weight = {text: shingles.total() for text, shingles in weights.items()}
    shared_shingles = {
        text: {s for s in shingles if doc_freq[s] > 1}
        for text, shingles in shingles_by_text.items()
    }

    def is_near_duplicate(a, b):
        intersection = sum(
            min(weights[a][s], weights[b][s])
            for s in shared_shingles[a] & shared_shingles[b]
        )
        return intersection >= 0.8 * (total_weight[a] + total_weight[b] - intersection)

    edges = [
        (min_id_by_text[a], min_id_by_text[b])
        for a, b in combinations(shingles_by_text, 2)
        if is_near_duplicate(a, b)
    ]
    labels = find_connected_components(min_id_by_text.values(), edges)
    return [(doc_id, labels[min_id_by_text[text]]) for doc_id, text in docs]


def test_minhash_collision_rate_matches_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    shingles = mix64(np.arange(1, 601, dtype=np.uint64))
    left, right = rng.uniform(0.2, 9, (2, 600))
    samples = [
        consistent_samples(shingles, weights, 4000, seed=1) for weights in (left, right)
    ]
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert np.mean(samples[0] == samples[1]) == pytest.approx(expected, abs=0.025)


def test_connected_components_handles_chains_stars_and_cycles(
    spark, table, join_strategy
):
    nodes = random.Random(0).sample(range(1000), 100)
    edges = list(zip(nodes[:15], nodes[1:16])) + [
        (nodes[20], node) for node in nodes[21:90]
    ]
    edges += [(nodes[91], nodes[92]), (nodes[92], nodes[91]), (nodes[95], nodes[95])]
    expected = [
        item
        for item in find_connected_components(nodes, edges).items()
        if item[0] != item[1]
    ]
    with ScratchSpace(spark) as scratch:
        assert_rows(
            connected_components(table("a int, b int", edges), scratch), expected
        )


def test_sample_clusters_match_brute_force(spark, data_dir):
    docs = [(row["doc_id"], row["text"] or "") for row in read_sample_rows(data_dir)]
    clusters = near_duplicate_classes(spark, data_dir)
    assert_rows(
        clusters.select("doc_id", "class_id"), brute_force_duplicate_clusters(docs)
    )


def test_clusters_match_brute_force_near_similarity_threshold(table, join_strategy):
    rng = random.Random(1)
    original = generate_text(0, 300)
    chain = [generate_text(1, 200)]
    edit_positions = [rng.sample(range(300), rng.randint(1, 5)) for _ in range(90)]
    variants = [
        edited(original, positions, f"e{i}")
        for i, positions in enumerate(edit_positions)
    ]
    for step in range(8):
        chain.append(edited(chain[-1], [20 * step + 5, 20 * step + 15]))
    texts = (
        variants
        + [edited(text, [7]) for text in variants[:20]]
        + chain
        + [chain[3]] * 60
    )
    texts += [generate_text(seed, 80) for seed in range(2, 30)]
    docs = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = brute_force_duplicate_clusters(docs)
    assert len({class_id for _, class_id in expected}) == 30

    clusters = find_duplicate_classes(
        table(DOC_SCHEMA, docs), shard_bytes=10_000, tile_shingles=5000
    )
    assert_rows(clusters.select("doc_id", "class_id"), expected)


def test_clusters_match_brute_force_for_heavily_edited_variants(table, join_strategy):
    rng = random.Random(1)
    original = generate_text(0, 300)
    edit_positions = [rng.sample(range(300), rng.randint(4, 10)) for _ in range(90)]
    variants = [
        edited(original, positions, f"e{i}")
        for i, positions in enumerate(edit_positions)
    ]
    texts = variants + [edited(text, [7]) for text in variants[:20]]
    docs = list(enumerate(texts + [generate_text(seed, 80) for seed in range(2, 30)]))
    expected = brute_force_duplicate_clusters(docs)
    assert 35 < len({class_id for _, class_id in expected}) < 100

    clusters = find_duplicate_classes(
        table(DOC_SCHEMA, docs), shard_bytes=10_000, tile_shingles=5000
    )
    assert_rows(clusters.select("doc_id", "class_id"), expected)


def test_detects_large_near_duplicate_cluster(table):
    rng = random.Random(2)
    original = generate_text(0, 200)
    variants = [
        edited(original, rng.sample(range(5, 195), 3), f"e{i}x") for i in range(600)
    ]
    texts = [original, *variants, *(generate_text(seed, 40) for seed in range(1, 401))]
    expected = [(i, 0 if i <= len(variants) else i) for i in range(len(texts))]
    clusters = find_duplicate_classes(table(DOC_SCHEMA, enumerate(texts)))
    assert_rows(clusters.select("doc_id", "class_id"), expected)


def test_shared_boilerplate_does_not_cause_false_positives(table):
    docs = [
        (i, f"{generate_text('notice', 200)} {generate_text(i, 15)}")
        for i in range(1000)
    ]
    assert (
        find_duplicate_classes(table(DOC_SCHEMA, docs))
        .where("class_size > 1")
        .isEmpty()
    )


def test_handles_edge_case_rows(table):
    long_text = generate_text(0, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "two words"),
        (4, "TWO  words"),
        (5, "two other words"),
    ]
    rows += [
        (6, long_text),
        (6, long_text),
        (7, edited(long_text, [59_000])),
        (6, generate_text(1, 30)),
    ]
    rows += [(None, generate_text(2, 30)), (8, generate_text(2, 30))]
    docs = with_conflicting_columns(table(DOC_SCHEMA, rows))

    expected = [
        (1, 1, 2),
        (2, 1, 2),
        (3, 3, 2),
        (4, 3, 2),
        (5, 5, 1),
        (6, 6, 3),
        (6, 6, 3),
    ]
    expected += [(7, 6, 3), (6, 6, 1), (None, None, 2), (8, None, 2)]
    assert_rows(
        find_duplicate_classes(docs).select("doc_id", "class_id", "class_size"),
        expected,
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows(
        deduplicated.select("doc_id", "text"), [rows[i] for i in (0, 2, 4, 5, 8, 9)]
    )


def test_handles_empty_input(table):
    assert find_duplicate_classes(table(DOC_SCHEMA, [])).isEmpty()
