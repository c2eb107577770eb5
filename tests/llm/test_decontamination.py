"""Tests for benchmark decontamination. All questions and answers are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tabmill.llm.bm25 import BLOCK_SIZE, K1, B, Bm25Index, CollectionStats
from tabmill.llm.decontamination import drop_leaks, find_leaks, split_answers
from tabmill.llm.queries import benchmark_leaks
from tabmill.llm.words import HashedWords
from tests.llm.support import (
    DOC_SCHEMA,
    edited,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_tuples

ITEM_SCHEMA = "item_id bigint, question string, answer string"


def brute_force_bm25_scores(entries, query):
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean(list(map(len, entries)))
    for entry in entries:
        weights = {
            term: math.log(
                1 + (len(entries) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            * (tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(entry) / mean_length)))
            for term, tf in Counter(entry).items()
        }
        yield sum(weights[term] for term in set(query) & set(entry)) / sum(
            weights.values()
        )


def build_bm25_index(entries, threshold):
    lengths = np.array(list(map(len, entries)))
    _, doc_freqs = np.unique(
        [term for entry in entries for term in set(entry)], return_counts=True
    )
    stats = CollectionStats(len(entries), lengths.mean(), doc_freqs)
    words = HashedWords(np.concat(entries).astype(np.uint64), lengths)
    return Bm25Index.build(words, stats, threshold)


@pytest.mark.parametrize("threshold", [0.15, 0.5, 0.9])
def test_pruned_search_matches_brute_force(threshold):
    rng = np.random.default_rng(0)
    entries = [(rng.zipf(1.3, rng.integers(1, 30)) % 400).tolist() for _ in range(101)]
    queries = [
        (rng.zipf(1.3, 80) % 400).tolist() + entries[i] * (i % 2) for i in range(60)
    ]
    index = build_bm25_index(entries, threshold)
    term_ids = index.term_numbers(np.concat(queries).astype(np.uint64))
    query_ids = np.repeat(np.arange(len(queries)), list(map(len, queries)))
    hits = index.search(query_ids[term_ids >= 0], term_ids[term_ids >= 0])

    expected = {
        (query_id, entry_id): score
        for query_id, query in enumerate(queries)
        for entry_id, score in enumerate(brute_force_bm25_scores(entries, query))
        if score >= threshold
    }
    assert len(hits.scores) == len(expected) > 25
    assert dict(zip(zip(hits.queries, hits.entries), hits.scores)) == pytest.approx(
        expected
    )


def test_common_terms_only_retrieve_entries_without_rare_terms():
    common_terms = list(range(10))
    entries = [
        common_terms + list(range(10 * i, 10 * i + 10)) for i in range(1, 801)
    ] + [common_terms]
    index = build_bm25_index(entries, 0.5)
    term_ids = np.array(entries[100])
    ((_, blocks),) = index.visits(np.zeros_like(term_ids), term_ids)
    assert blocks.tolist() == [100 // BLOCK_SIZE, 800 // BLOCK_SIZE]
    assert index.search(np.zeros_like(term_ids), term_ids).entries.tolist() == [
        100,
        800,
    ]


def test_leaks_match_substring_search_on_sample_data(spark, data_dir):
    def normalize_text(row):
        return f" {' '.join(re.findall(r'[^\W_]+', (row['text'] or '').lower()))} "

    docs = {row["doc_id"]: normalize_text(row) for row in read_sample_rows(data_dir)}
    items = {
        row["item_id"]: normalize_text(row)
        for row in read_sample_rows(data_dir, "benchmark")
    }
    expected = [
        (doc, item) for doc in docs for item in items if items[item] in docs[doc]
    ]
    assert expected
    assert_rows(benchmark_leaks(spark, data_dir).select("doc_id", "item_id"), expected)


@pytest.mark.parametrize("index_bytes", [1500, 10**6])
def test_finds_items_of_any_length_at_any_offset(table, index_bytes):
    items = [
        (i, generate_text(f"q{i}", n), generate_text(f"a{i}", 3))
        for i, n in enumerate([2, 30, 61, 62, 400])
    ]
    docs = [
        (
            doc_id,
            " ".join(
                [
                    generate_text(doc_id, doc_id),
                    *items[doc_id % 5][1:],
                    generate_text(-1, doc_id % 7),
                ]
            ),
        )
        for doc_id in range(330)
    ]
    leaks = find_leaks(
        table(DOC_SCHEMA, docs), table(ITEM_SCHEMA, items), index_bytes=index_bytes
    )
    assert_rows(leaks, [(doc_id, doc_id % 5, 1.0, 1.0, 1.0) for doc_id in range(330)])


def test_scores_are_independent_of_benchmark_sharding(table):
    rows = [(i, generate_text(i, 40, n_distinct=300), None) for i in range(30)]
    items = table(ITEM_SCHEMA, rows)
    docs = table(DOC_SCHEMA, [(i, edited(text, [5, 25])) for i, text, _ in rows])
    unsharded_leaks = collect_tuples(find_leaks(docs, items))
    assert len({score for _, _, score, *_ in unsharded_leaks}) == len(rows)
    assert_rows(find_leaks(docs, items, index_bytes=3000), unsharded_leaks)


def test_retrieved_items_are_verified(table):
    question = generate_text("question", 40)
    answer = generate_text("answer", 20)
    docs = [
        (1, f"“{question.upper()}”? Answer — {answer.replace(' ', ', ')}!"),
        (2, f"{edited(question, [10, 30])} {answer}"),
        (3, question),
        (4, answer),
        (5, " ".join(sorted(f"{question} {answer}".split()))),
        (6, "Éloge or satire, which is it? Neither."),
        (7, "éloge or satire: which is it? It is a satire."),
    ]
    items = [
        (1, question, answer),
        (2, "Éloge or satire, which is it?", "It is a satire."),
    ]
    expected = [(1, 1, 1.0, 1.0), (2, 1, 0.95, 1.0), (3, 1, 1.0, 0.0), (4, 1, 0.0, 1.0)]
    leaks = find_leaks(table(DOC_SCHEMA, docs), table(ITEM_SCHEMA, items))
    assert_rows(leaks.drop("bm25"), [*expected, (7, 2, 1.0, 1.0)])


def test_split_answers_uses_last_sentence_as_answer(table):
    rows = [(1, "It rains. Why? Clouds. "), (2, "One sentence."), (3, None)]
    expected = [
        (1, "It rains. Why? ", "Clouds. "),
        (2, "One sentence.", None),
        (3, "", None),
    ]
    assert_rows(split_answers(table("item_id bigint, text string", rows)), expected)


def test_handles_edge_case_rows(table):
    leak = generate_text("leak", 20)
    items = table(
        ITEM_SCHEMA,
        [(None, leak, None), (None, leak, None), (1, None, None), (2, "yes", "")],
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "yes"),
        (None, leak),
        *[(4, f"{generate_text(0, 200_000)} {leak}")] * 2,
    ]
    docs = with_conflicting_columns(table(DOC_SCHEMA, rows))
    assert_rows(
        find_leaks(docs, items), [(i, None, 1.0, 1.0, None) for i in (None, 4, 4)]
    )
    clean_docs = drop_leaks(docs, with_conflicting_columns(items), index_bytes=100)
    assert clean_docs.dtypes == docs.dtypes
    assert_rows(clean_docs.select("doc_id", "text"), rows[:3])
    assert drop_leaks(docs, table(ITEM_SCHEMA, [])).count() == len(rows)
    assert find_leaks(table(DOC_SCHEMA, []), items).isEmpty()
