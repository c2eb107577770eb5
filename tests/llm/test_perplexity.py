"""Tests for the Pitman-Yor language model and its Gibbs sampler.

"Customers", "tables" and "seating" are Chinese restaurant process terms.
"""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabmill.llm.exchange import Route
from tabmill.llm.perplexity import score_documents
from tabmill.llm.queries import language_model_scores
from tabmill.llm.restaurants import PitmanYorParams, RootTotals, Seating
from tabmill.llm.seating import (
    draw_tables,
    draw_log_gammas,
    log_stirling_numbers,
    table_moments,
)
from tabmill.llm.words import mix64
from tests.llm.support import (
    DOC_SCHEMA,
    collect_by_id,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_tuples

KEYS = mix64(np.arange(1, 40_001, dtype=np.uint64))
SHORT_CHAIN = PitmanYorParams(strength=2, root_strength=3, burn_in=0, n_samples=2)


def table_distribution(customers, rate, discount):
    log_weights = log_stirling_numbers(customers, discount)[-1] + math.log(
        rate
    ) * np.arange(customers + 1)
    return np.exp(log_weights - np.logaddexp.reduce(log_weights))


def test_stirling_numbers_equal_summed_seating_weights():
    seatings = {(): 1.0}
    for _ in range(6):
        next_seatings = Counter()
        for sizes, weight in seatings.items():
            next_seatings[*sizes, 1] += weight
            for i, size in enumerate(sizes):
                next_seatings[*sizes[:i], size + 1, *sizes[i + 1 :]] += weight * (
                    size - 0.3
                )
        seatings = next_seatings
    expected = [
        sum(w for sizes, w in seatings.items() if len(sizes) == n) for n in range(7)
    ]
    assert np.exp(log_stirling_numbers(6, 0.3)[6]) == pytest.approx(expected)


@pytest.mark.parametrize("shape", [0.2, 3.0, 1e6])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = np.exp(draw_log_gammas(np.full(len(KEYS), shape), KEYS, [1]))
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.08)


@pytest.mark.parametrize("customers", [2, 5, 40])
def test_sampled_table_counts_follow_conditional_distribution(customers):
    samples = draw_tables(
        np.full(len(KEYS), customers), np.ones(len(KEYS)), 0.7, KEYS, [1]
    )
    frequencies = np.bincount(samples, minlength=customers + 1) / len(KEYS)
    assert frequencies == pytest.approx(
        table_distribution(customers, math.e, 0.7), abs=0.01
    )


@pytest.mark.parametrize("rate", [0.01, 3, 100, 400, 5000])
def test_normal_approximation_is_accurate_for_large_counts(rate):
    probabilities = table_distribution(600, rate, 0.85)
    table_counts = np.arange(601)
    exact_mean = probabilities @ table_counts
    exact_std = math.sqrt(probabilities @ (table_counts - exact_mean) ** 2)
    approx_mean, approx_variance = table_moments(np.array([600]), np.log([rate]), 0.85)
    assert approx_mean[0] == pytest.approx(exact_mean, abs=0.15 * exact_std)
    assert math.sqrt(approx_variance[0]) == pytest.approx(exact_std, rel=0.1)


def test_gibbs_sampler_converges_to_exact_posterior_on_small_corpus():
    prior = PitmanYorParams(
        discount=0.6, strength=1, root_discount=0.3, root_strength=2, burn_in=0
    )
    contexts, words, customers = np.array([[0, 0, 1, 1], [0, 1, 0, 1], [4, 3, 3, 2]])
    counts = np.bincount(words, customers).astype(int)

    def rising_factorial(start, step, n):
        return math.prod(start + step * i for i in range(n))

    leaf_stirling, root_stirling = (
        np.exp(log_stirling_numbers(7, d))
        for d in (prior.discount, prior.root_discount)
    )
    weights = Counter()
    for tables in product(*(range(1, n + 1) for n in customers)):
        word_tables, context_tables = (
            np.bincount(group_ids, tables).astype(int)
            for group_ids in (words, contexts)
        )
        leaf_weight = leaf_stirling[customers, tables].prod() * math.prod(
            rising_factorial(1, 0.6, n) for n in context_tables
        )
        for root_tables in product(*(range(1, n + 1) for n in word_tables)):
            root_weight = (
                rising_factorial(2, 0.3, sum(root_tables))
                / rising_factorial(2, 1, word_tables.sum())
                / 3 ** sum(root_tables)
            )
            weights[tables] += (
                leaf_weight
                * root_weight
                * root_stirling[word_tables, root_tables].prod()
            )
    expected = np.average(list(weights), axis=0, weights=list(weights.values()))

    seating = Seating(KEYS[:2], contexts, words, customers, *np.zeros((2, 4), int))
    word_stats = [counts, 0, 0, 1]
    totals = RootTotals(2, 12, 2)
    n_sweeps = 1200
    for sweep in range(1, n_sweeps + 1):
        seating = seating.reseat(word_stats, totals, prior, sweep)
        joiners = [
            np.bincount(group_ids, seating.joiners).astype(int)
            for group_ids in (contexts, words)
        ]
        root_tables = totals.reseat(KEYS[:2], counts - joiners[1], prior, sweep)
        word_stats = [counts, *joiners, root_tables]
        totals = RootTotals(2, 12 - joiners[1].sum(), root_tables.sum())
    assert customers - seating.joiner_sum / n_sweeps == pytest.approx(expected, abs=0.1)


def test_sample_counts_are_exact_and_model_beats_unigram_baseline(spark, data_dir):
    texts = {row["doc_id"]: row["text"] or "" for row in read_sample_rows(data_dir)}
    tokens_by_id = {
        doc_id: [*text.encode().lower().split(), None] for doc_id, text in texts.items()
    }
    held_out = {
        doc_id for doc_id in tokens_by_id if zlib.crc32(b"%d" % doc_id) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in tokens_by_id.keys() - held_out
        for token in tokens_by_id[doc_id]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            doc_id in held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
        )
        for doc_id, tokens in tokens_by_id.items()
    ]
    scores = language_model_scores(spark, data_dir)
    assert_rows(scores.drop("score", "perplexity"), expected)
    model_score, unigram_score = (
        scores.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert unigram_score < model_score < 0


def test_model_learns_word_order(table):
    rng = random.Random(0)
    cycle = [f"w{i}" for i in range(30)] * 3
    texts = [
        " ".join(cycle[start : start + 40]) for start in rng.choices(range(30), k=60)
    ]
    eval_rows = [(-1, " ".join(cycle[:40])), (-2, " ".join(rng.sample(cycle[:40], 40)))]
    docs = table(DOC_SCHEMA, [*enumerate(texts), *eval_rows])
    scores = collect_by_id(score_documents(docs, F.expr("doc_id >= 0")))
    assert scores[-1].perplexity < 3 and scores[-2].perplexity > 30


def test_scores_match_closed_form_when_training_tokens_are_unique(table):
    prior = SHORT_CHAIN
    docs = table(DOC_SCHEMA, [(1, "a b c"), (2, "A b unknown")])
    unseen_weight = (prior.root_strength + 4 * prior.root_discount) / 5
    root_weights = dict.fromkeys("abc$", 1 - prior.root_discount + unseen_weight) | {
        "?": unseen_weight
    }

    def probability(context, word):
        n_pair = (context, word) in set(pairwise("$abc$"))
        n_context = context != "?"
        backoff_weight = prior.strength + prior.discount * n_context
        weight = n_pair * (1 - prior.discount) + backoff_weight * root_weights[word] / (
            prior.root_strength + 4
        )
        return weight / (prior.strength + n_context)

    expected = [
        (doc_id, sum(math.log10(probability(*pair)) for pair in pairwise(tokens)))
        for doc_id, tokens in [(1, "$abc$"), (2, "$ab?$")]
    ]
    scores = score_documents(docs, F.expr("doc_id = 1"), prior)
    assert_rows(scores.select("doc_id", "score"), expected)


def test_edge_case_scores_are_independent_of_sharding_and_routing(table, monkeypatch):
    rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (3, "a b"),
        (3, "a b"),
        (4, generate_text(0, 50_000, 40)),
    ]
    rows += [(i, generate_text(i, 200, 40) + " der" * 100) for i in range(5, 30)]
    docs = with_conflicting_columns(table(DOC_SCHEMA, rows))
    is_training = F.expr("doc_id < 25")
    scores = score_documents(docs, is_training, SHORT_CHAIN)
    expected = [
        (1, True, 1),
        (2, True, 1),
        (None, False, 3),
        (3, True, 3),
        (3, True, 3),
    ]
    assert_rows(
        scores.where("n_tokens < 9").select("doc_id", "is_training", "n_tokens"),
        expected,
    )
    monkeypatch.setattr(Route, "to", lambda n_buckets: Route(fan_out=2, n_hops=2))
    small_shard_scores = score_documents(
        docs.repartition(2), is_training, SHORT_CHAIN, 5000
    )
    assert_rows(small_shard_scores, collect_tuples(scores))


def test_scores_are_zero_without_training_rows(table):
    prior = PitmanYorParams(burn_in=0, n_samples=1)
    scores = score_documents(table(DOC_SCHEMA, [(1, "a b")]), F.lit(False), prior)
    assert_rows(scores.select("n_known", "unigram_score", "score"), [(0, 0.0, 0.0)])
    assert score_documents(table(DOC_SCHEMA, []), F.lit(True), prior).isEmpty()
