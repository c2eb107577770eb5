"""Tests for weighted source mixing."""

import re
from collections import Counter
from fractions import Fraction

import pytest

from tabmill.llm.mixing import MixPlan, MixConfig, apportion, mix_documents
from tabmill.llm.queries import source_mix
from tests.llm.support import (
    DOC_SCHEMA,
    collect_by_id,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_tuples

DOC_WITH_SOURCE_SCHEMA = f"{DOC_SCHEMA}, source string"


def compute_redistributed_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped_targets = {}
    while True:
        words_per_weight = (
            1.5 * sum(sizes.values()) - sum(capped_targets.values())
        ) / sum(weights.values())
        over_capacity = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 2 * sizes[source]
        ]
        if not over_capacity:
            return capped_targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in over_capacity:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def allocate_slots_sequentially(targets, capacities, n_slots):
    slot_counts, allocations = Counter(), []
    for _ in range(n_slots):
        eligible = [
            source
            for source in sorted(targets)
            if slot_counts[source] < capacities[source]
        ]
        selected = max(
            eligible,
            key=lambda source: Fraction(targets[source], 2 * slot_counts[source] + 1),
        )
        allocations.append((selected, slot_counts[selected], len(allocations)))
        slot_counts[selected] += 1
    return allocations


def make_corpus():
    sources = ["a", "a", "a", "b", "Z", "é", "😀", "￿", None]
    return [
        (i, generate_text(i, 20 + i % 50), sources[i % len(sources)])
        for i in range(270)
    ]


def test_apportion_assigns_slots_by_highest_quotient(table):
    targets, capacities = {"a": 53_000, "b": 24_000, "c": 24_000, "d": 900}, {
        "a": 1300,
        "d": 99,
    }
    capacities |= {"b": 2000, "c": 2000}
    rows = [
        (source, float(targets[source]), 10 * capacities[source] - 3)
        for source in targets
    ]
    sources = table("source_key string, target double, capacity bigint", rows)
    assert_rows(
        apportion(sources, 3000, 10),
        allocate_slots_sequentially(targets, capacities, 3000),
    )


def assert_mix_matches_reference(spark, data_dir, rows):
    mix = collect_by_id(source_mix(spark, data_dir))
    sizes, sampled_words = Counter(), Counter()
    for doc_id, text, source in rows:
        assert mix[doc_id].size == len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert 0 <= mix[doc_id].taken <= 2 * mix[doc_id].size
        sizes[source] += mix[doc_id].size
        sampled_words[source] += mix[doc_id].taken
    targets = compute_redistributed_targets(sizes)
    for doc_id, _, source in rows:
        assert mix[doc_id].source_size == sizes[source]
        assert mix[doc_id].target == pytest.approx(targets[source])
        assert sampled_words[source] == pytest.approx(
            targets[source], abs=MixConfig().block_words
        )


def test_sample_mix_meets_source_targets(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_sample_rows(data_dir)
    ]
    assert_mix_matches_reference(spark, data_dir, rows)


def test_mix_meets_targets_for_edge_case_sources(spark, table, tmp_path, join_strategy):
    rows = make_corpus() + [
        (300, None, "empty"),
        (301, " \n", "a"),
        (302, generate_text(0, 30_000), ""),
    ]
    table(DOC_WITH_SOURCE_SCHEMA, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_mix_matches_reference(spark, str(tmp_path), rows)


def test_shard_quotas_are_proportional_to_source_weights(table):
    docs = table(
        DOC_WITH_SOURCE_SCHEMA,
        [(i, generate_text(i, 40), "abc"[i % 3]) for i in range(120)],
    )
    quotas = MixPlan.plan(
        docs, MixConfig(scale=1, block_words=10, shard_blocks=80)
    ).quotas()
    expected_quotas = {"a": 50, "b": 20, "c": 10}
    assert_rows(
        quotas,
        [(shard, *quota) for shard in range(6) for quota in expected_quotas.items()],
    )


def test_sampling_depends_on_seed_not_row_order_or_partitioning(table):
    docs = table(DOC_WITH_SOURCE_SCHEMA, make_corpus())
    baseline = collect_tuples(MixPlan.plan(docs).uses())
    assert_rows(
        MixPlan.plan(
            table(DOC_WITH_SOURCE_SCHEMA, make_corpus()[::-1]).repartition(7)
        ).uses(),
        baseline,
    )
    assert set(collect_tuples(MixPlan.plan(docs, MixConfig(seed=1)).uses())) != set(
        baseline
    )


def test_mixed_corpus_matches_planned_word_counts(table):
    rows = make_corpus() + [
        (None, generate_text(0, 90), "a"),
        (1, None, "a"),
        *[(2, generate_text(1, 70), "b")] * 3,
    ]
    rows = [(*row, "stale") for row in rows]
    docs = with_conflicting_columns(
        table(f"{DOC_WITH_SOURCE_SCHEMA}, mix_pass string", rows)
    )
    mixed = mix_documents(docs)
    assert mixed.columns == [*docs.columns, "mix_shard", "mix_place"]

    planned = sorted(
        (row.place, row.pass_no, row.taken)
        for row in MixPlan.plan(docs).uses().collect()
    )
    mixed_rows = mixed.collect()
    assert (
        sorted(
            (row.mix_place, row.mix_pass, len(row.text.split())) for row in mixed_rows
        )
        == planned
    )
    assert {row.taken for row in mixed_rows} == {"mine"}


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_mix_is_empty_when_input_has_no_words(table, rows):
    assert mix_documents(table(DOC_WITH_SOURCE_SCHEMA, rows)).isEmpty()


def test_weights_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        MixConfig(weights=(1, 0))
