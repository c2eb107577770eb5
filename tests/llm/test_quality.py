"""Tests for the quality classifier and its additive model."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabmill.llm.additive_model import AdditiveModel, BoostingParams
from tabmill.llm.quality import QualityClassifier
from tabmill.llm.queries import quality_scores
from tabmill.llm.text_features import FEATURES, text_features
from tabmill.sources.tables import read_table
from tests.llm.support import (
    DOC_SCHEMA,
    collect_by_id,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_tuples

LABEL_SCHEMA = "doc_id bigint, label int"


def examples():
    """Return synthetic documents and labels: odd IDs are high quality, even IDs are spam."""
    docs = [
        (i, generate_text(i, 50 + i) if i % 2 else "BUY!!! " * (50 + i))
        for i in range(80)
    ]
    return docs, [(i, i % 2) for i in range(80)]


def test_extracts_expected_text_features():
    rows = text_features(pa.array(["Go go GO 1.\nok", None, ""]))
    features = dict(zip(FEATURES, rows[0]))
    expected = {
        "upper_case": 3 / 15,
        "digits": 1 / 15,
        "closed_lines": 1 / 2,
        "bytes_per_word": 3,
    }
    expected |= {
        "distinct_words": 3 / 5,
        "commonest_word": 2 / 5,
        "distinct_pairs": 3 / 4,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)
    assert np.isfinite(rows).all() and (rows[1] == rows[2]).all()


def test_pairwise_term_captures_interaction_missed_by_main_effects():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def held_out_accuracy(model):
        return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])

    main_effects_model = AdditiveModel.fit(
        features[:3000], labels[:3000], BoostingParams(n_pairs=0)
    )
    interaction_model = AdditiveModel.fit(
        features[:3000], labels[:3000], BoostingParams(n_pairs=1)
    )
    assert interaction_model.terms[-1].features == (1, 3)
    assert (
        held_out_accuracy(main_effects_model)
        < 0.6
        < 0.95
        < held_out_accuracy(interaction_model)
    )


def test_predicts_held_out_sample_labels(spark, data_dir):
    scores = collect_by_id(quality_scores(spark, data_dir))
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = [
        row
        for row in read_sample_rows(data_dir, "labels")
        if scores[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        predictions = [
            scores[row["doc_id"]].predicted for row in labels if row["quality"] == label
        ]
        assert np.mean(np.equal(predictions, label)) >= 0.9


def test_scores_are_independent_of_held_out_labels_and_extra_columns(
    spark, small_dir, tmp_path
):
    flipped = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels = read_table(spark, small_dir, "labels").withColumn("quality", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = (
        read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(
        quality_scores(spark, str(tmp_path)),
        collect_tuples(quality_scores(spark, small_dir)),
    )


def test_max_examples_limits_training_set_size(table):
    docs, _ = examples()
    labels = table(LABEL_SCHEMA, [(doc_id, 1) for doc_id, _ in docs])
    classifier = QualityClassifier.fit(table(DOC_SCHEMA, docs), labels, max_examples=20)
    assert classifier.model.intercept == pytest.approx(np.log(21))


def test_handles_edge_case_rows(spark, table):
    rows, labels = examples()
    rows += [
        (None, generate_text(0, 90)),
        (None, "BUY!!! " * 200_000),
        *rows[1:3],
        (90, None),
        (91, ""),
    ]
    labels += [(None, 1), (1, None), (3, 7), (90, 0), (91, 0), (999, 1), labels[0]]
    docs = with_conflicting_columns(table(DOC_SCHEMA, rows))
    classifier = QualityClassifier.fit(
        docs, with_conflicting_columns(table(LABEL_SCHEMA, labels))
    )
    filtered_docs = classifier.keep(docs)
    assert filtered_docs.dtypes == docs.dtypes
    assert_rows(
        filtered_docs.select("doc_id", "text"),
        [row for row in rows if (row[1] or "")[:1] == "w"],
    )
    n_cells = sum(term.table.size for term in classifier.model.terms)
    assert classifier.lookup_tables(spark).count() == n_cells + 1


def test_score_is_one_half_without_training_examples(table):
    classifier = QualityClassifier.fit(table(DOC_SCHEMA, []), table(LABEL_SCHEMA, []))
    assert_rows(
        table(DOC_SCHEMA, [(1, "a")]).select(classifier.score(F.col("text"))), [(0.5,)]
    )
    assert classifier.keep(table(DOC_SCHEMA, [])).isEmpty()
