"""Test the generic operators on small datasets and against brute-force results."""

import math

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from tabmill.functions.vectors import all_finite
from tabmill.operators import terms
from tabmill.operators.copies import (
    materialize_with_row_hash,
    with_duplicate_index,
    compute_value_counts,
)
from tabmill.operators.correlation import (
    compute_correlation_matrix,
    compute_label_correlations,
)
from tabmill.operators.drift import compute_drift_by_group
from tabmill.operators.evaluation import (
    compute_confusion_matrix,
    compute_threshold_curve,
    compute_regression_metrics,
)
from tabmill.operators.indexing import ValueIndex
from tabmill.operators.profiling import (
    audit_numeric_casts,
    compute_column_moments,
    compute_quantile_cuts,
    profile_schema,
)
from tabmill.operators.ranking import rank_rows, with_running_totals
from tabmill.operators.rates import compute_event_rates
from tabmill.operators.scaling import Standardizer
from tabmill.operators.skew import BROADCAST_THRESHOLD_KEY, LookupTable, SaltingPlan
from tabmill.operators.splitting import (
    assign_fold,
    split_keyless,
    assign_split,
    write_split,
)
from tests.support import assert_rows, assert_proportion, get_query_plan, collect_tuples


class TestCorrelation:
    SCHEMA = (
        "y double, near double, far_from_zero double, constant double, gappy double"
    )

    @pytest.fixture
    def frame(self):
        y, noise = np.random.default_rng(0).normal(size=(2, 200))
        with_nans = np.where(y > 0.5, np.nan, noise)
        return pd.DataFrame(
            {
                "y": y,
                "near": y + noise,
                "far_from_zero": 1e6 - y,
                "constant": 0.1,
                "gappy": with_nans,
            }
        )

    @staticmethod
    def expected(frame, a, b):
        pairs = frame[[a, b]].dropna()
        return len(pairs), None if "constant" in (a, b) else pairs[a].corr(pairs[b])

    def test_label_correlations(self, table, frame):
        features = list(frame.columns[1:])
        result = compute_label_correlations(
            table(self.SCHEMA, frame.to_numpy()), "y", features
        )
        assert_rows(
            result, [(name, *self.expected(frame, "y", name)) for name in features]
        )

    def test_matrix_across_multiple_arrow_batches(self, table, settings, frame):
        settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
        result = compute_correlation_matrix(
            table(self.SCHEMA, frame.to_numpy()), list(frame)
        )
        pairs = [(a, b) for a in frame for b in frame if a != b]
        assert_rows(result, [(*pair, *self.expected(frame, *pair)) for pair in pairs])

    def test_returns_null_when_column_is_constant_over_finite_pairs(self, table):
        rows = [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (9.0, None), (7.0, math.inf)]
        df = table("a double, b double", rows)
        assert_rows(
            compute_correlation_matrix(df, ["a", "b"]),
            [("a", "b", 3, None), ("b", "a", 3, None)],
        )
        assert_rows(compute_label_correlations(df, "a", ["b"]), [("b", 3, None)])


class TestProfiling:
    def test_nan_is_not_null(self, table):
        df = table(
            "`a b` double, c string", [(math.nan, None), (None, None), (1.0, "")]
        )
        assert_rows(
            profile_schema(df), [("a b", 1, "double", 3, 1), ("c", 2, "string", 3, 2)]
        )

    def test_cast_audit(self, table):
        rows = [("-2",), (" 1e1",), (None,), (" ? ",), (" ",), ("NaN",), ("1,5",)]
        assert_rows(
            audit_numeric_casts(table("x string", rows), ["x"]),
            [("x", 2, 3, 2, -2, 10)],
        )

    def test_moments(self, table):
        rows = [(1.0, 0.1, 5.0, None), (3.0, 0.1, None, None), (None, 0.1, None, None)]
        result = compute_column_moments(
            table("a double, b double, c double, d double", rows), "abcd"
        )
        expected = [
            ("a", 2, 2, 2**0.5),
            ("b", 3, 0.1, 0),
            ("c", 1, 5, None),
            ("d", 0, None, None),
        ]
        assert_rows(result, expected)

    def test_quantile_cuts_ignore_non_finite_values(self, table):
        rows = [(float(x), None) for x in [*range(1, 9), math.nan, math.inf]]
        result = compute_quantile_cuts(
            table("a double, b double", rows), ["a", "b"], n_bins=4
        )
        assert_rows(result, [("a", 1, 8, 2), ("a", 2, 8, 4), ("a", 3, 8, 6)])


def test_rates_round_half_up_and_count_rows_with_missing_flag(table):
    rows = [("a", 1.0), ("a", math.nan), *[("a", 0.0)] * 6, (None, None)]
    result = compute_event_rates(
        table("kind string, flag double", rows), ["kind"], "flag"
    )
    assert_rows(result, [("a", 8, 1, 13), (None, 1, None, None)])


class TestEvaluation:
    def test_confusion_matrix_by_group(self, table):
        rows = [("x", 0, 0), ("x", 0, 0), ("x", 1, 0), ("x", 1, None), ("y", 1, 1)]
        df = table("model string, label int, prediction int", rows)
        expected = [("x", 0, 0, 2, 0.5), ("x", 1, 0, 1, 0.5), ("x", 1, None, 1, 0.5)]
        assert_rows(
            compute_confusion_matrix(df, by=["model"]), [*expected, ("y", 1, 1, 1, 1)]
        )

    def test_regression_metrics_exclude_null_predictions(self, table):
        rows = [("x", 0.0, 1.0), ("x", 4.0, 3.0), ("x", 99.0, None), ("y", 0.1, 1.1)]
        df = table("part string, y double, prediction double", rows)
        expected = [("x", 3, 1, 1, 2, 0.75), ("y", 1, 0, 1, 0, None)]
        assert_rows(compute_regression_metrics(df, "y", by=["part"]), expected)


class TestScaling:
    ROWS = [(1.0, 0.1), (1.0, 0.1), (4.0, 0.1), (None, None)]

    def test_round_trip(self, table):
        df = table("a double, b double", self.ROWS)
        scaler = Standardizer.fit(df, ["a", "b"])
        scaled_df = scaler.scale(df).select("z_a", "z_b")
        inv_stddev = 3**-0.5
        assert_rows(
            scaled_df,
            [(-inv_stddev, 0), (-inv_stddev, 0), (2 * inv_stddev, 0), (None, None)],
        )
        assert_rows(scaler.restore(scaled_df).select("a", "b"), self.ROWS)
        assert_allclose(
            scaler.restore_points(scaler.scale_points([[7, 0.1]])), [[7, 0.1]]
        )

    def test_weighted_fit_treats_weights_as_row_counts(self, table):
        counts_df = compute_value_counts(
            table("a double, b double", self.ROWS), ["a", "b"]
        )
        scaler = Standardizer.fit_weighted(counts_df, ["a", "b"])
        assert_allclose([scaler.means, scaler.stddevs], [[2, 0.1], [3**0.5, 0]])

    def test_rounded_statistics_ignore_floating_point_noise(self):
        exact = Standardizer(["a", "b"], [1 / 3, 0.1], [3**0.5, 0.0])
        noisy = Standardizer(["a", "b"], [1 / 3 + 1e-16, 0.1], [3**0.5 - 1e-15, 0.0])
        assert exact != noisy
        assert exact.steadied() == noisy.steadied()
        assert_allclose(noisy.steadied().stddevs, exact.stddevs, rtol=1e-11)


class TestIndexing:
    NAMES = ["b", "b", "b", "é", "é", "a", "a", "Z", "Z", "", None]
    IN_ORDER = ["b", "Z", "a", "é", ""]

    @pytest.fixture
    def names(self, table):
        return table("id int, name string", enumerate(self.NAMES))

    def test_saved_index_round_trip(self, spark, names, join_strategy, tmp_path):
        ValueIndex.fit(names, "name").save(f"{tmp_path}/index")
        index = ValueIndex.load(spark, f"{tmp_path}/index")
        result = index.decode(
            index.encode(names, "name", "number"), "number", "decoded"
        )
        name_to_index = {name: i for i, name in enumerate(self.IN_ORDER)}
        expected = [
            (row_id, name, name_to_index.get(name), name)
            for row_id, name in enumerate(self.NAMES)
        ]
        assert_rows(result, expected)

    def test_label_order_matches_string_indexer(self, names):
        indexer = StringIndexer(inputCol="name", outputCol="number").fit(names)
        index_rows = ValueIndex.fit(names, "name").table.orderBy("index").collect()
        assert [row.value for row in index_rows] == indexer.labels == self.IN_ORDER

    def test_unseen_label_maps_to_null(self, names, table, join_strategy):
        index = ValueIndex.fit(names, "name")
        df = table("name string, number int", [("a", 2), ("new", 5), (None, None)])
        result = index.decode(
            index.encode(df, "name", "name"), "number", "number", recount=True
        )
        assert_rows(result, [(2, "a"), (None, None), (None, None)])


def test_running_totals_continue_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    totals_df = with_running_totals(
        spark.range(500), ["id"], {"n": F.lit(1), "half": F.col("id") / 2}
    )
    assert_rows(totals_df, [(n, n, n * (n - 1) / 4) for n in range(500)])


def test_threshold_curve(table):
    rows = [
        (0.9, 1),
        (0.5, 1),
        (0.5, 0),
        (0.1, 0),
        (0.1, 0),
        (None, 1),
        (0.3, 2),
        (0.3, None),
    ]
    df = table("score double, label int", rows)
    auc = 5.5 / 6
    expected = [
        (0.9, 1, 0, 1, 0.5, 0),
        (0.5, 2, 1, 2 / 3, 1, 1 / 3),
        (0.1, 2, 3, 0.4, 1, 1),
    ]
    assert_rows(compute_threshold_curve(df, "score"), [(*row, auc) for row in expected])
    assert_rows(
        compute_threshold_curve(df.where("score < 0.2"), "score"),
        [(0.1, 0, 2, 0, None, 1, None)],
    )


def test_drift(table, join_strategy):
    schema = "a double, constant double, unknown double"
    baseline_df = table(
        schema, [(value, 0.1, math.nan) for value in (1.0, 2.0, 2.0, 3.0)]
    )
    rows = [("x", 2.0, 0.1, 1.0), ("x", 2.0, None, 1.0)]
    rows += [("y", 2.5, 7.0, None), ("y", 9.5, 0.1, None)]
    current_df = table(f"file string, {schema}", rows)
    result = compute_drift_by_group(
        baseline_df, current_df, "file", baseline_df.columns
    )
    expected = [
        ("x", "a", 2, 4, 0, 0.25),
        ("x", "constant", 1, 4, None, 0),
        ("x", "unknown", 2, 0, None, None),
        ("y", "a", 2, 4, 4 / (2 / 3) ** 0.5, 0.75),
        ("y", "constant", 2, 4, None, 0.5),
        ("y", "unknown", 0, 0, None, None),
    ]
    assert_rows(result, expected)


def test_ranks_have_no_gaps_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = rank_rows(spark.range(1000), [F.desc("id")], "rank")
    assert ranked_df.select(F.spark_partition_id()).distinct().count() > 1
    assert_rows(ranked_df, [(999 - rank, rank) for rank in range(1000)])


class TestSkew:
    @pytest.mark.parametrize("keep_unmatched", [False, True])
    def test_lookup_matches_standard_join(self, table, join_strategy, keep_unmatched):
        df = table(
            "key string, id int", [(key, 1) for key in [*"aaaaaaaaabbx", *[None] * 3]]
        )
        lookup_df = table(
            "key string, value int", [("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)]
        )
        expected = collect_tuples(
            df.join(lookup_df, "key", "left" if keep_unmatched else "inner")
        )
        assert_rows(
            LookupTable.of(lookup_df, ["key"]).attach(df, keep_unmatched), expected
        )

    def test_large_values_exceed_broadcast_threshold(self, table, settings):
        settings(BROADCAST_THRESHOLD_KEY, "1000")
        for length, is_shuffled in [(10, False), (1000, True)]:
            lookup = LookupTable.of(
                table("key int, value string", [(1, "x" * length)]), ["key"]
            )
            plan = get_query_plan(lookup.attach(table("key int", [(1,)])))
            assert ("SortMergeJoin" in plan) == is_shuffled

    def test_salting_splits_only_hot_keys(self, spark):
        df = spark.range(9000).selectExpr("if(id % 3 = 0, -1, id % 100) AS key", "id")
        groups = (
            SaltingPlan.of(df, ["key"])
            .salt(df)
            .groupBy("key", "_salt")
            .count()
            .collect()
        )
        assert max(group["count"] for group in groups) < 400
        assert {group["key"] for group in groups if group["_salt"]} == {-1}


class TestCopies:
    def test_duplicates_are_indexed_from_zero(self, spark):
        df = spark.range(50_003).selectExpr("if(id < 3, NULL, 'a') AS value")
        grouped = with_duplicate_index(df, "n").groupBy("value")
        result = grouped.agg(
            F.count("*"), F.count_distinct("n"), F.min("n"), F.max("n")
        )
        assert_rows(result, [(None, 3, 3, 0, 2), ("a", 50_000, 50_000, 0, 49_999)])

    def test_row_hashes_are_unique_for_duplicates_and_stable_under_skew(self, spark):
        df = spark.range(6000).selectExpr("id DIV 2 AS value")
        expected = collect_tuples(materialize_with_row_hash(df, "n"))
        skewed_df = materialize_with_row_hash(
            df.union(spark.range(30_000).select(F.lit(-1))), "n"
        )
        assert skewed_df.select("n").distinct().count() == 36_000
        assert_rows(skewed_df.where("value >= 0"), expected)

    def test_wide_table_columns_can_be_renamed_after_hashing(self, spark):
        columns = [f"x{i}" for i in range(40)]
        wide_df = spark.range(9000).selectExpr(
            *(f"double(least(id, 6000)) AS {x}" for x in columns)
        )
        hashed_df = materialize_with_row_hash(wide_df.where(all_finite(columns)), "n")
        renamed_df = hashed_df.toDF(*(f"new_{name}" for name in hashed_df.columns))
        assert renamed_df.where("rand(1) < 2").toArrow().num_rows == 9000


class TestSplitting:
    def test_split_and_fold_proportions_and_seed_independence(self, spark):
        assignments_df = spark.range(20_000).select(
            assign_split(["id"], 0.7).alias("split"),
            assign_split(["id"], 0.7, seed=7).alias("other"),
            assign_fold(["id"], 3).alias("fold"),
        )
        pdf = assignments_df.toArrow().to_pandas()
        assert_proportion(pdf["split"] == "train", 0.7)
        assert_proportion(pdf["other"][pdf["split"] == "test"] == "train", 0.7)
        for fold in range(3):
            assert_proportion(pdf["fold"] == fold, 1 / 3)

    def test_keyless_split_is_partition_independent_and_handles_duplicates(
        self, spark, tmp_path
    ):
        df = spark.range(9000).selectExpr("if(id % 3 = 0, -1, id) AS value")
        written_rows = sorted(
            collect_tuples(write_split(split_keyless(df, 0.9), f"{tmp_path}/sets"))
        )
        assert [(value,) for value, _ in written_rows] == sorted(collect_tuples(df))
        assert_proportion([split == "train" for _, split in written_rows], 0.9)
        assert {path.name for path in tmp_path.glob("sets/*/")} == {
            "split=train",
            "split=test",
        }
        assert_rows(split_keyless(df.repartition(5), 0.9), written_rows)

    def test_rejects_out_of_range_train_fraction(self):
        with pytest.raises(ValueError, match="between 0 and 1"):
            assign_split(["id"], 70)


class TestTerms:
    @pytest.fixture
    def documents(self, table):
        return table(
            "id int, text string", enumerate(["b A a", "a " * 50_000 + "end", None])
        )

    def test_vocabulary_counts_documents_without_tokens(self, documents):
        common_idf = math.log(4 / 3)
        rare_idf = math.log(4 / 2)
        expected = [
            ("a", 50_002, 2, common_idf),
            ("b", 1, 1, rare_idf),
            ("end", 1, 1, rare_idf),
        ]
        assert_rows(terms.build_vocabulary(documents, "text"), expected)

    def test_tfidf(self, documents, join_strategy):
        common_idf = math.log(4 / 3)
        rare_idf = math.log(4 / 2)
        expected = [(0, "a", 2, 2 * common_idf), (0, "b", 1, rare_idf)]
        expected += [(1, "a", 50_000, 50_000 * common_idf), (1, "end", 1, rare_idf)]
        assert_rows(terms.tfidf(documents, "id", "text"), expected)

    def test_colliding_tokens_share_a_bucket(self, documents):
        expected = [(0, 3, [0], [3]), (1, 50_001, [0], [50_001]), (2, 0, [], [])]
        assert_rows(
            terms.compute_hashed_term_counts(documents, "id", "text", n_buckets=1),
            expected,
        )
