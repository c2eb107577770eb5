"""Test queries against hand-built tables with known results.

Every table also includes edge-case rows. All data, including the malformed values, is synthetic.
"""

import math
from collections import Counter

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from tabmill.plans import (
    campaign,
    card_models,
    card_segments,
    cards,
    cars,
    embeddings,
    flowers,
    fuel,
    messages,
    ratings,
    sentiment,
    uploads,
)
from tabmill.sources.tables import read_table
from tests.support import accuracy, assert_rows, collect_tuples


@pytest.fixture
def store(table, tmp_path):
    """Return a Parquet table writer. Passing ``key`` prepends a zero-based ID column."""

    def write_table(name, schema, rows, key=None):
        if key:
            schema, rows = f"{key} bigint, {schema}", [
                (n, *row) for n, row in enumerate(rows)
            ]
        table(schema, rows).write.parquet(f"{tmp_path}/{name}.parquet")

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    return lambda query: query(spark, str(tmp_path)).toArrow().to_pandas()


def build_string_schema(columns):
    return ", ".join(f"{name} string" for name in columns)


def assert_same_groups(actual, expected):
    assert len(set(zip(actual, expected))) == len(set(actual)) == len(set(expected))


def test_regression_fits_linear_data_exactly_with_imputed_horsepower(store, run):
    rows = []
    for cylinders, hp, acceleration, year in np.random.default_rng(0).integers(
        4, 90, (40, 4)
    ):
        mpg = 3 - cylinders - (80 if hp % 2 else hp) / 4 + acceleration + 2 * year
        values = (
            mpg,
            cylinders,
            "?",
            "?" if hp % 2 else hp,
            "",
            acceleration,
            f" {year} ",
            "car",
        )
        rows.append(tuple(map(str, values)))
    edge_cases = [("NaN", *rows[0][1:]), (None,) * 8]
    store(
        "fuel_tests",
        build_string_schema(fuel.FUEL_CSV.names),
        rows + edge_cases,
        "test_id",
    )

    result = run(fuel.mpg_regression_job)
    metrics = run(fuel.mpg_holdout_scores)
    assert sorted(result["test_id"]) == list(range(40))
    assert_allclose(result["prediction"], result["mpg"])
    assert dict(zip(metrics["split"], metrics["n"])) == Counter(result["split"])
    assert_allclose(metrics[["rmse", "r2"]], [[0, 1], [0, 1]], atol=1e-5)


def test_tree_separates_species_on_single_feature(store, run):
    rows = [(5.0, 3.0, 1.0, 0.2, "short")] * 30 + [(5.0, 3.0, 6.0, 0.2, "long ")] * 29
    edge_cases = [(None, 3.0, 6.0, 0.2, "long "), (5.0, math.nan, 6.0, 0.2, "long ")]
    edge_cases += [(5.0, 3.0, 3.0, 0.2, name) for name in (None, "", "?")]
    schema = ", ".join(
        f"{field.name} {field.data_type}" for field in flowers.FLOWER_CSV.fields
    )
    store("flower_samples", schema, rows + edge_cases, "sample_id")

    result = run(flowers.species_tree_job)
    counts = Counter(
        zip(result["species"], result["label"], result["predicted_species"])
    )
    assert counts == {("long ", 0, "long "): 29, ("short", 1, "short"): 30}
    confusion = run(flowers.species_tree_confusion).set_index("predicted_species")
    assert dict(confusion["n"]) == Counter(result.query("split == 'test'")["species"])
    root = run(flowers.species_tree_nodes).set_index("node_id").loc[1]
    assert (root.feature, root.threshold, root.n) == ("petal_length", 3.5, 59)
    assert tuple(run(flowers.species_tree_summary).iloc[0]) == (
        "petal_length",
        1,
        1,
        1,
        3,
        2,
        4,
    )


def test_campaign_models_with_age_as_only_predictor(store, run):
    young = ("20", "single", "unknown", "yes")
    old = (" 6e1", "single", None, "no")
    rows = [young, old] * 60 + [("?", "married", "primary", "no"), (None,) * 4]
    columns = ["age", "marital", "education", "y", "in_default", "balance", "loan"]
    rows = [(*row, "no", "-5", "No") for row in rows]
    store("campaign_contacts", build_string_schema(columns), rows, "contact_id")

    pc1 = run(campaign.campaign_pca_components).query("component == 1 and loading != 0")
    assert pc1.to_numpy().tolist() == [[1, "age", 1, 1]]
    projected = run(campaign.campaign_pca_projection).sort_values("contact_id")
    assert_allclose(projected[["pc1", "residual"]], [[20, 0], [60, 0]] * 60)
    result = run(campaign.campaign_forest_job)
    confusion = run(campaign.campaign_forest_confusion)
    assert accuracy(result) == 1
    holdout = result.query("split == 'test'")
    assert dict(zip(confusion["prediction"], confusion["n"])) == Counter(
        holdout["label"]
    )
    assert set(run(campaign.campaign_forest_rules)["threshold"].dropna()) == {40}


def test_clustering_recovers_four_car_types(store, run):
    specs = [("two", "sedan"), (None, "sedan"), ("two", "Sedan"), ("four", "van")]
    specs = [(*spec, *map(str, car[2:])) for spec, car in zip(specs, cars.TYPICAL_CARS)]
    rows = [spec for i, spec in enumerate(specs) for _ in range(i + 1)]
    edge_cases = [("two", "sedan", "?", "9000", "20"), (None,) * 5]
    schema = build_string_schema(["doors", "body", "hp", "rpm", "mpg_city"])
    store("car_specs", schema, rows + edge_cases, "car_id")

    result = run(cars.car_clustering_job).sort_values("car_id")
    assert_same_groups(result["cluster_id"], rows)
    for query in (cars.car_cluster_sizes, cars.car_centers_refined):
        clusters = run(query).sort_values("n")
        assert list(clusters["n"]) == [1, 2, 3, 4]
        assert_allclose(clusters[list(cars.FEATURES)], cars.TYPICAL_CARS, atol=1e-9)
    costs = run(cars.car_cluster_count_sweep).groupby("k")["cost"].sum()
    assert list(costs.index[costs > 1e-9]) == [2, 3]


def test_embedding_models_separate_four_vectors_with_arbitrary_labels(store, run):
    vectors = (np.eye(64)[:4] * [[1], [2], [4], [8]]).tolist()
    rows = list(zip(vectors, [-7, 0, 3, 10**9])) * 20
    edge_cases = [(None, 0), ([1.0] * 63, 0)]
    edge_cases += [([1.0] * 63 + [x], 0) for x in (None, math.nan, -math.inf)]
    store(
        "embeddings", "embedding array<float>, label int", rows + edge_cases, "vec_id"
    )

    clusters = run(embeddings.embedding_clusters)
    assert sorted(clusters["vec_id"]) == list(range(80))
    assert_same_groups(clusters["cluster_id"], clusters["vec_id"] % 4)
    assert_allclose(clusters["squared_distance"], 0, atol=1e-12)
    assert accuracy(run(embeddings.embedding_pca_forest)) == 1


class TestAccountsThatDefaultWhenTheyPayLate:
    ROWS = [
        (n, 1000.0, "MF"[n % 2], 1.0, 1.0, 25.0 + n % 4 // 2, *[late] * 18, late)
        for n, late in enumerate([1.0] * 40 + [0.0] * 80)
    ]
    ODD = [(0, 1000.0, "U", *ROWS[0][3:]), (0, *ROWS[0][1:5], math.nan, *ROWS[0][6:])]

    @pytest.fixture(autouse=True)
    def tables(self, store):
        schema = ", ".join(
            f"{field.name} {field.data_type}" for field in cards.CARD_CSV.fields
        )
        store("card_accounts", schema, self.ROWS + self.ODD)
        records = [*self.ROWS, *self.ODD, cards.CARD_CSV.names, self.ROWS[0][:9], ()]
        lines = [(",".join(map(str, record)),) for record in records]
        store("card_lines", "raw_line string", lines, "line_id")

    def test_tree_models_have_perfect_accuracy(self, run):
        comparison = run(card_models.default_model_comparison).query("model != 'bayes'")
        assert set(comparison["accuracy"]) == {1}
        sweep = run(card_models.default_tree_depth_sweep)
        assert set(zip(sweep["n_rows"], sweep["test_accuracy"])) == {(120, 1)}
        assert set(sweep.query("is_best")["max_depth"]) == {2}

    def test_only_payment_history_features_have_importance(self, run):
        for query in (
            card_models.default_tree_summary,
            card_models.default_forest_importances,
        ):
            features = set(run(query).query("importance > 0")["feature"])
            assert features and features <= {
                *cards.DELAYS,
                *cards.BILLS,
                *cards.PAYMENTS,
            }

    def test_segments_match_sex_and_age_band(self, run):
        rates = run(card_segments.card_segment_default_rates).round(9)
        actual = set(
            zip(rates["sex"], rates["age_range"], rates["total"], rates["per_default"])
        )
        assert actual == {(sex, age, 30, 33) for sex in (1, 2) for age in (20, 30)}

    def test_study_drops_invalid_lines(self, run):
        result = run(card_models.card_default_study_job)
        assert sorted(result["line_id"]) == list(range(120))
        assert (
            accuracy(result, "tree_prediction")
            == accuracy(result, "forest_prediction")
            == 1
        )
        assert_same_groups(result["cluster_id"], result["custid"] % 4)


def test_text_classifiers_separate_disjoint_vocabularies(store, run):
    rows = [("spam", "WIN a\tprize")] * 15 + [("ham", "see you")] * 30
    edge_cases = [("Spam", "see"), (None, "YOU"), ("ham", None), ("ham", "  ")]
    store(
        "sms_messages",
        "category string, message string",
        rows + edge_cases,
        "message_id",
    )
    result = run(messages.sms_spam_job)
    assert (len(result), sum(result["label"]), accuracy(result)) == (49, 15, 1)
    sizes = run(messages.sms_vocabulary_size).set_index("scope")["n_terms"]
    assert dict(sizes) == {"spam": 3, "ham": 2, "all": 5}

    posts = [("positive", "Great"), ("negative", "dull")] * 20 + [
        ("neutral", "ok"),
        (None, "ok"),
    ]
    store("movie_posts", "sentiment string, post_text string", posts, "example_id")
    confusion = run(sentiment.sentiment_holdout_confusion)
    assert (confusion["n"].sum(), set(confusion["accuracy"])) == (40, {1})


def test_recommendations_match_unrated_items(store, run):
    rows = [
        (user, 2**40 + item, 2.0 + item) for user in range(4) for item in range(user, 4)
    ]
    edge_cases = [(None, 9, 1.0), (9, None, 1.0), (9, 9, None), (3, 2**40, math.nan)]
    store(
        "ratings",
        "user_id bigint, item_id bigint, rating double",
        rows * 2 + edge_cases,
    )
    result = run(ratings.rating_top_items)
    expected = [(user, 2**40 + item) for user in range(4) for item in range(user)]
    assert sorted(zip(result["user_id"], result["item_id"])) == expected


def test_species_tree_indexes_and_fits_high_cardinality_labels(store, run):
    rows = [(1.0 + n % 2, 1.0, 1.0, 1.0, "ab"[n % 2]) for n in range(600)]
    rows += [
        (None if n % 10 else 9.0, 1.0, 1.0, 1.0, f"typo {n:05}") for n in range(12_000)
    ]
    rows += [(None, 1.0, 1.0, 1.0, "never measured")] * 400
    feature_schema = ", ".join(f"{name} double" for name in flowers.MEASUREMENTS)
    store("flower_samples", f"{feature_schema}, species string", rows, key="sample_id")
    result = run(flowers.species_tree_job)
    labels = dict(zip(result["species"], result["label"]))
    assert len(result) == 1800
    assert (labels["a"], labels["b"], labels["typo 11990"]) == (1, 2, 11_993)
    assert list(result["prediction"]) == [
        labels[name] for name in result["predicted_species"]
    ]
    assert accuracy(result.query("label < 3")) == 1


def test_embedding_forest_handles_over_ten_thousand_labels(store, run):
    rows = [([float(n % 2)] * 64, -1 - n % 2) for n in range(400)]
    rows += [([5.0] * 64, n) for n in range(10_500)]
    store("embeddings", "embedding array<float>, label int", rows, key="vec_id")
    result = run(embeddings.embedding_pca_forest)
    assert sorted(result["label"]) == sorted(label for _, label in rows)
    assert set(result["prediction"]) <= set(result.query("split == 'train'")["label"])
    assert accuracy(result.query("label < 0")) == 1


def test_invalid_accounts_do_not_affect_predictions(spark, small_dir, tmp_path):
    accounts_df = read_table(spark, small_dir, "card_accounts")
    invalid_df = accounts_df.withColumn(
        "age", F.explode(F.array_repeat(F.lit(math.nan), 60))
    )
    accounts_df.union(invalid_df).write.parquet(f"{tmp_path}/card_accounts.parquet")
    expected = collect_tuples(card_models.default_forest_predictions(spark, small_dir))
    assert_rows(card_models.default_forest_predictions(spark, str(tmp_path)), expected)


class TestEightAccounts:
    # Sex, education, marriage, age, payment delay for each of the first three months, and label.
    ROWS = (
        ("M", 1.0, 1.0, 25.0, 1.0, 1.0),
        (" 1", 1.0, 1.0, 35.0, -3.0, 0.0),
        ("1.0", 2.0, 2.0, 45.0, 5.0, 0.0),
        ("F", 3.0, 2.0, 46.0, 7.0, 1.0),
        ("m", 6.0, 3.0, 30.0, None, 1.0),
        (None, None, None, 30.0, math.nan, 0.0),
        ("2", 3.0, 2.0, None, 0.0, None),
        ("2", 3.0, 2.0, None, 0.0, 0.0),
    )

    @pytest.fixture
    def result(self, spark, store, tmp_path):
        columns = ["education", "marriage", "age", *cards.DELAYS, "defaulted"]
        schema = f"sex string, {', '.join(f'{name} double' for name in columns)}"
        rows = [(*row[:4], *[row[4]] * 3, *[0.0] * 3, row[5]) for row in self.ROWS]
        store("card_accounts", schema, rows, key="custid")
        return lambda query: query(spark, str(tmp_path))

    def test_rates_by_sex(self, result):
        assert_rows(
            result(cards.default_rate_by_sex),
            [("Male", 3, 1, 33), ("Female", 5, 2, 40)],
        )

    def test_rates_by_marriage_and_education(self, result):
        expected = [
            ("Single", "Graduate", 2, 1, 50),
            ("Married", "University", 1, 0, 0),
        ]
        expected += [
            ("Married", "High School", 3, 1, 33),
            ("Others", "Others", 2, 1, 50),
        ]
        assert_rows(result(cards.default_rate_by_marriage_education), expected)

    def test_mean_delays_round_half_to_even(self, result):
        expected = [(0, 3, 1, 33), (2, 2, 0, 0), (4, 1, 1, 100), (None, 2, 1, 50)]
        assert_rows(result(cards.default_rate_by_pay_delay), expected)

    def test_ages_round_to_nearest_ten_with_ties_to_even(self, result):
        bands_df = result(card_segments.card_demographics_scaled).selectExpr(
            "custid", "features[3]"
        )
        assert_rows(bands_df, [(0, 20), (1, 40), (2, 40), (3, 50)])


def test_make_is_lowercased_first_word_of_car_name(store, run):
    names = ["Škoda 100", "  ŠKODA", "škoda-x 1", "ford\tt", "? x", "", " ", None]
    numeric_cols = [field.name for field in fuel.FUEL_CSV.fields[:-1]]
    rows = [(*["4"] * len(numeric_cols), name) for name in names]
    store(
        "fuel_tests",
        ", ".join(f"{n} string" for n in fuel.FUEL_CSV.names),
        rows,
        key="test_id",
    )
    result = run(fuel.mpg_regression_by_make)
    assert dict(zip(result["make"], result["n"])) == {
        "škoda": 2,
        "škoda-x": 1,
        "ford\tt": 1,
    }
    assert result["r2"].isna().all()


def test_only_unquoted_comma_truncates_message(store, run):
    lines = ["spam,win, now", 'ham,"yes, later"', "ham,fine,", "Spam,ok"]
    rows = [("sms", 1, line_no, line) for line_no, line in enumerate(lines, start=1)]
    schema = "feed string, file_id bigint, line_no bigint, raw_line string"
    store("upload_lines", schema, rows, key="line_id")
    expected = [
        [1, "win", True],
        [0, "yes, later", False],
        [0, "fine", True],
        [0, "ok", False],
    ]
    result = run(uploads.sms_csv_headerless).set_index("line_id").sort_index()
    assert result.values.tolist() == expected
