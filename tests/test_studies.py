"""Test queries that have no SQL specification using brute-force references and holdout accuracy."""

from collections import Counter

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.ml.feature import HashingTF

from tabmill.plans import (
    campaign,
    campaign_sql,
    card_models,
    card_segments,
    card_segments_sql,
    cards,
    cards_sql,
    cars,
    cars_sql,
    embeddings,
    flowers,
    flowers_sql,
    fuel,
    fuel_sql,
    messages,
    messages_sql,
    ratings,
    sentiment,
    uploads,
    uploads_sql,
)
from tabmill.sources.tables import create_small_df
from tests import brute_force
from tests.support import (
    accuracy,
    assert_rows,
    assert_proportion,
    majority_class_fraction,
    collect_tuples,
    run_sql,
)

PCA_COLUMNS = ["pc1", "pc2", "pc3"]


@pytest.fixture(scope="module")
def sql(data_dir):
    return lambda query: run_sql(data_dir, query).to_pandas()


@pytest.fixture(scope="module")
def run(spark, data_dir):
    """Run each query once per module and return the cached result as a pandas DataFrame."""
    cache = {}

    def run_query(query):
        if query not in cache:
            cache[query] = query(spark, data_dir).toArrow().to_pandas()
        return cache[query]

    return run_query


def get_train_test_sets(df, train_fraction, split_col="split"):
    assert set(df[split_col]) == {"train", "test"}
    assert_proportion(df[split_col] == "train", train_fraction)
    return df[df[split_col] == "train"], df[df[split_col] == "test"]


def assert_good_clustering(points, result, cost_share, improvement):
    """Assert that rows are assigned to the nearest center, cost is low and centers converged."""
    assigned_centers = np.stack(result["center"])
    cluster_ids = result["cluster_id"].to_numpy()
    assert set(cluster_ids) == {0, 1, 2, 3}
    centers = np.unique(assigned_centers, axis=0)
    assert len(centers) == 4
    costs = ((points - assigned_centers) ** 2).sum(axis=1)
    assert_allclose(costs, brute_force.squared_distances(points, centers).min(axis=1))
    assert costs.sum() < cost_share * points.var(axis=0).sum() * len(points)
    clusters = [points[cluster_ids == cluster_id] for cluster_id in range(4)]
    assert (
        sum(c.var(axis=0).sum() * len(c) for c in clusters)
        > (1 - improvement) * costs.sum()
    )


def test_mpg_regression_is_fitted_on_training_set(run, sql):
    result = run(fuel.mpg_regression_job)
    assert sorted(result["test_id"]) == sorted(
        sql(fuel_sql.IMPUTED_HORSEPOWER).dropna()["test_id"]
    )
    features = list(fuel.FEATURES)
    train, test = get_train_test_sets(result, 0.8)
    intercept, *coefficients = brute_force.fit_least_squares(
        train[features], train["mpg"]
    )
    assert_allclose(
        result["prediction"], intercept + result[features] @ coefficients, rtol=1e-9
    )
    for split in (train, test):
        assert_allclose(
            split["r2"], brute_force.r2(split["mpg"], split["prediction"]), rtol=1e-9
        )


class TestFlowers:
    @pytest.fixture
    def samples(self, sql):
        return sql(
            f"""SELECT * FROM flower_samples JOIN ({flowers_sql.SPECIES_INDEX}) USING (species)
            WHERE isfinite({" + ".join(flowers.MEASUREMENTS)}) ORDER BY sample_id"""
        )

    def test_tree_predicts_majority_class_per_leaf(self, run, samples):
        result = run(flowers.species_tree_job).sort_values("sample_id")
        input_cols = ["sample_id", "species", "label"]
        assert_array_equal(result[input_cols], samples[input_cols])
        train, test = get_train_test_sets(result, 0.7)
        points = samples[list(flowers.MEASUREMENTS)].to_numpy()
        assert result["leaf_id"].nunique() <= 64
        assert brute_force.leaves_are_disjoint_boxes(
            points, result["leaf_id"].to_numpy()
        )
        for _, leaf in train.groupby("leaf_id"):
            assert accuracy(leaf) == pytest.approx(majority_class_fraction(leaf))
        species_by_label = dict(zip(samples["label"], samples["species"]))
        assert_array_equal(
            result["predicted_species"], result["prediction"].map(species_by_label)
        )
        assert accuracy(test) >= 0.9

    def test_node_statistics_match_node_samples(self, run, samples):
        nodes = run(flowers.species_tree_nodes)
        masks = brute_force.compute_node_masks(nodes, samples)
        weighted_gini = dict(zip(nodes["node_id"], nodes["n"] * nodes["impurity"]))
        n_correct = 0
        for node in nodes.itertuples():
            counts = samples["species"][masks[node.node_id]].value_counts()
            assert (node.n, node.depth) == (counts.sum(), int(np.log2(node.node_id)))
            assert counts[node.predicted_species] == counts.max()
            assert node.impurity == pytest.approx(1 - ((counts / node.n) ** 2).sum())
            if node.feature is None:
                n_correct += counts.max()
            else:
                child_gini = (
                    weighted_gini[2 * node.node_id]
                    + weighted_gini[2 * node.node_id + 1]
                )
                assert child_gini < weighted_gini[node.node_id]
        assert nodes["depth"].max() <= 6
        assert n_correct >= 0.9 * len(samples)


class TestCampaign:
    @pytest.fixture
    def contacts(self, sql):
        return sql(f"{campaign_sql.ENCODED_CONTACTS} ORDER BY contact_id").dropna()

    @pytest.fixture
    def points(self, contacts):
        return contacts[list(campaign.FEATURES)].to_numpy()

    def test_components(self, run, points):
        axes, variance_ratios = brute_force.principal_axes(points)
        result = run(campaign.campaign_pca_components)
        loadings = result.pivot(index="component", columns="feature", values="loading")
        assert_allclose(loadings[list(campaign.FEATURES)], axes, atol=1e-9)
        assert_allclose(
            result["explained_variance"], variance_ratios[result["component"] - 1]
        )

    def test_projection(self, run, points):
        axes, _ = brute_force.principal_axes(points)
        result = run(campaign.campaign_pca_projection).sort_values("contact_id")
        assert_allclose(result[PCA_COLUMNS], points @ axes.T, atol=1e-9)
        centered = points - points.mean(axis=0)
        residuals = centered - centered @ axes.T @ axes
        assert_allclose(result["residual"], (residuals**2).sum(axis=1), atol=1e-9)

    def test_forest_beats_majority_baseline_on_test_set(self, run, contacts, points):
        result = run(campaign.campaign_forest_job).sort_values("contact_id")
        assert_array_equal(
            result[["contact_id", "label"]], contacts[["contact_id", "outcome"]]
        )
        axes, _ = brute_force.principal_axes(points)
        assert_allclose(result[PCA_COLUMNS], points @ axes.T, atol=1e-9)
        _, test = get_train_test_sets(result, 0.7)
        assert accuracy(test) >= majority_class_fraction(test) + 0.05

    def test_exported_rules_beat_majority_baseline(self, run, contacts):
        projected = run(campaign.campaign_pca_projection).sort_values("contact_id")
        trees = dict(list(run(campaign.campaign_forest_rules).groupby("tree_id")))
        assert set(trees) == {0, 1, 2, 3, 4}
        assert len({tuple(nodes["probability"]) for nodes in trees.values()}) == 5
        votes = np.zeros(len(projected))
        for nodes in trees.values():
            assert nodes["node_id"].max() < 64
            masks = brute_force.compute_node_masks(nodes, projected)
            for leaf in nodes[nodes["feature"].isna()].itertuples():
                votes[masks[leaf.node_id]] += leaf.probability
        scored = contacts.assign(label=contacts["outcome"], prediction=votes / 5 > 0.5)
        assert accuracy(scored) >= majority_class_fraction(scored) + 0.05


class TestCars:
    @pytest.fixture
    def points(self, sql):
        return (
            sql(f"{cars_sql.Z_SCORES} ORDER BY car_id").dropna().iloc[:, 1:].to_numpy()
        )

    @pytest.fixture
    def units(self, sql):
        moments = (
            sql(cars_sql.FEATURE_MOMENTS).set_index("feature").loc[list(cars.FEATURES)]
        )
        return moments["mean"].to_numpy(), moments["stddev"].to_numpy()

    def test_clusters_in_original_units(self, run, points, units):
        result = run(cars.car_clustering_job).sort_values("car_id")
        means, stddevs = units
        assert_allclose(
            result[list(cars.FEATURES)], points * stddevs + means, atol=1e-9
        )
        assert_good_clustering(points, result, cost_share=0.6, improvement=0.2)
        sizes = result.groupby("cluster_id")["car_id"].transform("size")
        assert_array_equal(result["cluster_size"], sizes)

    def test_silhouettes_match_pairwise_computation(self, run, points):
        result = run(cars.car_cluster_silhouette).sort_values("car_id")
        cluster_ids = (
            run(cars.car_clustering_job).sort_values("car_id")["cluster_id"].to_numpy()
        )
        assert_array_equal(result["cluster_id"], cluster_ids)
        is_member = cluster_ids[:, None] == np.arange(cars.N_CLUSTERS)
        sums = np.array(
            [((points - point) ** 2).sum(axis=1) @ is_member for point in points]
        )
        means = sums / (is_member.sum(axis=0) - is_member)
        intra = means[is_member]
        inter = np.where(is_member, np.inf, means).min(axis=1)
        assert_allclose(
            result["silhouette"], (inter - intra) / np.maximum(intra, inter)
        )
        cluster_silhouettes = result.groupby("cluster_id")["silhouette"].transform(
            "mean"
        )
        assert_allclose(result["cluster_silhouette"], cluster_silhouettes)
        assert_allclose(result["mean_silhouette"], result["silhouette"].mean())

    def test_refined_centers(self, run, points, units):
        means, stddevs = units
        initial_centers = (cars.TYPICAL_CARS - means) / stddevs
        centers, sizes, iterations = brute_force.lloyd_kmeans(points, initial_centers)
        result = run(cars.car_centers_refined).sort_values("cluster_id")
        assert_allclose(
            result[list(cars.FEATURES)], centers * stddevs + means, atol=1e-9
        )
        assert list(result["n"]) == sizes
        assert set(result["rounds"]) == {iterations}

    def test_cluster_count_sweep(self, run, points):
        result = run(cars.car_cluster_count_sweep).sort_values("cluster_id")
        total_cost = points.var(axis=0).sum() * len(points)
        assert_allclose(result["total_cost"], total_cost)
        assert set(result["k"]) == set(range(2, 9))
        for k, clusters in result.groupby("k"):
            distances = brute_force.squared_distances(
                points, np.stack(clusters["center"])
            )
            cluster_ids = distances.argmin(axis=1)
            assert_array_equal(clusters["n"], np.bincount(cluster_ids, minlength=k))
            assert_allclose(
                clusters["cost"], np.bincount(cluster_ids, distances.min(axis=1), k)
            )
            assert clusters["cost"].sum() < total_cost * (
                0.9 if k < 4 else 0.6 if k < 6 else 0.4
            )


class TestEmbeddings:
    @pytest.fixture
    def vectors(self, sql):
        return sql(
            """SELECT * FROM embeddings WHERE len(embedding) = 64
            AND len(list_filter(embedding, lambda x: isfinite(x))) = 64 ORDER BY vec_id"""
        )

    def test_clusters(self, run, vectors):
        result = run(embeddings.embedding_clusters).sort_values("vec_id")
        points = np.stack(vectors["embedding"]).astype(float)
        assert_array_equal(result["vec_id"], vectors["vec_id"])
        assert_good_clustering(points, result, cost_share=1.0, improvement=0.01)
        costs = ((points - np.stack(result["center"])) ** 2).sum(axis=1)
        assert_allclose(result["squared_distance"], costs)

    def test_forest_on_components(self, run, vectors):
        labelled = vectors.dropna()
        result = run(embeddings.embedding_pca_forest).sort_values("vec_id")
        assert_array_equal(result[["vec_id", "label"]], labelled[["vec_id", "label"]])
        points = np.stack(labelled["embedding"]).astype(float)
        axes, _ = brute_force.principal_axes(points)
        assert_allclose(result[PCA_COLUMNS], points @ axes.T, atol=1e-9)
        train, _ = get_train_test_sets(result, 0.7)
        assert set(result["prediction"]) <= set(train["label"])
        assert accuracy(train) > majority_class_fraction(train)


class TestCardHolders:
    def test_feature_bins(self, run, sql):
        accounts = sql(cards_sql.KNOWN_ACCOUNTS)
        result = run(cards.card_feature_bins).sort_values("cut_no")
        assert set(result["feature"]) == set(cards.FEATURES)
        for feature, cuts in result.groupby("feature"):
            values = np.sort(accounts[feature][np.isfinite(accounts[feature])])
            assert list(cuts["cut_no"]) == list(range(1, 32))
            assert set(cuts["n"]) == {len(values)}
            assert cuts["cut_value"].is_monotonic_increasing
            assert cuts["cut_value"].isin(values).all()
            ranks = cuts["cut_no"] / 32 * len(values)
            tolerance = 0.005 * len(values) + 1
            assert (
                values.searchsorted(cuts["cut_value"], "left") <= ranks + tolerance
            ).all()
            assert (
                values.searchsorted(cuts["cut_value"], "right") >= ranks - tolerance
            ).all()

    def test_drift_of_delivered_files(self, run, sql):
        known_accounts = sql(cards_sql.KNOWN_ACCOUNTS)
        result = run(cards.card_delivery_drift_job)
        delivered = sql(
            f"FROM ({cards_sql.PARSED_ACCOUNTS}) JOIN card_lines USING (line_id)"
        )
        accounts_by_file = dict(list(delivered.groupby("file_id")))
        assert len(result) == len(accounts_by_file) * len(cards.FEATURES)
        for row in result.itertuples():
            datasets = accounts_by_file[row.file_id], known_accounts
            current, baseline = (np.sort(df[row.feature].dropna()) for df in datasets)
            points = np.concat([current, baseline])
            cdfs = [
                vals.searchsorted(points, "right") / len(vals)
                for vals in (current, baseline)
            ]
            mean_shift = (current.mean() - baseline.mean()) / baseline.std(ddof=1)
            expected = [
                len(current),
                len(baseline),
                mean_shift,
                abs(cdfs[0] - cdfs[1]).max(),
            ]
            assert_allclose(row[3:], expected, atol=1e-9)

    def test_segments(self, run, sql):
        result = run(card_segments.card_holder_segments)
        demographics = result[list(card_segments.DEMOGRAPHICS)].to_numpy()
        expected = sql(card_segments_sql.SCALED_DEMOGRAPHICS)["features"]
        assert Counter(map(tuple, demographics)) == Counter(map(tuple, expected))
        points = brute_force.z_scores(demographics)
        assert_good_clustering(points, result, cost_share=0.75, improvement=0.1)

    def test_segment_default_rates(self, run, sql):
        columns = list(card_segments.DEMOGRAPHICS)
        accounts = sql(cards_sql.KNOWN_ACCOUNTS)
        accounts["age_range"] = accounts["age"].round(-1)
        valid_accounts = accounts[np.isfinite(accounts[columns]).all(axis=1)]
        result = run(card_segments.card_segment_default_rates).sort_values("cluster_id")
        stddevs = valid_accounts[columns].std()
        points, centers = (
            (df[columns] / stddevs).to_numpy() for df in (valid_accounts, result)
        )
        cluster_ids = brute_force.squared_distances(points, centers).argmin(axis=1)
        totals = np.bincount(cluster_ids)
        defaults = np.bincount(cluster_ids, valid_accounts["defaulted"].fillna(0))
        assert_array_equal(result[["total", "defaults"]].T, [totals, defaults])
        assert_array_equal(
            result["per_default"], np.floor(defaults * 100 / totals + 0.5)
        )
        segments = run(card_segments.card_holder_segments)
        assert_array_equal(totals, np.bincount(segments["cluster_id"]))


class TestDefaultModels:
    @pytest.fixture
    def examples(self, sql):
        return sql(cards_sql.FEATURE_VECTORS)

    @staticmethod
    def bag(df, *columns):
        keys = (df[name] for name in ("custid", "label", *columns))
        return Counter(zip(map(tuple, df["features"]), *keys))

    def test_decision_tree(self, run, examples):
        result = run(card_models.default_tree_predictions)
        assert self.bag(result) == self.bag(examples)
        train, test = get_train_test_sets(result, 0.7)
        leaf_ids = result["leaf_id"].to_numpy()
        assert len(set(leaf_ids)) <= 64
        assert brute_force.leaves_are_disjoint_boxes(
            np.stack(result["features"]), leaf_ids
        )
        assert_allclose(
            result["probability"], train.groupby("leaf_id")["label"].mean()[leaf_ids]
        )
        assert_array_equal(result["prediction"], result["probability"] > 0.5)
        assert accuracy(test) >= majority_class_fraction(test) + 0.02

    def test_forest_uses_same_train_test_split_as_tree(self, run):
        result = run(card_models.default_forest_predictions)
        tree_result = run(card_models.default_tree_predictions)
        assert self.bag(result, "split") == self.bag(tree_result, "split")
        assert_array_equal(result["prediction"], result["probability"] > 0.5)
        _, test = get_train_test_sets(result, 0.7)
        assert accuracy(test) >= majority_class_fraction(test) + 0.02

    def test_naive_bayes(self, run, examples):
        result = run(card_models.default_bayes_predictions)
        assert self.bag(result) == self.bag(examples)
        train, _ = get_train_test_sets(result, 0.7)
        expected = brute_force.bayes_predictions(
            np.stack(train["features"]), train["label"], np.stack(result["features"])
        )
        assert_array_equal(result["prediction"], expected)

    def test_comparison_matches_individual_models(self, run):
        comparison = run(card_models.default_model_comparison)
        for model, query in {
            "tree": card_models.default_tree_predictions,
            "forest": card_models.default_forest_predictions,
            "bayes": card_models.default_bayes_predictions,
        }.items():
            _, test = get_train_test_sets(run(query), 0.7)
            confusion = comparison[comparison["model"] == model].set_index(
                ["label", "prediction"]
            )
            assert dict(confusion["n"]) == Counter(
                zip(test["label"], test["prediction"])
            )
            assert_allclose(confusion["accuracy"], accuracy(test))

    def test_tree_summary_approximates_exact_tree(self, run, examples):
        result = (
            run(card_models.default_tree_summary)
            .set_index("feature")
            .reindex(cards.FEATURES)
        )
        expected = brute_force.exact_tree_importances(
            np.stack(examples["features"]),
            examples["label"].to_numpy().astype(float),
            depth=6,
        )
        assert_allclose(result["importance"], expected, atol=0.08)
        assert result["importance"].sum() == pytest.approx(1)
        ((depth, n_nodes, n_classes, n_features),) = (
            result.iloc[:, 1:].drop_duplicates().to_numpy()
        )
        assert (n_classes, n_features, n_nodes % 2) == (2, 23, 1)
        assert depth <= 6 and 2 * depth + 1 <= n_nodes < 2 ** (depth + 1)

    def test_top_forest_feature_is_a_payment_delay(self, run):
        result = run(card_models.default_forest_importances).sort_values("rank")
        assert sorted(result["feature"]) == sorted(cards.FEATURES)
        assert result["importance"].is_monotonic_decreasing
        assert result["importance"].sum() == pytest.approx(1)
        assert result["feature"].iloc[0] in cards.DELAYS

    def test_depth_sweep(self, run, examples):
        result = run(card_models.default_tree_depth_sweep)
        assert set(result["n_rows"]) == {len(examples)}
        fold_metrics = result.pivot(index="max_depth", columns="fold")
        assert list(fold_metrics.index) == [2, 4, 6, 8]
        assert set(fold_metrics["n_test"].sum(axis=1)) == {len(examples)}
        tolerance = 0.01 + 2 / len(examples) ** 0.5
        assert_allclose(fold_metrics["n_test"] / len(examples), 1 / 3, atol=tolerance)
        assert fold_metrics["train_accuracy"].diff().min(axis=None) >= 0
        mean_accuracy = fold_metrics["test_accuracy"].mean(axis=1)
        assert mean_accuracy.min() > majority_class_fraction(examples)
        assert_array_equal(
            result["is_best"], result["max_depth"] == mean_accuracy.idxmax()
        )

    def test_saved_forest_scores_delivered_accounts(self, run, sql):
        labels = sql(
            f"SELECT line_id, defaulted AS label FROM ({cards_sql.PARSED_ACCOUNTS})"
        )
        scored = run(card_models.default_forest_delivery_scoring).merge(labels)
        scored = scored.query("label in (0, 1)")
        assert accuracy(scored) >= majority_class_fraction(scored) + 0.02

        neg, pos = (
            scored["probability"][scored["label"] == label].to_numpy()
            for label in (0, 1)
        )
        auc = np.mean(
            [np.mean(neg < score) + np.mean(neg == score) / 2 for score in pos]
        )
        expected = [
            (cutoff, tp, fp, tp / (tp + fp), tp / len(pos), fp / len(neg), auc)
            for cutoff in np.unique(scored["probability"])
            for tp, fp in [(sum(pos >= cutoff), sum(neg >= cutoff))]
        ]
        assert_allclose(
            run(card_models.default_cutoff_job).sort_values("cutoff"), expected
        )
        assert auc >= 0.8

    def test_default_study_end_to_end(self, run, sql):
        features_sql = cards_sql.with_feature_list(cards_sql.PARSED_ACCOUNTS)
        lines = sql(
            f"SELECT * FROM ({features_sql}) WHERE defaulted IN (0, 1) ORDER BY line_id"
        )
        result = run(card_models.card_default_study_job).sort_values("line_id")
        assert_array_equal(
            result[["line_id", "custid", "label"]],
            lines[["line_id", "custid", "defaulted"]],
        )
        _, test = get_train_test_sets(result, 0.7)
        assert accuracy(test, "tree_prediction") > majority_class_fraction(test)
        assert accuracy(test, "forest_prediction") > majority_class_fraction(test)

        assert_proportion(test["bayes_split"] == "train", 0.7)
        features = np.stack(lines["features"])
        is_train = result["bayes_split"] == "train"
        train_labels = result["label"][is_train]
        expected = brute_force.bayes_predictions(
            features[is_train], train_labels, features
        )
        assert_array_equal(result["bayes_prediction"], expected)

        segmented = lines.assign(
            age=lines["age"].round(-1), cluster=list(result["cluster_id"])
        )
        assert set(segmented["cluster"]) == {0, 1, 2, 3}
        demographic_groups = segmented.groupby(["sex", "education", "marriage", "age"])
        assert demographic_groups["cluster"].nunique().max() == 1


class TestTexts:
    @pytest.fixture
    def tokenized(self, spark, sql):
        df = sql(
            f"""SELECT message_id, tokens, if(category = 'spam', 1, 0) AS label
            FROM ({messages_sql.TOKENS}) JOIN sms_messages USING (message_id) ORDER BY message_id"""
        )
        token_rows = [([token],) for token in set().union(*df["tokens"])]
        tf = HashingTF(inputCol="tokens", outputCol="vector")
        vectors = tf.transform(
            create_small_df(spark, token_rows, "tokens array<string>")
        ).collect()
        buckets = {token: vector.indices[0] for (token,), vector in vectors}
        return df.assign(
            counts=[Counter(map(buckets.get, tokens)) for tokens in df["tokens"]]
        )

    def test_hashed_term_frequencies(self, run, tokenized):
        result = run(messages.sms_hashed_tf).sort_values("message_id")
        assert_array_equal(result["message_id"], tokenized["message_id"])
        for row, expected in zip(result.itertuples(), tokenized["counts"]):
            assert list(zip(row.buckets, row.counts)) == sorted(expected.items())
            assert row.n_tokens == expected.total()

    def test_spam_filter(self, run, tokenized):
        result = run(messages.sms_spam_job).sort_values("message_id", ignore_index=True)
        assert_array_equal(
            result[["message_id", "label"]], tokenized[["message_id", "label"]]
        )
        train, test = get_train_test_sets(
            result.assign(counts=tokenized["counts"]), 0.7
        )
        term_freq = np.zeros((2, 2**18))
        doc_freq = np.zeros(2**18)
        for label, counts in zip(train["label"], train["counts"]):
            term_freq[label, list(counts)] += list(counts.values())
            doc_freq[list(counts)] += 1
        idf = np.log((len(train) + 1) / (doc_freq + 1))
        smoothed_tfidf = term_freq * idf + 1
        ham, spam = idf * np.log(
            smoothed_tfidf / smoothed_tfidf.sum(axis=1, keepdims=True)
        )
        log_prior = np.log(
            (train["label"].sum() + 1) / (len(train) - train["label"].sum() + 1)
        )
        llr = [
            sum(n * (spam[b] - ham[b]) for b, n in row.items())
            for row in tokenized["counts"]
        ]
        assert_array_equal(result["prediction"], log_prior + np.array(llr) > 0)
        assert accuracy(test) >= majority_class_fraction(test) + 0.04

        confusion = run(messages.sms_spam_confusion).set_index(["label", "prediction"])
        assert dict(confusion["n"]) == Counter(zip(test["label"], test["prediction"]))
        assert_allclose(confusion["accuracy"], accuracy(test))

    def test_vocabulary_size(self, run, tokenized):
        result = run(messages.sms_vocabulary_size).set_index("scope")
        for scope, labels in {"spam": [1], "ham": [0], "all": [0, 1]}.items():
            docs = tokenized["tokens"][tokenized["label"].isin(labels)]
            row = result.loc[scope]
            assert (row.n_messages, row.n_tokens) == (len(docs), sum(map(len, docs)))
            assert row.n_terms == pytest.approx(len(set().union(*docs)), rel=0.05)
            assert row.terms_per_bucket == row.n_terms / 262144

    def test_sentiment_on_held_out_posts(self, run, sql):
        result = run(sentiment.sentiment_holdout_confusion)
        posts = result.loc[result.index.repeat(result["n"])]
        counts = sql("SELECT sentiment FROM movie_posts")["sentiment"].value_counts()
        assert dict(posts["sentiment"].value_counts()) == dict(
            counts[["positive", "negative"]]
        )
        for _, class_posts in posts.groupby("sentiment"):
            assert_proportion(class_posts["split"] == "train", 0.7)
        for _, split in posts.groupby("split"):
            assert_allclose(
                split["accuracy"], (split["sentiment"] == split["predicted"]).mean()
            )
        assert result["accuracy"].min() >= 0.75


class TestRatings:
    USABLE = (
        "SELECT * FROM ratings WHERE user_id + item_id IS NOT NULL AND isfinite(rating)"
    )

    @pytest.fixture
    def usable(self, data_dir):
        return Counter(collect_tuples(run_sql(data_dir, self.USABLE)))

    @pytest.fixture
    def factors(self, run):
        by_side = run(ratings.rating_factors).groupby("side")
        return {
            side: dict(zip(rows["entity_id"], rows["factors"]))
            for side, rows in by_side
        }

    @staticmethod
    def bag(df, *columns):
        return Counter(
            zip(*(df[name] for name in ("user_id", "item_id", "rating", *columns)))
        )

    def test_train_test_split(self, run, usable):
        result = run(ratings.rating_train_test_split)
        assert self.bag(result) == usable
        get_train_test_sets(result, 0.9)
        for key in ("user_id", "item_id"):
            groups = result.drop_duplicates().groupby(key)["split"]
            assert (groups.nunique()[groups.size() >= 200] == 2).all()

    def test_item_factors_are_optimal_given_user_factors(self, run, sql, factors):
        valid_ratings = sql(self.USABLE)
        for side, entities in run(ratings.rating_factors).groupby("side"):
            counts = dict(zip(entities["entity_id"], entities["n_ratings"]))
            assert counts == Counter(valid_ratings[f"{side}_id"])
        residuals = []
        for item, item_ratings in valid_ratings.groupby("item_id"):
            user_factors = np.stack(
                [factors["user"][user] for user in item_ratings["user_id"]]
            )
            expected = brute_force.solve_ridge_factors(
                user_factors, item_ratings["rating"]
            )
            assert_allclose(factors["item"][item], expected, atol=1e-8)
            residuals.extend(user_factors @ expected - item_ratings["rating"])
        assert (
            np.sqrt(np.mean(np.square(residuals))) < 0.6 * valid_ratings["rating"].std()
        )

    def test_held_out_predictions(self, run):
        result = run(ratings.rating_prediction_job)
        stored_split = run(ratings.rating_train_test_split)
        assert self.bag(result, "split") == self.bag(stored_split, "split")
        train, test = get_train_test_sets(result, 0.9)
        seen = result["user_id"].isin(train["user_id"]) & result["item_id"].isin(
            train["item_id"]
        )
        assert_array_equal(result["prediction"].notna(), seen)
        scored = test.dropna()
        rmse = np.sqrt(((scored["rating"] - scored["prediction"]) ** 2).mean())
        baseline_rmse = scored["rating"].std(ddof=0)
        assert rmse < 0.7 * baseline_rmse

        counts = [len(result), len(test), len(test) - len(scored)]
        metrics = [rmse, baseline_rmse, 1 - (rmse / baseline_rmse) ** 2]
        assert_allclose(run(ratings.rating_holdout_error), [counts + metrics])

    def test_top_items(self, spark, data_dir, usable, factors):
        rated_pairs = {(user, item) for user, item, _ in usable}
        expected = [
            (
                user,
                rank,
                item,
                score,
                list(factors["user"][user]),
                list(factors["item"][item]),
            )
            for user, rank, item, score in brute_force.recommend_top_items(
                factors["user"], factors["item"], rated_pairs, 10
            )
        ]
        assert_rows(ratings.rating_top_items(spark, data_dir), expected)

    def test_similar_items(self, run, factors):
        ids = list(factors["item"])
        vectors = np.stack(list(factors["item"].values()))
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        normalized = dict(zip(ids, vectors / np.where(norms > 0, norms, 1)))
        item_matrix = np.stack(list(normalized.values()))
        result = run(ratings.rating_similar_items)
        assert len(result) == 10 * len(ids)
        for item, rows in result.sort_values("place").groupby("item_id"):
            similarities = np.delete(item_matrix @ normalized[item], ids.index(item))
            assert_allclose(
                rows["similarity"], np.sort(similarities)[:-11:-1], atol=1e-9
            )
            expected = [
                normalized[other] @ normalized[item]
                for other in rows["similar_item_id"]
            ]
            assert_allclose(rows["similarity"], expected, atol=1e-9)

    def test_new_user_recommendations(self, run, sql, factors):
        uploaded = sql(f"FROM ({uploads_sql.RATINGS}) WHERE COLUMNS(*) IS NOT NULL")
        item_factors, user_factors = factors["item"], {}
        valid = uploaded[uploaded["item_id"].isin(item_factors)]
        for user, rows in valid.groupby("user_id"):
            item_matrix = np.stack([item_factors[item] for item in rows["item_id"]])
            user_factors[user] = brute_force.solve_ridge_factors(
                item_matrix, rows["rating"]
            )
        pairs = set(zip(valid["user_id"], valid["item_id"]))
        counts = Counter(valid["user_id"])
        expected = [
            (user, 0, item, user_factors[user] @ item_factors[item])
            for user, item in pairs
        ]
        expected += brute_force.recommend_top_items(
            user_factors, item_factors, pairs, 10
        )

        result = run(uploads.rating_new_user_job).fillna({"place": 0})
        result = result.sort_values(["user_id", "place", "item_id"])
        assert_allclose(
            result["score"], [score for *_, score in sorted(expected)], atol=1e-8
        )
        assert list(result["n_ratings"]) == [counts[user] for user in result["user_id"]]
        products = np.stack(result["user_factors"]) * np.stack(result["item_factors"])
        assert_allclose(products.sum(axis=1), result["score"], atol=1e-8)
