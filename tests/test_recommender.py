"""Test alternating least squares (ALS) and top-k item search against brute-force references."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tabmill.models import als_blocks, top_items
from tabmill.models.als import FactorModel
from tabmill.models.als_blocks import FACTOR_SCHEMA, FitSettings
from tests import brute_force
from tests.support import assert_rows, get_query_plan

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double"
RANK, PENALTY, SEED = 3, 0.1, 5
GUEST, HIT = -(2**63), 2**63 - 1


def skewed_ratings():
    """Generate random ratings with a hot user, a hot item and many ratings for that pair."""
    rng = np.random.default_rng(0)
    users = rng.integers(150, size=1200) << 32
    items = rng.integers(120, size=1200) << 32
    users[500:1000], items[800:] = GUEST, HIT
    ratings = rng.integers(-1, 11, size=1200).astype(float)
    return pd.DataFrame({"user_id": users, "item_id": items, "rating": ratings})


def build_factor_model(table, user_factors, item_factors):
    factors = {"user": user_factors, "item": item_factors}
    rows = [
        (side, entity_id, 1, vector)
        for side in factors
        for entity_id, vector in factors[side].items()
    ]
    return FactorModel(table(f"side string, {FACTOR_SCHEMA}", rows), RANK)


class TestFit:
    @pytest.mark.parametrize(
        ("ratings_per_block", "iterations"), [(10**6, 6), (300, 2), (60, 1)]
    )
    def test_matches_brute_force(
        self, table, monkeypatch, ratings_per_block, iterations
    ):
        monkeypatch.setattr(als_blocks, "VALUES_PER_ROW", 8)
        ratings_pdf = skewed_ratings()
        ratings_df = table(RATINGS_SCHEMA, ratings_pdf.itertuples(index=False))
        model = FactorModel.fit(
            ratings_df, RANK, iterations, PENALTY, SEED, ratings_per_block
        )

        item_ids = ratings_pdf["item_id"].unique()
        initial_factors = dict(
            zip(item_ids, FitSettings(1, RANK, PENALTY, SEED).start_factors(item_ids))
        )
        users, items = brute_force.alternating_least_squares(
            ratings_pdf, initial_factors, iterations
        )
        expected = [
            (side, entity_id, sum(ratings_pdf[f"{side}_id"] == entity_id), list(vector))
            for side, vectors in {"user": users, "item": items}.items()
            for entity_id, vector in vectors.items()
        ]
        assert_rows(model.table, expected)

    @pytest.mark.parametrize("huge", [1e30, 1e160, -1e307])
    def test_predicts_extreme_rating(self, table, huge):
        model = FactorModel.fit(
            table(RATINGS_SCHEMA, [(1, 1, huge), (2, 1, 3.0)]), RANK, 2, PENALTY
        )
        prediction = (
            model.predict(table(RATINGS_SCHEMA, [(1, 1, None)])).first().prediction
        )
        assert_allclose(prediction, huge)

    def test_extreme_ratings_on_hot_keys_produce_finite_factors(self, table):
        ratings_pdf = skewed_ratings()
        ratings_pdf.loc[[0, 600, 900, 901, 1100], "rating"] = [
            1e160,
            -1e200,
            1.7e308,
            1.7e308,
            1e300,
        ]
        ratings_df = table(RATINGS_SCHEMA, ratings_pdf.itertuples(index=False))
        model = FactorModel.fit(
            ratings_df, RANK, 2, PENALTY, SEED, ratings_per_block=2000
        )
        assert np.isfinite([row.factors for row in model.table.collect()]).all()
        assert model.predict(ratings_df).where("isnan(prediction)").isEmpty()

    def test_rejects_zero_penalty(self, table):
        with pytest.raises(ValueError, match="positive"):
            FactorModel.fit(table(RATINGS_SCHEMA, []), RANK, 1, penalty=0)


def test_loaded_model_predicts_null_for_unknown_ids(
    spark, table, join_strategy, tmp_path
):
    build_factor_model(table, {1: [1.0, 2.0, 3.0]}, {1: [9.0, 1.0, 0.5]}).save(
        f"{tmp_path}/model"
    )
    pairs_df = table(
        "user_id bigint, item_id bigint", [(1, 1)] * 5 + [(1, 2), (2, 1), (None, 1)]
    )
    expected = [(1, 1, 12.5)] * 5 + [(1, 2, None), (2, 1, None), (None, 1, None)]
    assert_rows(
        FactorModel.load(spark, f"{tmp_path}/model").predict(pairs_df), expected
    )


def test_broadcasts_most_rated_items_when_factors_exceed_threshold(table, settings):
    settings("spark.tabmill.broadcastBytes", "1000")
    rows = [("user", user, 1, [float(user), 1.0, 0.0]) for user in range(60)]
    rows += [("item", item, item, [100.0, float(item), 0.0]) for item in range(40)]
    model = FactorModel(table(f"side string, {FACTOR_SCHEMA}", rows), RANK)
    known_pairs = [(user, item) for user in (0, 7, 7, 59) for item in range(40)]
    unknown_pairs = [(1, 40), (60, 39), (None, 39), (1, None)]
    predictions_df = model.predict(
        table("user_id bigint, item_id bigint", known_pairs + unknown_pairs)
    )
    assert "BroadcastHashJoin [item_id" in get_query_plan(predictions_df)
    expected = [(user, item, 100.0 * user + item) for user, item in known_pairs]
    assert_rows(predictions_df, expected + [(*pair, None) for pair in unknown_pairs])


@pytest.mark.parametrize("block_size", [3, 1000])
def test_top_items_match_brute_force(table, join_strategy, monkeypatch, block_size):
    """Integer-valued factors cause many ties. User 0 rated all items and user 1 all but two."""
    monkeypatch.setattr(top_items, "QUERIES_PER_TILE", 16)
    rng = np.random.default_rng(0)
    users = dict(enumerate(rng.integers(-2, 3, size=(30, RANK)).astype(float)))
    items = dict(enumerate(rng.integers(-1, 5, size=(60, RANK)).astype(float)))
    users[2] = np.zeros(RANK)
    rated_pairs = [(0, item) for item in items] + [(1, item) for item in range(58)] * 2
    rated_pairs += zip(
        rng.integers(2, 30, size=300).tolist(), rng.integers(60, size=300).tolist()
    )

    ratings_df = table(
        "user_id bigint, item_id bigint", [*rated_pairs, (99, 5), (5, 99), (None, 5)]
    )
    result = top_items.top_unrated_items(
        build_factor_model(table, users, items), ratings_df, 5, block_size
    )
    assert_rows(
        result, brute_force.recommend_top_items(users, items, set(rated_pairs), 5)
    )


@pytest.mark.parametrize("items_per_tile", [2, 25])
def test_merges_top_items_across_shards(table, monkeypatch, items_per_tile):
    """Scores tie across item shards. User 0 rated all items and user 1 all but two."""
    monkeypatch.setattr(top_items, "ITEMS_PER_TILE", items_per_tile)
    rng = np.random.default_rng(1)
    users = dict(enumerate(rng.integers(-2, 3, size=(30, RANK)).astype(float)))
    items = dict(enumerate(rng.integers(-1, 3, size=(60, RANK)).astype(float)))
    users[GUEST], items[HIT] = np.zeros(RANK), np.full(RANK, 2.0)
    rated_pairs = [(0, item) for item in items] + [(1, item) for item in range(59)] * 2
    ratings_df = table("user_id bigint, item_id bigint", rated_pairs)
    result = top_items.top_unrated_items(
        build_factor_model(table, users, items), ratings_df, 5, 4
    )
    assert_rows(
        result, brute_force.recommend_top_items(users, items, set(rated_pairs), 5)
    )


def test_with_items_of_filters_item_factors(table):
    model = build_factor_model(
        table, {1: np.ones(RANK)}, {item: np.ones(RANK) for item in range(5)}
    )
    filtered_model = model.with_items_of(
        table("item_id bigint", [(2,), (2,), (4,), (9,), (None,)])
    )
    assert_rows(
        filtered_model.table.select("side", "entity_id"),
        [("user", 1), ("item", 2), ("item", 4)],
    )


def test_prunes_blocks_by_direction_when_norms_are_equal(table):
    vectors = np.random.default_rng(0).normal(size=(1100, RANK))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    users = dict(enumerate(vectors[:100]))
    items = dict(enumerate(unit_vectors[100:]))
    model = build_factor_model(table, users, items)
    empty_df = table("user_id bigint, item_id bigint", [])
    result = top_items.find_top_items(
        model.factors("user"), model.factors("item"), empty_df, 5, 32
    )
    assert_rows(result.best, brute_force.recommend_top_items(users, items, set(), 5))
    assert result.n_pairs_scored < 0.2 * len(users) * len(items)


def test_prunes_blocks_by_norm_when_direction_bounds_are_loose(table):
    rng = np.random.default_rng(0)
    users = dict(enumerate(rng.normal(size=(40, 10))))
    items = dict(enumerate(rng.normal(size=(2000, 10)) * rng.lognormal(size=(2000, 1))))
    model = build_factor_model(table, users, items)
    empty_df = table("user_id bigint, item_id bigint", [])
    result = top_items.find_top_items(
        model.factors("user"), model.factors("item"), empty_df, 3, 32
    )
    assert_rows(result.best, brute_force.recommend_top_items(users, items, set(), 3))
    assert result.n_pairs_scored < 0.1 * len(users) * len(items)


def test_similar_items_are_ranked_by_cosine_similarity(table):
    items = {
        1: [1e200, 0.0, 0.0],
        2: [3.0, 4.0, 0.0],
        3: [0.0, 0.0, 0.0],
        4: [-1.0, 0.0, 0.0],
    }
    expected = [(1, 1, 2, 0.6), (1, 2, 3, 0), (2, 1, 1, 0.6), (2, 2, 3, 0)]
    expected += [(3, 1, 1, 0), (3, 2, 2, 0), (4, 1, 3, 0), (4, 2, 2, -0.6)]
    assert_rows(
        top_items.similar_items(build_factor_model(table, {}, items), 2, block_size=2),
        expected,
    )


def test_new_user_factors_match_ridge_solution_for_fixed_items(table, join_strategy):
    ratings_pdf = skewed_ratings()
    rng = np.random.default_rng(1)
    items = {
        item: rng.normal(size=RANK) for item in ratings_pdf["item_id"].unique()[5:]
    }
    matched_pdf = ratings_pdf[ratings_pdf["item_id"].isin(items)]
    expected = [
        (
            "user",
            user,
            len(rows),
            list(brute_force.solve_ridge_factors(vectors, rows["rating"])),
        )
        for user, rows in matched_pdf.groupby("user_id")
        for vectors in [np.stack([items[item] for item in rows["item_id"]])]
    ]
    base_model = build_factor_model(
        table, {GUEST: np.ones(RANK), 5: np.ones(RANK)}, items
    )
    model = base_model.with_new_users(
        table(RATINGS_SCHEMA, ratings_pdf.itertuples(index=False)), PENALTY
    )
    assert_rows(model.table.where("side = 'user'"), expected)
