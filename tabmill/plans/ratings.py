"""Rating prediction and item recommendation with ALS."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.catalog import query
from tabmill.functions.numbers import is_finite
from tabmill.models.als import FactorModel
from tabmill.models.top_items import similar_items, top_unrated_items
from tabmill.operators.evaluation import compute_regression_metrics
from tabmill.operators.skew import LookupTable
from tabmill.operators.splitting import (
    DEFAULT_SEED,
    filter_test_rows,
    split_keyless,
    filter_train_rows,
    write_split,
)
from tabmill.sources.delimited import CsvLayout, Field
from tabmill.sources.tables import read_table
from tabmill.storage import new_scratch_path, store

RATING_CSV = CsvLayout(
    [Field("user_id", "bigint"), Field("item_id", "bigint"), Field("rating", "double")],
    has_header=False,
)

# ALS settings: latent factor count, iterations, regularization per rating and training fraction.
RANK = 10
ITERATIONS = 5
REG_PARAM = 0.1
TRAIN_SHARE = 0.9

N_RECOMMENDATIONS = 10


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return rows with a user ID, an item ID and a finite rating. Duplicates are kept."""
    has_ids = F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    return ratings.select(*RATING_CSV.names).where(has_ids & is_finite(F.col("rating")))


def fit_recommender(ratings: DataFrame) -> FactorModel:
    return FactorModel.fit(ratings, RANK, ITERATIONS, REG_PARAM)


def recommend_for_new_users(
    ratings: DataFrame, model_path: str, top_n: int = N_RECOMMENDATIONS
) -> DataFrame:
    """Fit new users against saved item factors, then score their rated and top unrated items.

    ``place`` is the recommendation rank and is null for items the user has already rated.
    ``n_ratings`` counts the user's ratings of items known to the model.
    """
    ratings = store(filter_valid_ratings(ratings))
    model = FactorModel.load(ratings.sparkSession, model_path).with_new_users(
        ratings, REG_PARAM
    )
    rated_pairs = ratings.select("user_id", "item_id").distinct()
    pairs = top_unrated_items(model, ratings, top_n).unionByName(
        rated_pairs, allowMissingColumns=True
    )
    users = model.table.where("side = 'user'").selectExpr(
        "entity_id AS user_id", "n_ratings"
    )
    pairs_with_factors = model.with_factors(
        LookupTable.of_stored(users, ["user_id"]).attach(pairs)
    )
    score = F.coalesce("score", model.dot_product()).alias("score")
    return pairs_with_factors.where("item_factors IS NOT NULL").select(
        "user_id",
        "item_id",
        "n_ratings",
        "place",
        score,
        "user_factors",
        "item_factors",
    )


@dataclass(frozen=True)
class RatingStudy:
    """Train a recommender and evaluate it on held-out ratings."""

    examples: DataFrame
    model: FactorModel

    @classmethod
    def fit(cls, ratings: DataFrame, train_share: float = TRAIN_SHARE) -> Self:
        examples = split_keyless(filter_valid_ratings(ratings), train_share)
        return cls(examples, fit_recommender(filter_train_rows(examples)))

    def predictions(self) -> DataFrame:
        return self.model.predict(self.examples)

    def holdout_error(self) -> DataFrame:
        """Return the test set metrics as a single row.

        ``n_cold`` counts cold-start rows, whose user or item is absent from the training set.
        """
        metrics = compute_regression_metrics(
            self.model.predict(filter_test_rows(self.examples)), "rating"
        )
        return metrics.select(
            F.lit(self.examples.count()).cast("bigint").alias("n_ratings"),
            F.col("n").alias("n_test"),
            F.col("n_unscored").alias("n_cold"),
            "rmse",
            "baseline_rmse",
            "r2",
        )

    def reports(self) -> dict[str, DataFrame]:
        return {"holdout_error": self.holdout_error()}


def _read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_ratings(read_table(spark, data_dir, "ratings"))


@query
def rating_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the recommender on 90% of the ratings and predict every rating."""
    return RatingStudy.fit(read_table(spark, data_dir, "ratings")).predictions()


@query
def rating_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recommender's holdout error and count the cold-start rows it cannot predict."""
    return RatingStudy.fit(read_table(spark, data_dir, "ratings")).holdout_error()


@query
def rating_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latent factors of each user and item, trained on all ratings."""
    return fit_recommender(_read_ratings(spark, data_dir)).table


@query
def rating_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten unrated items for each user."""
    ratings = _read_ratings(spark, data_dir)
    model = fit_recommender(ratings)
    recommendations = top_unrated_items(model, ratings, N_RECOMMENDATIONS)
    return model.with_items_of(recommendations).with_factors(recommendations)


@query
def rating_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's ten nearest neighbors by cosine similarity of their factors."""
    model = fit_recommender(_read_ratings(spark, data_dir))
    item_factors = LookupTable.of_stored(model.factors("item"), ["item_id"])
    return similar_items(model, N_RECOMMENDATIONS).join(item_factors.side, "item_id")


@query
def rating_train_test_split(
    spark: SparkSession,
    data_dir: str,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a deterministic train/test split of the ratings."""
    split_ratings = split_keyless(_read_ratings(spark, data_dir), train_share, seed)
    return write_split(split_ratings, new_scratch_path(spark, "rating-split"))


@query
def rating_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct raters of each item to identify items with low support.

    The count is exact. Pre-aggregating by item and user avoids skew by distributing a popular
    item's rows across all tasks.
    """
    by_item_user = _read_ratings(spark, data_dir).groupBy("item_id", "user_id")
    pair_totals = by_item_user.agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )
    return pair_totals.groupBy("item_id").agg(
        F.sum("n").alias("n_ratings"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
        F.count("*").alias("n_raters"),
    )
