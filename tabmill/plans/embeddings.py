"""Precomputed embeddings: k-means clustering, and classification after PCA."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.catalog import query
from tabmill.functions.numbers import is_finite
from tabmill.models.features import FeatureArray
from tabmill.models.kmeans import WeightedPoints
from tabmill.models.reduced_forest import TRAIN_FRACTION, ReducedForest
from tabmill.operators.evaluation import compute_confusion_matrix
from tabmill.operators.splitting import filter_test_rows
from tabmill.sources.tables import read_table

FEATURES = FeatureArray("embedding", width=64)
N_CLUSTERS = 4


def filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return rows whose ``embedding`` has the expected dimension and only finite elements."""
    vector = F.col(FEATURES.column)
    # array_contains returns null instead of false if the array has a null element.
    has_no_nulls = ~F.array_contains(vector, float("inf"))
    return embeddings.where(
        (F.size(vector) == FEATURES.width)
        & has_no_nulls
        & is_finite(F.array_min(vector))
        & is_finite(F.array_max(vector))
    )


@dataclass(frozen=True)
class EmbeddingStudy:
    """A random forest on three principal components. Labels may be any integers."""

    model: ReducedForest

    @classmethod
    def fit(cls, embeddings: DataFrame, train_share: float = TRAIN_FRACTION) -> Self:
        labelled = filter_valid_embeddings(embeddings).where("label IS NOT NULL")
        return cls(
            ReducedForest.fit(labelled, "vec_id", FEATURES, train_share, renumber=True)
        )

    def predictions(self) -> DataFrame:
        return self.model.predictions()

    def reports(self) -> dict[str, DataFrame]:
        return {
            "components": self.model.axes.loadings(self.model.examples.sparkSession),
            "confusion": compute_confusion_matrix(filter_test_rows(self.predictions())),
        }


@query
def embedding_pca_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce embeddings to three principal components and classify them, training on 70%."""
    return EmbeddingStudy.fit(read_table(spark, data_dir, "embeddings")).predictions()


@query
def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the unscaled embeddings into four k-means clusters."""
    vectors = filter_valid_embeddings(read_table(spark, data_dir, "embeddings"))
    points = WeightedPoints.of(
        vectors.withColumn("weight", F.lit(1)), FEATURES, ["vec_id"]
    )
    assignments = points.cluster(N_CLUSTERS).assign(vectors)
    return assignments.select("vec_id", "cluster_id", "center", "squared_distance")
