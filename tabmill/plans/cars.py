"""K-means clustering of cars by doors, body style, horsepower, RPM and fuel economy."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.catalog import query
from tabmill.functions.numbers import parse_double
from tabmill.functions.recode import recode
from tabmill.models.features import FeatureColumns
from tabmill.models.kmeans import Clustering, standardized_points, with_silhouette
from tabmill.operators.profiling import compute_column_moments
from tabmill.operators.projection import select_with_pushdown_barrier
from tabmill.operators.scaling import Standardizer
from tabmill.sources.delimited import CsvLayout, Field
from tabmill.sources.tables import read_table, create_small_df

CAR_CSV = CsvLayout(
    [
        Field("make"),
        Field("fueltype"),
        Field("aspire"),
        Field("doors"),
        Field("body"),
        Field("drive"),
        Field("cylinders"),
        Field("hp"),
        Field("rpm"),
        Field("mpg_city", header="MPG-CITY"),
        Field("mpg_hwy", header="MPG-HWY"),
        Field("price"),
    ]
)

FEATURES = ("doors", "body", "hp", "rpm", "mpg")
N_CLUSTERS = 4
CLUSTER_COUNTS = range(2, 9)

# Default cluster centres: the unscaled features of four typical cars.
TYPICAL_CARS = (
    (0, 0, 60, 5500, 35),
    (1, 0, 100, 5000, 25),
    (0, 1, 150, 5500, 20),
    (1, 1, 200, 4500, 15),
)

Centers = Sequence[Sequence[float]]


def build_car_features(cars: DataFrame) -> DataFrame:
    """Select ``car_id`` and the five numeric features.

    ``doors`` is 0 for two doors and ``body`` is 0 for a sedan; other values are encoded as 1.
    """
    return select_with_pushdown_barrier(
        cars,
        "car_id",
        recode(F.col("doors"), {"two": 0.0}, 1.0).alias("doors"),
        recode(F.col("body"), {"sedan": 0.0}, 1.0).alias("body"),
        parse_double(F.col("hp")).alias("hp"),
        parse_double(F.col("rpm")).alias("rpm"),
        parse_double(F.col("mpg_city")).alias("mpg"),
    )


def compute_feature_moments(features: DataFrame) -> DataFrame:
    return compute_column_moments(features, FEATURES).withColumnRenamed(
        "column_name", "feature"
    )


def _create_centers_df(
    spark: SparkSession, centers: np.ndarray, sizes: Sequence[int]
) -> DataFrame:
    rows = [
        (cluster_id, *center, sizes[cluster_id])
        for cluster_id, center in enumerate(centers)
    ]
    feature_schema = ", ".join(f"{feature} double" for feature in FEATURES)
    return create_small_df(spark, rows, f"cluster_id int, {feature_schema}, n bigint")


def assign_to_centers(cars: DataFrame, centers: Centers) -> DataFrame:
    """Assign each car with no null features to its nearest centre.

    Centres are given in original units and standardised before distances are computed.
    """
    features = build_car_features(cars)
    scaler = Standardizer.fit(features, FEATURES)
    clustering = Clustering(
        FeatureColumns(scaler.scaled_columns), scaler.scale_points(centers)
    )
    assignments = clustering.assign(scaler.scale(features.dropna()))
    return assignments.select("car_id", "cluster_id", "squared_distance")


def refine_centers(cars: DataFrame, centers: Centers) -> DataFrame:
    """Run k-means from ``centers`` and return the unscaled final centres and sizes ``n``."""
    scaler, points = standardized_points(build_car_features(cars), FEATURES)
    refined = points.refine(scaler.scale_points(centers))
    centers_df = _create_centers_df(
        cars.sparkSession, scaler.restore_points(refined.centers), refined.sizes
    )
    return centers_df.withColumn("rounds", F.lit(refined.iterations))


def compute_cluster_silhouettes(
    cars: DataFrame, n_clusters: int = N_CLUSTERS
) -> DataFrame:
    """Return each car's cluster and silhouette score, with per-cluster and overall means.

    Cars with null features are excluded.
    """
    features = build_car_features(cars)
    scaler, points = standardized_points(features, FEATURES)
    clustering = points.cluster(n_clusters)
    members = points.members(clustering.centers)

    def assign_and_score(df: DataFrame) -> DataFrame:
        return with_silhouette(clustering.assign(df), clustering, members)

    weighted_mean = F.expr("sum(silhouette * weight) / sum(weight)")
    means = dict(
        assign_and_score(points.points)
        .rollup("cluster_id")
        .agg(weighted_mean)
        .collect()
    )
    cluster_means = F.lit(
        [means.get(cluster_id) for cluster_id in range(n_clusters)]
    ).cast("array<double>")
    return assign_and_score(scaler.scale(features.dropna())).select(
        "car_id",
        "cluster_id",
        "silhouette",
        F.get(cluster_means, "cluster_id").alias("cluster_silhouette"),
        F.lit(means.get(None)).cast("double").alias("mean_silhouette"),
    )


@dataclass(frozen=True)
class CarClusterStudy:
    """K-means clustering of standardised car features."""

    features: DataFrame
    scaler: Standardizer
    clustering: Clustering
    sizes: list[int]

    @classmethod
    def fit(cls, cars: DataFrame, n_clusters: int = N_CLUSTERS) -> Self:
        features = build_car_features(cars)
        scaler, points = standardized_points(features, FEATURES)
        clustering = points.cluster(n_clusters)
        return cls(
            features, scaler, clustering, points.members(clustering.centers).sizes
        )

    def predictions(self) -> DataFrame:
        """Return the cluster and unscaled features of each car with no null features."""
        assignments = self.clustering.assign(self.scaler.scale(self.features.dropna()))
        cluster_size = F.get(F.lit(self.sizes).cast("array<bigint>"), "cluster_id")
        return self.scaler.restore(assignments).select(
            "car_id",
            *FEATURES,
            "cluster_id",
            "center",
            cluster_size.alias("cluster_size"),
        )

    def clusters(self) -> DataFrame:
        """Return each cluster's centre in original units and its size ``n``."""
        centers = self.scaler.restore_points(self.clustering.centers)
        return _create_centers_df(self.features.sparkSession, centers, self.sizes)

    def reports(self) -> dict[str, DataFrame]:
        return {
            "row_count": self.features.agg(F.count("*").alias("n_rows")),
            "moments": compute_feature_moments(self.features),
            "clusters": self.clusters(),
        }


def _read_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_specs")


@query
def car_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four clusters on standardised features and return the cars in original units."""
    return CarClusterStudy.fit(_read_cars(spark, data_dir)).predictions()


@query
def car_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centre and size of each of the four clusters."""
    return CarClusterStudy.fit(_read_cars(spark, data_dir)).clusters()


@query
def car_cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each car's silhouette score for the four-cluster model."""
    return compute_cluster_silhouettes(_read_cars(spark, data_dir))


@query
def car_feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and sample standard deviation of each feature."""
    return compute_feature_moments(build_car_features(_read_cars(spark, data_dir)))


@query
def car_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each car's features to z-scores, preserving nulls."""
    features = build_car_features(_read_cars(spark, data_dir))
    scaler = Standardizer.fit(features, FEATURES)
    return scaler.scale(features).select("car_id", *scaler.scaled_columns)


@query
def car_nearest_center(
    spark: SparkSession, data_dir: str, centers: Centers = TYPICAL_CARS
) -> DataFrame:
    """Assign each car with no null features to the nearest centre, given in original units."""
    return assign_to_centers(_read_cars(spark, data_dir), centers)


@query
def car_centers_refined(
    spark: SparkSession, data_dir: str, centers: Centers = TYPICAL_CARS
) -> DataFrame:
    """Run k-means from the given centres and return the final centres in original units."""
    return refine_centers(_read_cars(spark, data_dir), centers)


@query
def car_cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters and their costs for k = 2 to 8, to choose k by the elbow method."""
    _, points = standardized_points(
        build_car_features(_read_cars(spark, data_dir)), FEATURES
    )
    return points.sweep(CLUSTER_COUNTS)
