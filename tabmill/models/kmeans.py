"""K-means: seeded fitting, refinement of initial centres, and cluster assignment."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
from numpy.typing import ArrayLike
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.functions.vectors import arg_min, literal_matrix
from tabmill.models.features import FeatureColumns, Features
from tabmill.models.fitting import repartition_deterministically, run_concurrently
from tabmill.operators.copies import compute_value_counts
from tabmill.operators.scaling import Standardizer
from tabmill.sources.tables import create_small_df
from tabmill.storage import materialize

MAX_ITERATIONS = 20
TOLERANCE = 1e-4
SEED = 1

_SWEEP_SCHEMA = "k int, cluster_id int, center array<double>, n bigint, cost double, total_cost double"


@dataclass(frozen=True)
class Clustering:
    """Cluster centres in feature space, one per row of ``centers``."""

    features: Features
    centers: np.ndarray

    def center_of(self, cluster_id: Column) -> Column:
        return F.get(literal_matrix(self.centers), cluster_id)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``cluster_id`` (lowest id on ties), its ``center`` and the ``squared_distance``."""
        cluster_id = arg_min(F.col("_distances"))
        return df.withColumn(
            "_distances", self.features.squared_distances(self.centers)
        ).select(
            *df.columns,
            cluster_id.alias("cluster_id"),
            self.center_of(cluster_id).alias("center"),
            F.array_min("_distances").alias("squared_distance"),
        )


class ClusterStats(NamedTuple):
    """Per-cluster row count, sum of squared distances to the centre, and mean."""

    sizes: list[int]
    costs: list[float]
    means: np.ndarray


def with_silhouette(
    df: DataFrame, clustering: Clustering, stats: ClusterStats
) -> DataFrame:
    """Add a squared-distance ``silhouette`` score to rows that have a ``cluster_id``.

    The mean squared distance to a cluster's rows equals the squared distance to their mean plus
    their variance, so no pairwise distances are needed. The score is 0 for a singleton cluster,
    and null if there are fewer than two non-empty clusters.
    """
    sizes = np.array(stats.sizes, float)
    if np.count_nonzero(sizes) < 2:
        return df.withColumn("silhouette", F.lit(None).cast("double"))
    squared_offsets = ((stats.means - clustering.centers) ** 2).sum(axis=1)
    variances = np.maximum(stats.costs / np.maximum(sizes, 1) - squared_offsets, 0)
    cluster_id = F.col("cluster_id")
    distances = clustering.features.squared_distances(stats.means)
    size = F.lit(sizes)[cluster_id]

    def mean_distance(cluster: Column | int) -> Column:
        return F.col("_to_means")[cluster] + F.lit(variances)[cluster]

    intra = F.try_divide(mean_distance(cluster_id) * size, size - 1)
    inter = (
        F.when(cluster_id != i, mean_distance(i)) for i in sizes.nonzero()[0].tolist()
    )
    min_inter = F.least(*inter)
    silhouette = F.zeroifnull(
        F.try_divide(min_inter - intra, F.greatest(min_inter, intra))
    )
    distances_df = df.withColumn("_to_means", distances)
    return distances_df.select(*df.columns, silhouette.alias("silhouette"))


class Refinement(NamedTuple):
    centers: np.ndarray
    sizes: list[int]
    iterations: int


@dataclass(frozen=True)
class WeightedPoints:
    """Materialized points to cluster, each representing ``weight`` rows."""

    features: Features
    points: DataFrame
    n_points: int

    @classmethod
    def of(cls, df: DataFrame, features: Features, key_cols: Sequence[str]) -> Self:
        """Build from rows with finite features and a ``weight``, keyed by ``key_cols``."""
        n_points = df.count()
        points = repartition_deterministically(df, key_cols, n_points).select(
            *features.columns, "weight"
        )
        return cls(features, materialize(points), n_points)

    def cluster(
        self, k: int, seed: int = SEED, max_iterations: int = MAX_ITERATIONS
    ) -> Clustering:
        """Fit at most ``k`` centres with MLlib, using k-means|| initialisation."""
        if self.n_points == 0:
            return Clustering(self.features, np.empty((0, len(self.features.names))))
        vectors_df = self.points.withColumn(
            "features", array_to_vector(self.features.array())
        )
        # The block solver fails if there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=k,
            seed=seed,
            maxIter=max_iterations,
            tol=TOLERANCE,
            weightCol="weight",
            solver="row",
        )
        return Clustering(
            self.features, np.array(kmeans.fit(vectors_df).clusterCenters())
        )

    def members(self, centers: np.ndarray) -> ClusterStats:
        """Compute cluster statistics in one aggregation. An empty cluster's mean is its centre."""
        assigned_df = Clustering(self.features, centers).assign(self.points)
        mean_exprs = (
            f"sum(_point[{i}] * weight) / sum(weight)" for i in range(centers.shape[1])
        )
        grouped = assigned_df.withColumn("_point", self.features.array()).groupBy(
            "cluster_id"
        )
        stats_df = grouped.agg(
            F.sum("weight"),
            F.expr("sum(squared_distance * weight)"),
            F.expr(f"array({', '.join(mean_exprs)})"),
        )
        sizes = [0] * len(centers)
        costs = [0.0] * len(centers)
        means = centers.copy()
        for cluster_id, *values in stats_df.collect():
            sizes[cluster_id], costs[cluster_id], means[cluster_id] = values
        return ClusterStats(sizes, costs, means)

    def refine(
        self, centers: ArrayLike, max_iterations: int = MAX_ITERATIONS
    ) -> Refinement:
        """Run Lloyd's algorithm from given initial centres, which ``pyspark.ml`` does not support.

        Stops once no centre moves by more than the tolerance. Empty clusters keep their centres.
        """
        centers = np.array(centers, dtype=float)
        sizes = [0] * len(centers)
        iterations = 0
        max_shift = np.inf
        while iterations < max_iterations and max_shift > TOLERANCE:
            sizes, _, means = self.members(centers)
            max_shift = np.linalg.norm(means - centers, axis=1).max()
            centers, iterations = means, iterations + 1
        return Refinement(centers, sizes, iterations)

    def total_cost(self) -> float:
        """Return the sum of squared distances from all rows to the overall mean."""
        overall_mean = self.members(np.zeros((1, len(self.features.names)))).means
        return self.members(overall_mean).costs[0]

    def sweep(self, k_values: Sequence[int]) -> DataFrame:
        """Fit a model per ``k`` and return each cluster's ``center``, size ``n`` and ``cost``."""

        def fit_clusters(k: int) -> list[tuple]:
            centers = self.cluster(k).centers
            sizes, costs, _ = self.members(centers)
            return [(k, i, *row) for i, row in enumerate(zip(centers, sizes, costs))]

        spark = self.points.sparkSession
        jobs = [self.total_cost, *(partial(fit_clusters, k) for k in k_values)]
        total_cost, *results = run_concurrently(spark, jobs)
        rows = [(*row, total_cost) for result in results for row in result]
        return create_small_df(spark, rows, _SWEEP_SCHEMA)


def standardized_points(
    df: DataFrame, features: Sequence[str]
) -> tuple[Standardizer, WeightedPoints]:
    """Return the fitted scaler and the distinct complete rows as z-scores, in one table scan.

    The scaler is fitted on all values of each feature, including those in incomplete rows.
    """
    counts_df = compute_value_counts(df, features)
    # Encoded features are often equidistant from two initial centres, so rounding picks the cluster.
    scaler = Standardizer.fit_weighted(counts_df, features).steadied()
    scaled_df = scaler.scale(counts_df.dropna())
    return scaler, WeightedPoints.of(
        scaled_df, FeatureColumns(scaler.scaled_columns), features
    )
