"""Principal component analysis from a covariance matrix computed in one scan."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.models.features import Features
from tabmill.operators.correlation import compute_co_moments
from tabmill.settings import NARROW_ROW_ARROW_CONF, session_settings
from tabmill.sources.tables import create_small_df


@dataclass(frozen=True)
class PrincipalAxes:
    """A PCA model that retains the top ``k`` components.

    ``axes`` holds all unit eigenvectors of the covariance matrix as rows, by descending variance.
    Each axis is signed so that its loading of largest magnitude is positive. Otherwise, the
    eigensolver could flip the sign between runs.
    """

    features: Features
    k: int
    means: np.ndarray
    axes: np.ndarray
    variance_shares: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, features: Features, k: int) -> Self:
        """Fit on rows whose features are all finite. The features are not scaled."""
        n_features = len(features.names)
        with session_settings(df.sparkSession, NARROW_ROW_ARROW_CONF):
            co_moments = compute_co_moments(df, features.array(), n_features).collect()
        means = np.zeros(n_features)
        scatter = np.zeros((n_features, n_features))
        for pair in co_moments:
            means[pair.a] = pair.mean_a or 0.0
            if pair.squares_a and pair.squares_b:
                scatter[pair.a, pair.b] = scatter[pair.b, pair.a] = pair.cross

        eigenvalues, eigenvectors = np.linalg.eigh(scatter)
        axes = eigenvectors.T[::-1]
        top_loadings = np.take_along_axis(
            axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1
        )
        variance_ratios = np.maximum(eigenvalues[::-1], 0) / (scatter.trace() or 1.0)
        return cls(features, k, means, axes * np.sign(top_loadings), variance_ratios)

    @property
    def component_columns(self) -> list[str]:
        return [f"pc{i}" for i in range(1, self.k + 1)]

    def components(self) -> list[Column]:
        """Project the uncentred features onto the retained axes, as ``pc1`` to ``pc<k>``."""
        projections = self.features.dot_products(self.axes[: self.k])
        return [
            projections[i].alias(name) for i, name in enumerate(self.component_columns)
        ]

    def residual(self) -> Column:
        """Return the squared reconstruction error of the centred features from ``k`` components."""
        dropped_axes = self.axes[self.k :]
        projections = self.features.dot_products(dropped_axes)
        errors = (
            projections[i] - float(mean)
            for i, mean in enumerate(dropped_axes @ self.means)
        )
        return sum((error**2 for error in errors), F.lit(0.0))

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return each retained component's ``explained_variance`` and per-feature ``loading``."""
        rows = [
            (i + 1, feature, loading, self.variance_shares[i])
            for i, axis in enumerate(self.axes[: self.k])
            for feature, loading in zip(self.features.names, axis)
        ]
        schema = (
            "component int, feature string, loading double, explained_variance double"
        )
        return create_small_df(spark, rows, schema)
