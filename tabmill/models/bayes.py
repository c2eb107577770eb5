"""Multinomial naive Bayes with Laplace smoothing on the absolute values of numeric features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.functions.vectors import arg_max, dot
from tabmill.sources.tables import create_small_df

_STORED_SCHEMA = (
    "features array<string>, counts array<bigint>, sums array<array<double>>"
)


@dataclass(frozen=True)
class BayesModel:
    """Naive Bayes model stored as per-label row counts and feature sums.

    Fitting is one aggregation and scoring is one column expression, so the model can score streams.
    Features are converted to absolute values because the multinomial model treats them as counts.
    """

    features: Sequence[str]
    counts: np.ndarray
    sums: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], n_classes: int = 2) -> Self:
        """Fit on rows with finite features and a ``label`` from 0 to ``n_classes - 1``."""
        sum_exprs = ", ".join(f"sum(abs(`{feature}`))" for feature in features)
        by_label = df.groupBy(F.col("label").cast("int"))
        class_stats = by_label.agg(F.count("*"), F.expr(f"array({sum_exprs})"))
        counts = np.zeros(n_classes, dtype=np.int64)
        sums = np.zeros((n_classes, len(features)))
        for label, count, feature_sums in class_stats.head(n_classes + 1):
            if label not in range(n_classes):
                raise ValueError(f"label {label} is not one of 0 to {n_classes - 1}")
            counts[label], sums[label] = count, feature_sums
        return cls(features, counts, sums)

    @property
    def log_priors(self) -> np.ndarray:
        smoothed_total = self.counts.sum() + np.count_nonzero(self.counts)
        return np.log((self.counts + 1) / max(smoothed_total, 1))

    @property
    def log_weights(self) -> np.ndarray:
        smoothed = self.sums + 1
        return np.log(smoothed / smoothed.sum(axis=1, keepdims=True))

    def prediction(self) -> Column:
        """Return a column with the most likely label, breaking ties by lowest label."""
        scores = [
            dot(self.features, weights, absolute=True) + float(prior)
            for prior, weights in zip(self.log_priors, self.log_weights)
        ]
        return arg_max(F.array(*scores))

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return ``n``, ``log_prior`` and ``log_weight`` for each observed label and feature."""
        rows = [
            (label, feature, self.counts[label], self.log_priors[label], weight)
            for label in np.flatnonzero(self.counts)
            for feature, weight in zip(self.features, self.log_weights[label])
        ]
        schema = (
            "label int, feature string, n bigint, log_prior double, log_weight double"
        )
        return create_small_df(spark, rows, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        row = (list(self.features), self.counts.tolist(), self.sums.tolist())
        create_small_df(spark, [row], _STORED_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        features, counts, sums = spark.read.schema(_STORED_SCHEMA).parquet(path).first()
        return cls(features, np.array(counts), np.array(sums))
