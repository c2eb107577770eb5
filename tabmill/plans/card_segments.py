"""Demographic segmentation of credit card holders."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.catalog import query
from tabmill.functions.vectors import all_finite
from tabmill.models.kmeans import Clustering, standardized_points
from tabmill.operators.scaling import Standardizer
from tabmill.plans.cards import default_rates, known_accounts

DEMOGRAPHICS = ("sex", "education", "marriage", "age_range")
N_SEGMENTS = 4


def select_complete_demographics(accounts: DataFrame, *keep_cols: str) -> DataFrame:
    """Select cardholders with complete demographics, rounding age half-even to the nearest ten."""
    binned = accounts.withColumn("age_range", F.rint(F.col("age") / 10) * 10)
    return binned.select(*keep_cols, *DEMOGRAPHICS).where(all_finite(DEMOGRAPHICS))


@dataclass(frozen=True)
class Segmentation:
    """K-means on standardized demographics. Without scaling, age would dominate the clustering."""

    scaler: Standardizer
    clustering: Clustering

    @classmethod
    def fit(cls, accounts: DataFrame) -> Self:
        scaler, points = standardized_points(
            select_complete_demographics(accounts), DEMOGRAPHICS
        )
        return cls(scaler, points.cluster(N_SEGMENTS))

    def assign(self, accounts: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols`` and the demographics with the assigned ``cluster_id`` and ``center``."""
        return self.clustering.assign(
            self.scaler.scale(select_complete_demographics(accounts, *keep_cols))
        )


@query
def card_demographics_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cardholder's raw and standardized demographic feature vectors."""
    cardholders = select_complete_demographics(
        known_accounts(spark, data_dir), "custid"
    )
    scaler = Standardizer.fit(cardholders, DEMOGRAPHICS)
    return scaler.scale(cardholders).select(
        "custid",
        F.array(*DEMOGRAPHICS).alias("features"),
        F.array(*scaler.scaled_columns).alias("scaled_features"),
    )


@query
def card_holder_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cardholder to one of four demographic segments."""
    accounts = known_accounts(spark, data_dir)
    cardholders = Segmentation.fit(accounts).assign(accounts, "custid")
    return cardholders.select("custid", *DEMOGRAPHICS, "cluster_id", "center")


@query
def card_segment_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's cluster center, in original units, and its default rate."""
    accounts = known_accounts(spark, data_dir)
    segments = Segmentation.fit(accounts)
    center = segments.clustering.center_of(F.col("cluster_id"))
    rates = default_rates(
        segments.assign(accounts, "defaulted"), "cluster_id"
    ).withColumns(
        {
            name: center[index]
            for index, name in enumerate(segments.scaler.scaled_columns)
        }
    )
    return segments.scaler.restore(rates).select(
        "cluster_id", *DEMOGRAPHICS, "total", "defaults", "per_default"
    )
