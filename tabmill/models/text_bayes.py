"""Multinomial naive Bayes with Laplace smoothing on TF-IDF text features, for labels 0 and 1.

`fit_hashed_classifier` returns a fixed-size model that scores without a join. `TermClassifier`
uses the actual tokens, so it has no hash collisions and its weights are interpretable.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import ElementwiseProduct, HashingTF, SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.functions.text import tokens, tokens_sql
from tabmill.operators.skew import LookupTable
from tabmill.operators.terms import HASH_BUCKETS, smoothed_idf, explode_tokens
from tabmill.sources.tables import create_small_df
from tabmill.storage import materialize

# Log odds this close to 0 count as a tie, so ties don't depend on the summation order.
TIE_MARGIN = 1e-9

_WEIGHTS_SCHEMA = "token string, idf double, weight_0 double, weight_1 double"
_PRIOR_SCHEMA = "prior_log_odds double"


def _label_counts(df: DataFrame) -> tuple[int, int]:
    return tuple(df.selectExpr("count_if(label = 0)", "count_if(label = 1)").first())


def _bucket_totals(hashed_df: DataFrame, n_buckets: int) -> np.ndarray:
    """Return a 3 x ``n_buckets`` array: document frequency, then term frequency for each label."""
    vector = F.unwrap_udt("_counts")
    entries = F.inline(F.arrays_zip(vector["indices"], vector["values"])).alias(
        "bucket", "tf"
    )
    aggs = [F.count("*"), F.expr("sum(tf * (1 - label))"), F.expr("sum(tf * label)")]
    buckets, *columns = (
        hashed_df.select("label", entries).groupBy("bucket").agg(*aggs).toArrow()
    )
    totals = np.zeros((len(columns), n_buckets))
    totals[:, buckets.to_numpy()] = [column.to_numpy() for column in columns]
    return totals


def fit_hashed_classifier(
    df: DataFrame, text_col: str, n_buckets: int = HASH_BUCKETS
) -> PipelineModel:
    """Fit an ML pipeline that maps the raw text in ``text_col`` to ``prediction``.

    Fitted directly on the documents, MLlib's ``IDF`` and ``NaiveBayes`` would each scan the text,
    and the latter would merge a dense vector from every input partition in one task. Instead,
    aggregate once by hash bucket and fit ``NaiveBayes`` on each label's smoothed mean vector.
    """
    hashing_stages = [
        SQLTransformer(
            statement=f"SELECT *, {tokens_sql(text_col)} AS _tokens FROM __THIS__"
        ),
        HashingTF(numFeatures=n_buckets, inputCol="_tokens", outputCol="_counts"),
    ]
    label_counts = _label_counts(df)
    doc_freq, *term_freqs = _bucket_totals(
        PipelineModel(hashing_stages).transform(df), n_buckets
    )
    idf = np.log((sum(label_counts) + 1) / (doc_freq + 1))
    idf_stage = ElementwiseProduct(
        scalingVec=Vectors.dense(idf), inputCol="_counts", outputCol="_tfidf"
    )

    rows = [
        (label, n + 1, (term_freqs[label] * idf + 1) / (n + 1))
        for label, n in enumerate(label_counts)
    ]
    means_df = create_small_df(
        df.sparkSession, rows, "label int, weight bigint, mean array<double>"
    )
    # The means are already smoothed, and the thresholds break ties in favour of label 0.
    naive_bayes = NaiveBayes(
        featuresCol="_tfidf",
        weightCol="weight",
        smoothing=0.0,
        thresholds=[1.0, math.exp(TIE_MARGIN)],
    )
    model = naive_bayes.fit(
        means_df.withColumn("_tfidf", array_to_vector(F.col("mean")))
    )
    return PipelineModel([*hashing_stages, idf_stage, model])


@dataclass(frozen=True)
class TermClassifier:
    """A naive Bayes model stored as a DataFrame, since the vocabulary grows with the data.

    ``weights`` holds every training ``token`` with its ``idf`` and its log probabilities
    ``weight_0`` and ``weight_1`` under the two labels.
    """

    weights: DataFrame
    prior_log_odds: float

    @classmethod
    def fit(cls, df: DataFrame, text_col: str) -> Self:
        n_0, n_1 = _label_counts(df)
        idf = smoothed_idf(n_0 + n_1, F.count_if("is_first"))
        tfidf_df = materialize(
            explode_tokens(df, text_col, "label")
            .groupBy("token")
            .agg(
                idf.alias("idf"),
                (idf * F.expr("count_if(label = 0)") + 1).alias("mass_0"),
                (idf * F.expr("count_if(label = 1)") + 1).alias("mass_1"),
            )
        )
        totals = tfidf_df.selectExpr("sum(mass_0)", "sum(mass_1)").first()
        weights = [
            F.log(F.col(f"mass_{label}") / total).alias(f"weight_{label}")
            for label, total in enumerate(totals)
        ]
        return cls(
            tfidf_df.select("token", "idf", *weights), math.log((n_1 + 1) / (n_0 + 1))
        )

    @cached_property
    def _evidence(self) -> LookupTable:
        """Lookup table of each token's per-occurrence contribution to the log odds of label 1."""
        log_odds_df = self.weights.selectExpr("token", "idf * (weight_1 - weight_0)")
        return LookupTable.of_stored(
            log_odds_df.toDF("_token", "_evidence"), ["_token"]
        )

    def restricted_to(self, df: DataFrame, text_col: str) -> Self:
        """Return an equivalent model for ``df``, a batch that is small relative to the vocabulary.

        A vocabulary that is too large to broadcast is filtered to the batch's tokens, so it is
        only scanned instead of shuffled.
        """
        if self._evidence.is_broadcast:
            return self
        batch_vocab = LookupTable.of(
            df.select(F.explode(tokens(text_col)).alias("token")).distinct(), ["token"]
        )
        if not batch_vocab.is_broadcast:
            return self
        return replace(self, weights=materialize(batch_vocab.attach(self.weights)))

    def predict(self, df: DataFrame, text_col: str) -> DataFrame:
        """Replace ``text_col`` with ``prediction``. Unseen tokens are ignored, and ties predict 0.

        No key column is required. Rows are identified by position, so ``df`` must have a
        deterministic row order, as any file scan or checkpoint does.
        """
        other_cols = [column for column in df.columns if column != text_col]
        tokens_df = df.withColumn("_row", F.monotonically_increasing_id()).select(
            "_row", *other_cols, F.explode_outer(tokens(text_col)).alias("_token")
        )
        log_odds = F.coalesce(F.sum("_evidence"), F.lit(0.0)) + self.prior_log_odds
        return (
            self._evidence.attach(tokens_df, keep_unmatched=True)
            .groupBy("_row", *other_cols)
            .agg((log_odds > TIE_MARGIN).cast("int").alias("prediction"))
            .drop("_row")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.weights.write.parquet(f"{path}/weights")
        create_small_df(spark, [(self.prior_log_odds,)], _PRIOR_SCHEMA).write.parquet(
            f"{path}/prior"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        prior = spark.read.schema(_PRIOR_SCHEMA).parquet(f"{path}/prior").first()
        weights_df = spark.read.schema(_WEIGHTS_SCHEMA).parquet(f"{path}/weights")
        return cls(weights_df, prior.prior_log_odds)
