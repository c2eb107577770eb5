"""An interpretable text quality classifier based on a few lookup tables.

The model is additive and uses only features derived from the text. It is fitted on a bounded sample
of the labelled documents, and scores any number of documents in one scan without a shuffle.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.arrays import flatten, matrix_to_lists
from tabmill.llm.additive_model import AdditiveModel, BoostingParams
from tabmill.llm.text_features import FEATURES, text_features
from tabmill.sources.tables import create_small_df
from tabmill.storage import ScratchSpace

MAX_EXAMPLES = 50_000
MIN_SCORE = 0.3


def _features(texts: pa.Array) -> pa.Array:
    return matrix_to_lists(text_features(texts))


def _sample_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> pa.Table:
    """Return ``label`` and ``features`` for up to ``max_examples`` documents sampled by ID hash."""
    valid_labels = labels.where(F.col("label").isin(0, 1)).select(
        "doc_id", F.col("label").cast("int")
    )
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    with ScratchSpace(docs.sparkSession) as scratch:
        matched_labels = scratch.store(
            valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi").distinct()
        )
        # Downsample first so the final top-k does not collect a full sample from every task.
        candidates = matched_labels.where(
            sample_key * matched_labels.count() < 2 * max_examples
        )
        sampled_labels = F.broadcast(
            candidates.orderBy(sample_key, "label").limit(max_examples)
        )
        features = F.arrow_udf(_features, "array<double>")("text").alias("features")
        sampled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
        examples = sampled_docs.select("doc_id", "label", features).distinct()
        return (
            examples.orderBy(sample_key, "label", "features")
            .limit(max_examples)
            .toArrow()
        )


@dataclass(frozen=True)
class QualityClassifier:
    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        boosting_params: BoostingParams = BoostingParams(),
    ) -> Self:
        """Fit the model on at most ``max_examples`` documents that have a ``label`` of 0 or 1.

        ``labels`` is joined on ``doc_id``. Null IDs and other label values are ignored, and rows
        are deduplicated. With no training examples, every score is 0.5.
        """
        sample = _sample_examples(docs, labels, max_examples)
        feature_matrix = flatten(sample["features"]).reshape(-1, len(FEATURES))
        return cls(
            AdditiveModel.fit(
                feature_matrix, sample["label"].to_numpy(), boosting_params
            )
        )

    def score(self, text: Column) -> Column:
        """Return the predicted probability of label 1. Empty and null texts are also scored."""
        model = self.model

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(model.probabilities(text_features(texts)))

        return quality(text)

    def keep(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter to rows that score at least ``min_score``. Rows are scored independently."""
        return docs.where(self.score(docs["text"]) >= min_score)

    def lookup_tables(self, spark: SparkSession) -> DataFrame:
        """Export the model as one row per bin: ``features``, ``upper_bounds`` and added ``log_odds``."""
        rows = [([], [], self.model.intercept)]
        for term in self.model.terms:
            feature_names = [FEATURES[feature] for feature in term.features]
            upper_bounds = [[*cuts.tolist(), np.inf] for cuts in term.cuts]
            for bin_indices, log_odds in np.ndenumerate(term.table):
                rows.append(
                    (
                        feature_names,
                        [bounds[i] for bounds, i in zip(upper_bounds, bin_indices)],
                        log_odds,
                    )
                )
        schema = "features array<string>, upper_bounds array<double>, log_odds double"
        return create_small_df(spark, rows, schema)
