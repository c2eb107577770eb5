"""SMS vocabulary analysis and spam classification."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.catalog import query
from tabmill.functions.recode import recode
from tabmill.functions.text import tokens
from tabmill.models.text_bayes import TermClassifier, fit_hashed_classifier
from tabmill.operators import terms
from tabmill.operators.evaluation import compute_confusion_matrix
from tabmill.operators.projection import stack
from tabmill.operators.splitting import (
    filter_test_rows,
    assign_split,
    count_split_rows,
    filter_train_rows,
)
from tabmill.sources.delimited import CsvLayout, Field
from tabmill.sources.tables import read_table

MESSAGE_CSV = CsvLayout([Field("category"), Field("message")], has_header=False)

TRAIN_SHARE = 0.7


def with_spam_label(messages: DataFrame) -> DataFrame:
    """Add ``label``: 1 if the category is exactly ``spam``, else 0."""
    return messages.withColumn("label", recode(F.col("category"), {"spam": 1}, 0))


def train_and_save_spam_filter(messages: DataFrame, model_path: str) -> None:
    """Train a spam filter on the unhashed tokens of all messages and save it to a new directory."""
    TermClassifier.fit(with_spam_label(messages), "message").save(
        messages.sparkSession, model_path
    )


def score_messages(messages: DataFrame, model_path: str) -> DataFrame:
    """Score messages with a saved `TermClassifier`, replacing ``message`` with ``prediction``."""
    return TermClassifier.load(messages.sparkSession, model_path).predict(
        messages, "message"
    )


@dataclass(frozen=True)
class SpamStudy:
    """Train and evaluate a spam filter on hashed TF-IDF features.

    ``model`` is a single ML pipeline from raw text to prediction.
    """

    examples: DataFrame
    model: PipelineModel

    @classmethod
    def fit(cls, messages: DataFrame, train_share: float = TRAIN_SHARE) -> Self:
        split = assign_split(["message_id"], train_share)
        examples = with_spam_label(messages).withColumn("split", split)
        return cls(
            examples, fit_hashed_classifier(filter_train_rows(examples), "message")
        )

    def predictions(self) -> DataFrame:
        scored = self.model.transform(self.examples)
        return scored.select(
            "message_id", "label", "split", F.col("prediction").cast("int")
        )

    def confusion(self) -> DataFrame:
        return compute_confusion_matrix(filter_test_rows(self.predictions()))

    def reports(self) -> dict[str, DataFrame]:
        return {
            "row_counts": count_split_rows(self.examples),
            "confusion": self.confusion(),
        }


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sms_messages")


@query
def sms_spam_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the spam filter on 70% of the messages and classify every message."""
    return SpamStudy.fit(_read_messages(spark, data_dir)).predictions()


@query
def sms_spam_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spam filter's confusion matrix and accuracy on the test set."""
    return SpamStudy.fit(_read_messages(spark, data_dir)).confusion()


@query
def sms_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each message into an array of lowercase words."""
    messages = _read_messages(spark, data_dir)
    tokenized = messages.select("message_id", tokens("message").alias("tokens"))
    return tokenized.withColumn("n_tokens", F.size("tokens"))


@query
def sms_hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each message into a fixed-size sparse term frequency vector, without a vocabulary."""
    return terms.compute_hashed_term_counts(
        _read_messages(spark, data_dir), "message_id", "message"
    )


@query
def sms_term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary with each term's frequencies and inverse document frequency."""
    return terms.build_vocabulary(_read_messages(spark, data_dir), "message")


@query
def sms_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each term in each message."""
    return terms.tfidf(_read_messages(spark, data_dir), "message_id", "message")


@query
def sms_bayes_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's class weights and spam log odds from a model fit on unhashed tokens."""
    model = TermClassifier.fit(
        with_spam_label(_read_messages(spark, data_dir)), "message"
    )
    return model.weights.selectExpr(
        "token",
        "weight_0 AS ham_weight",
        "weight_1 AS spam_weight",
        "weight_1 - weight_0 AS log_odds",
    )


@query
def sms_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the spam, ham and overall vocabulary sizes to check the hash bucket count."""
    messages = with_spam_label(_read_messages(spark, data_dir))
    sketches = terms.build_vocabulary_sketches(messages, "message", "label")

    def build_aggregates(*labels: int) -> dict[str, Column]:
        def mask_other_labels(column: str) -> Column:
            return F.when(F.col("label").isin(*labels), F.col(column))

        n_terms = F.hll_sketch_estimate(F.hll_union_agg(mask_other_labels("sketch")))
        return {
            "n_messages": F.coalesce(F.sum(mask_other_labels("n_documents")), F.lit(0)),
            "n_tokens": F.coalesce(F.sum(mask_other_labels("n_tokens")), F.lit(0)),
            "n_terms": n_terms,
            "terms_per_bucket": n_terms / terms.HASH_BUCKETS,
        }

    return sketches.agg(
        stack(
            "scope",
            {
                "spam": build_aggregates(1),
                "ham": build_aggregates(0),
                "all": build_aggregates(0, 1),
            },
        )
    )
