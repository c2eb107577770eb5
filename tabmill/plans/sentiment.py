"""Binary sentiment classification of movie posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.catalog import query
from tabmill.functions.recode import recode
from tabmill.models.text_bayes import TermClassifier
from tabmill.operators.evaluation import compute_confusion_matrix
from tabmill.operators.splitting import assign_split, filter_train_rows
from tabmill.sources.delimited import CsvLayout, Field
from tabmill.sources.tables import read_table

POST_CSV = CsvLayout([Field("sentiment"), Field("post_text")], has_header=False)

POSITIVE = "positive"
NEGATIVE = "negative"
TRAIN_SHARE = 0.7


def to_labelled_posts(posts: DataFrame) -> DataFrame:
    """Keep posts whose sentiment is exactly ``positive`` (``label`` 1) or ``negative`` (0)."""
    valid_posts = posts.where(F.col("sentiment").isin(POSITIVE, NEGATIVE))
    return valid_posts.withColumn("label", recode(F.col("sentiment"), {POSITIVE: 1}, 0))


def fit_sentiment(posts: DataFrame) -> TermClassifier:
    return TermClassifier.fit(to_labelled_posts(posts), "post_text")


def predict_sentiment(
    model: TermClassifier, posts: DataFrame, output_col: str
) -> DataFrame:
    """Replace ``post_text`` with the predicted sentiment in ``output_col``. Ties are negative."""
    sentiment = recode(F.col("prediction"), {1: POSITIVE}, NEGATIVE)
    return (
        model.predict(posts, "post_text")
        .withColumn(output_col, sentiment)
        .drop("prediction")
    )


@query
def sentiment_holdout_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 70% of the labelled posts and compute each split's confusion matrix and accuracy."""
    posts = to_labelled_posts(read_table(spark, data_dir, "movie_posts")).select(
        assign_split(["example_id"], TRAIN_SHARE).alias("split"),
        "sentiment",
        "post_text",
    )
    scored = predict_sentiment(
        fit_sentiment(filter_train_rows(posts)), posts, "predicted"
    )
    return compute_confusion_matrix(scored, "sentiment", "predicted", by=["split"])
