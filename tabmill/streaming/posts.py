"""Windowed counts and sentiment scoring for a stream of posts.

No watermarks are used, because posts must be counted however late they arrive. An old window is
emitted again whenever late data updates it.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabmill.catalog import query
from tabmill.models.text_bayes import TermClassifier
from tabmill.plans.sentiment import POSITIVE, fit_sentiment, predict_sentiment
from tabmill.settings import (
    NARROW_ROW_ARROW_CONF,
    ROCKSDB_STATE_STORE_CONF,
    SMALL_STATE_CONF,
    session_settings,
)
from tabmill.sources.tables import read_table, stream_table
from tabmill.storage import new_scratch_path
from tabmill.streaming.folder import StreamFolder, latest_by

POST_SCHEMA = "post_id bigint, posted_at timestamp_ntz, received_at timestamp_ntz, post_text string"

# A batch is one clock minute, and a sliding window spans a batch and the two before it.
BATCH_INTERVAL = "1 minute"
WINDOW_DURATION = "3 minutes"
LATENESS_THRESHOLD = "10 minutes"


def _interval(duration: str) -> Column:
    return F.expr(f"INTERVAL {duration}")


def lines_to_posts(lines: DataFrame) -> DataFrame:
    """Convert each line of a text stream to a post, using its arrival time as the event time."""
    return lines.selectExpr(
        "line_id AS post_id",
        "received_at AS posted_at",
        "received_at",
        "raw_line AS post_text",
    )


def start_window_counts(posts: DataFrame, job_dir: StreamFolder) -> StreamingQuery:
    """Start counting lines per batch and per trailing window. State grows by one row per minute."""
    batch_start = F.col("window.end") - _interval(BATCH_INTERVAL)
    counts = (
        posts.select(
            "received_at", F.window("received_at", WINDOW_DURATION, BATCH_INTERVAL)
        )
        .groupBy(batch_start.alias("batch_start"))
        .agg(
            F.count_if(F.col("received_at") >= batch_start).alias("batch_lines"),
            F.count("*").alias("window_lines"),
        )
    )
    with session_settings(job_dir.spark, SMALL_STATE_CONF):
        return job_dir.store_batches(counts, "update", fold=latest_by("batch_start"))


def read_window_counts(job_dir: StreamFolder) -> DataFrame:
    schema = "batch_start timestamp_ntz, batch_lines bigint, window_lines bigint"
    return job_dir.read_current(schema, latest_by("batch_start"))


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to limit skew, as streaming deduplication shuffles every row."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


def start_hourly_counts(posts: DataFrame, job_dir: StreamFolder) -> StreamingQuery:
    """Start counting lines, distinct posts and late lines for each hour of ``posted_at``.

    The deduplication state grows without bound, so it is kept on disk in RocksDB.
    """
    windowed = posts.select(
        F.window("posted_at", "1 hour")["start"].alias("hour_start"),
        "post_id",
        (
            F.col("received_at") > F.col("posted_at") + _interval(LATENESS_THRESHOLD)
        ).alias("is_late"),
    )
    # Streaming does not support distinct counts, so emit an extra event for each distinct post.
    post_ids = windowed.select("hour_start", "post_id")
    distinct_posts = post_ids.mapInArrow(
        _deduplicate_locally, post_ids.schema
    ).dropDuplicates()
    events = windowed.drop("post_id").unionByName(
        distinct_posts, allowMissingColumns=True
    )
    counts = events.groupBy("hour_start").agg(
        F.count("is_late").alias("n_lines"),
        F.count("post_id").alias("n_posts"),
        F.count_if("is_late").alias("n_late"),
    )
    with session_settings(
        job_dir.spark, ROCKSDB_STATE_STORE_CONF | NARROW_ROW_ARROW_CONF
    ):
        return job_dir.store_batches(counts, "update", fold=latest_by("hour_start"))


def read_hourly_counts(job_dir: StreamFolder) -> DataFrame:
    schema = "hour_start timestamp_ntz, n_lines bigint, n_posts bigint, n_late bigint"
    return job_dir.read_current(schema, latest_by("hour_start"))


def _build_scorer(
    labelled: DataFrame, job_dir: StreamFolder
) -> Callable[[DataFrame], DataFrame]:
    model_path = job_dir.stored_model(
        lambda path: fit_sentiment(labelled).save(job_dir.spark, path)
    )
    model = TermClassifier.load(job_dir.spark, model_path)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return predict_sentiment(
            model.restricted_to(batch_df, "post_text"), batch_df, "sentiment"
        )

    return score_batch


def start_sentiment_scoring(
    posts: DataFrame, labelled: DataFrame, job_dir: StreamFolder
) -> StreamingQuery:
    """Start appending each post's predicted sentiment, using a model trained on ``labelled``."""
    input_df = posts.select("post_id", "received_at", "post_text")
    return job_dir.store_batches(input_df, transform=_build_scorer(labelled, job_dir))


def read_scored_posts(job_dir: StreamFolder) -> DataFrame:
    return job_dir.read_rows(
        "post_id bigint, received_at timestamp_ntz, sentiment string"
    )


def _sum_by_minute(parts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n", "n_positive"))
    return parts.groupBy("minute").agg(*sums, F.max("batch").alias("batch"))


def start_sentiment_trend(
    posts: DataFrame, labelled: DataFrame, job_dir: StreamFolder
) -> StreamingQuery:
    """Start appending each micro-batch's partial counts of total and positive posts per minute."""
    score_batch = _build_scorer(labelled, job_dir)

    def count_by_minute(batch_df: DataFrame) -> DataFrame:
        by_minute = score_batch(batch_df).groupBy(
            F.window("received_at", BATCH_INTERVAL)["start"].alias("minute")
        )
        is_positive = F.col("sentiment") == POSITIVE
        return by_minute.agg(
            F.count("*").alias("n"), F.count_if(is_positive).alias("n_positive")
        )

    input_df = posts.select("received_at", "post_text")
    return job_dir.store_batches(
        input_df, transform=count_by_minute, fold=_sum_by_minute
    )


def read_sentiment_trend(job_dir: StreamFolder) -> DataFrame:
    schema = "minute timestamp_ntz, n bigint, n_positive bigint"
    minute_counts = job_dir.read_current(schema, _sum_by_minute)
    by_window = minute_counts.groupBy(
        F.window("minute", WINDOW_DURATION, BATCH_INTERVAL)["start"].alias(
            "window_start"
        )
    )
    counts = by_window.agg(
        F.sum("n").alias("n_posts"), F.sum("n_positive").alias("n_positive")
    )
    return counts.withColumn("positive_share", F.col("n_positive") / F.col("n_posts"))


def _stream_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "post_stream", POST_SCHEMA)


@query
def stream_window_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all posts and count lines per minute and per trailing three-minute window."""
    job_dir = StreamFolder(spark, new_scratch_path(spark, "window-counts"))
    start_window_counts(_stream_posts(spark, data_dir), job_dir).awaitTermination()
    return read_window_counts(job_dir)


@query
def stream_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all posts and count lines, distinct posts and late lines per event-time hour."""
    job_dir = StreamFolder(spark, new_scratch_path(spark, "hourly-counts"))
    start_hourly_counts(_stream_posts(spark, data_dir), job_dir).awaitTermination()
    return read_hourly_counts(job_dir)


@query
def stream_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment model on the labelled posts, then stream and score all posts."""
    job_dir = StreamFolder(spark, new_scratch_path(spark, "sentiment"))
    labelled = read_table(spark, data_dir, "movie_posts")
    start_sentiment_scoring(
        _stream_posts(spark, data_dir), labelled, job_dir
    ).awaitTermination()
    return read_scored_posts(job_dir)


@query
def stream_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all posts and return the share of positive posts per three-minute sliding window."""
    job_dir = StreamFolder(spark, new_scratch_path(spark, "sentiment-trend"))
    labelled = read_table(spark, data_dir, "movie_posts")
    start_sentiment_trend(
        _stream_posts(spark, data_dir), labelled, job_dir
    ).awaitTermination()
    return read_sentiment_trend(job_dir)
