"""Test that streaming jobs match batch results regardless of micro-batching, restarts or crashes."""

import os
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabmill.operators.skew import BROADCAST_THRESHOLD_KEY
from tabmill.plans.cards import known_accounts
from tabmill.settings import ROCKSDB_STATE_STORE_CONF
from tabmill.sources.lines import stream_lines
from tabmill.sources.tables import read_table, stream_files
from tabmill.streaming import cards, cards_sql, posts, posts_sql
from tabmill.streaming.folder import StreamFolder, latest_by
from tests.support import assert_rows, collect_tuples, run_sql


class Job(NamedTuple):
    table: str
    start: Callable
    read: Callable
    specification: str
    training: Callable | None = None


def labelled_posts(spark, data_dir):
    return read_table(spark, data_dir, "movie_posts")


SCHEMAS = {"post_stream": posts.POST_SCHEMA, "card_lines": cards.LINE_SCHEMA}
post_job = partial(Job, "post_stream")
card_job = partial(Job, "card_lines")
JOBS = [
    post_job(
        posts.start_window_counts, posts.read_window_counts, posts_sql.WINDOW_COUNTS
    ),
    post_job(
        posts.start_hourly_counts, posts.read_hourly_counts, posts_sql.HOURLY_COUNTS
    ),
    post_job(
        posts.start_sentiment_scoring,
        posts.read_scored_posts,
        posts_sql.SCORED_POSTS,
        labelled_posts,
    ),
    post_job(
        posts.start_sentiment_trend,
        posts.read_sentiment_trend,
        posts_sql.SENTIMENT_TREND,
        labelled_posts,
    ),
    card_job(
        cards.start_default_rates, cards.read_default_rates, cards_sql.DEFAULT_RATES
    ),
    card_job(
        cards.start_default_scoring,
        cards.read_default_scores,
        cards_sql.DEFAULT_SCORES,
        known_accounts,
    ),
]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def folder(spark, tmp_path, settings):
    settings("spark.sql.shuffle.partitions", "2")
    return StreamFolder(spark, f"{tmp_path}/job", snapshot_batches=2)


def delete_last_commit(job_dir):
    """Delete the latest commit log entry to simulate a crash between a batch's write and commit."""
    commits_dir = Path(job_dir.path, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.start.__name__)
def test_job_resumes_after_crash(spark, small_dir, inbox, folder, job):
    rows = pq.read_table(f"{small_dir}/{job.table}.parquet")
    stream = stream_files(spark, str(inbox), SCHEMAS[job.table], files_per_batch=1)
    training_dfs = [job.training(spark, small_dir)] if job.training else []

    def write_input_file(part):
        pq.write_table(
            rows.take(list(range(part, len(rows), 3))), inbox / f"{part}.parquet"
        )

    write_input_file(0)
    write_input_file(1)
    job.start(stream, *training_dfs, folder).awaitTermination()
    delete_last_commit(folder)
    write_input_file(2)
    # Restart with no training rows, so the test only passes if the saved model is reused.
    job.start(stream, *(df.limit(0) for df in training_dfs), folder).awaitTermination()
    assert_rows(job.read(folder), collect_tuples(run_sql(small_dir, job.specification)))


@pytest.mark.parametrize("limit", [0, 5000])
def test_scores_posts_when_vocabulary_exceeds_broadcast_threshold(
    spark, table, inbox, folder, settings, limit
):
    settings(BROADCAST_THRESHOLD_KEY, limit)
    # The posts are synthetic.
    filler_tokens = " ".join(map(str, range(999)))
    training_rows = [
        ("positive", f"great {filler_tokens}"),
        ("negative", "dull " * 999),
    ]
    texts = ["great 7", "dull", "unheard-of", None]
    pq.write_table(
        pa.table({"post_id": range(4), "post_text": texts}), inbox / "posts.parquet"
    )
    stream = stream_files(spark, str(inbox), posts.POST_SCHEMA)
    training_df = table("sentiment string, post_text string", training_rows)
    posts.start_sentiment_scoring(stream, training_df, folder).awaitTermination()
    expected = enumerate(["positive", "negative", "negative", "negative"])
    assert_rows(posts.read_scored_posts(folder).drop("received_at"), expected)


class TestCounts:
    NOON = datetime(2025, 3, 3, 12)

    def at(self, minutes):
        return None if minutes is None else self.NOON + timedelta(minutes=minutes)

    def arrive(self, input_dir, filename, *rows):
        """Atomically write (post ID, posted, received) rows, given times in minutes after noon."""
        ids, posted_offsets, received_offsets = zip(*rows)
        timestamps = {
            "posted_at": map(self.at, posted_offsets),
            "received_at": map(self.at, received_offsets),
        }
        columns = {
            key: pa.array(values, pa.timestamp("us"))
            for key, values in timestamps.items()
        }
        pq.write_table(pa.table({"post_id": ids} | columns), input_dir / f".{filename}")
        (input_dir / f".{filename}").rename(input_dir / filename)

    def test_running_job_updates_trailing_window_counts(self, spark, inbox, folder):
        job_dir = StreamFolder(spark, folder.path, interval="100 milliseconds")
        query = posts.start_window_counts(
            stream_files(spark, str(inbox), posts.POST_SCHEMA), job_dir
        )
        try:
            assert posts.read_window_counts(job_dir).isEmpty()
            self.arrive(inbox, "first", (1, None, 0), (2, None, 0.999), (3, None, 1))
            query.processAllAvailable()
            self.arrive(inbox, "late", (4, None, -1))
            query.processAllAvailable()
        finally:
            query.stop()
        counts = {-1: (1, 1), 0: (2, 3), 1: (1, 4), 2: (0, 3), 3: (0, 1)}
        expected = [
            (self.at(minute), *line_counts) for minute, line_counts in counts.items()
        ]
        assert_rows(posts.read_window_counts(job_dir), expected)

    def test_late_and_redelivered_posts_update_hourly_counts(
        self, spark, inbox, folder
    ):
        stream = stream_files(spark, str(inbox), posts.POST_SCHEMA)
        self.arrive(inbox, "first", (1, 0, 10), (2, 60, 61), (3, None, 62))
        posts.start_hourly_counts(stream, folder).awaitTermination()
        self.arrive(inbox, "days-later", (1, 0, 5000), (4, 59.9, 5000), (1, 60, 60))
        posts.start_hourly_counts(stream, folder).awaitTermination()
        expected = [(self.at(0), 3, 2, 2), (self.at(60), 2, 2, 0)]
        assert_rows(posts.read_hourly_counts(folder), expected)

    def test_sentiment_trend_counts_each_post_in_three_sliding_windows(
        self, spark, table, inbox, folder
    ):
        # The posts are synthetic.
        timestamps = pa.array(
            [self.at(0), self.at(0.5), self.at(2)], pa.timestamp("us")
        )
        input_posts = pa.table(
            {"received_at": timestamps, "post_text": ["great", "dull", "great"]}
        )
        pq.write_table(input_posts, inbox / "posts.parquet")
        training_rows = [("positive", "great"), ("negative", "dull")]
        training_df = table("sentiment string, post_text string", training_rows)
        stream = stream_files(spark, str(inbox), posts.POST_SCHEMA)
        posts.start_sentiment_trend(stream, training_df, folder).awaitTermination()
        counts = {-2: (2, 1), -1: (2, 1), 0: (3, 2), 1: (1, 1), 2: (1, 1)}
        expected = [
            (self.at(start), n, n_positive, n_positive / n)
            for start, (n, n_positive) in counts.items()
        ]
        assert_rows(posts.read_sentiment_trend(folder), expected)


def test_duplicate_text_lines_get_unique_ids(spark, inbox, folder, settings):
    settings("spark.sql.files.maxPartitionBytes", "700")
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    for name in ("first", "second"):
        (inbox / name).write_text("good\n" * 500)
        folder.append_rows(stream_lines(spark, str(inbox))).awaitTermination()
        delete_last_commit(folder)
    ids = collect_tuples(folder.read_rows("line_id bigint"))
    assert len(set(ids)) == len(ids) == 1000


def test_reads_long_history_from_snapshot_after_crash(spark, inbox, folder):
    folder = StreamFolder(spark, folder.path, snapshot_batches=16)
    for n in range(50):
        pq.write_table(pa.table({"key": [n % 20], "n": [n]}), inbox / f"{n}.parquet")
        os.utime(inbox / f"{n}.parquet", (0, 1000 + n))
    schema = "key bigint, n bigint"
    deduplicate = latest_by("key")
    stream = stream_files(spark, str(inbox), schema, files_per_batch=1)
    with pytest.raises(StreamingQueryException):
        folder.store_batches(
            stream, fold=lambda df: df.where("1 / n > 0")
        ).awaitTermination()
    assert_rows(folder.read_current(schema, deduplicate), [(n, n) for n in range(16)])

    folder.store_batches(stream, fold=deduplicate).awaitTermination()
    current_df = folder.read_current(schema, deduplicate)
    assert_rows(current_df, [(n % 20, n) for n in range(30, 50)])
    scanned_dirs = {Path(file).parent.name for file in current_df.inputFiles()}
    assert scanned_dirs == {"48", "batch=48", "batch=49"}


def test_failed_batch_leaves_no_output_and_is_retried(spark, inbox, folder):
    pq.write_table(pa.table({"n": [1, 0]}), inbox / "numbers.parquet")
    stream = stream_files(spark, str(inbox), "n bigint")
    failing_query = folder.store_batches(
        stream, transform=lambda batch_df: batch_df.selectExpr("1 DIV n AS n")
    )
    with pytest.raises(StreamingQueryException):
        failing_query.awaitTermination()
    assert folder.read_rows("n bigint").isEmpty()
    folder.store_batches(stream).awaitTermination()
    assert_rows(folder.read_rows("n bigint"), [(0,), (1,)])


def test_reads_late_file_with_old_modification_time(spark, inbox, folder):
    stream = stream_files(spark, str(inbox), "n bigint")
    for year in (2025, 2020):
        pq.write_table(pa.table({"n": [year]}), inbox / str(year))
        os.utime(inbox / str(year), (0, datetime(year, 1, 1).timestamp()))
        folder.append_rows(stream).awaitTermination()
    assert_rows(folder.read_rows("n bigint"), [(2020,), (2025,)])


def test_job_config_does_not_leak_into_session(spark, inbox, folder):
    original_conf = {key: spark.conf.get(key) for key in ROCKSDB_STATE_STORE_CONF}
    stream = stream_files(spark, str(inbox), posts.POST_SCHEMA)
    posts.start_hourly_counts(stream, folder).awaitTermination()
    assert {key: spark.conf.get(key) for key in original_conf} == original_conf
