"""Streaming default rates and default predictions for raw credit card records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabmill.catalog import query
from tabmill.models.bayes import BayesModel
from tabmill.plans import cards
from tabmill.plans.card_models import fit_bayes_on_all
from tabmill.settings import SMALL_STATE_CONF, session_settings
from tabmill.sources.tables import stream_table
from tabmill.storage import new_scratch_path
from tabmill.streaming.folder import StreamFolder

LINE_SCHEMA = "line_id bigint, raw_line string"


def start_default_rates(lines: DataFrame, job_dir: StreamFolder) -> StreamingQuery:
    """Start aggregating default rates by marital status and education, dropping malformed lines.

    The result has at most twelve rows, so every micro-batch writes it in full.
    """
    rates = cards.rates_by_marriage_education(cards.parse_accounts(lines))
    with session_settings(job_dir.spark, SMALL_STATE_CONF):
        return job_dir.store_batches(rates, "complete")


def read_default_rates(job_dir: StreamFolder) -> DataFrame:
    schema = (
        "marriage_name string, education_name string, "
        "total bigint, defaults double, per_default double"
    )
    return job_dir.read_last_batch(schema)


def start_default_scoring(
    lines: DataFrame, accounts: DataFrame, job_dir: StreamFolder
) -> StreamingQuery:
    """Start a query that appends a naive Bayes prediction for every scorable line."""
    model_path = job_dir.stored_model(
        lambda path: fit_bayes_on_all(accounts).save(job_dir.spark, path)
    )
    prediction = BayesModel.load(job_dir.spark, model_path).prediction()
    scorable = cards.filter_scorable_accounts(
        cards.parse_accounts(lines), "line_id", "custid"
    )
    return job_dir.append_rows(
        scorable.select("line_id", "custid", prediction.alias("prediction"))
    )


def read_default_scores(job_dir: StreamFolder) -> DataFrame:
    return job_dir.read_rows("line_id bigint, custid bigint, prediction int")


def _stream_card_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "card_lines", LINE_SCHEMA)


@query
def stream_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all card lines and return default rates by marital status and education."""
    job_dir = StreamFolder(spark, new_scratch_path(spark, "default-rates"))
    start_default_rates(_stream_card_lines(spark, data_dir), job_dir).awaitTermination()
    return read_default_rates(job_dir)


@query
def stream_default_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a credit default model on the known accounts, then stream and score all card lines."""
    job_dir = StreamFolder(spark, new_scratch_path(spark, "default-scores"))
    accounts = cards.known_accounts(spark, data_dir)
    start_default_scoring(
        _stream_card_lines(spark, data_dir), accounts, job_dir
    ).awaitTermination()
    return read_default_scores(job_dir)
