"""Ingestion of uploaded CSV feeds and customer JSON records from raw lines."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.catalog import query
from tabmill.functions.numbers import parse_double
from tabmill.plans.campaign import CAMPAIGN_CSV
from tabmill.plans.cars import CAR_CSV
from tabmill.plans.fuel import FUEL_CSV
from tabmill.plans.messages import (
    MESSAGE_CSV,
    score_messages,
    train_and_save_spam_filter,
    with_spam_label,
)
from tabmill.plans.ratings import (
    RATING_CSV,
    fit_recommender,
    recommend_for_new_users,
    filter_valid_ratings,
)
from tabmill.sources.delimited import Field, audit_headers, parse_csv
from tabmill.sources.json_lines import parse_json_lines
from tabmill.sources.tables import read_table
from tabmill.storage import new_scratch_path

FEEDS = {
    "car": CAR_CSV,
    "fuel": FUEL_CSV,
    "campaign": CAMPAIGN_CSV,
    "sms": MESSAGE_CSV,
    "rating": RATING_CSV,
}

CUSTOMER_JSON = (
    Field("name"),
    Field("gender"),
    Field("deptid", "bigint"),
    Field("age", "bigint"),
    Field("salary", "double"),
)


def _read_feed(
    spark: SparkSession, data_dir: str, feed: str, by_position: bool = False
) -> DataFrame:
    lines = read_table(spark, data_dir, "upload_lines").where(F.col("feed") == feed)
    return parse_csv(lines, replace(FEEDS[feed], by_position=by_position))


@query
def upload_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit uploaded files for missing columns, extra columns and unreadable headers."""
    lines = read_table(spark, data_dir, "upload_lines")
    audits = (
        audit_headers(lines.where(F.col("feed") == feed), layout, keep=["feed"])
        for feed, layout in FEEDS.items()
        if layout.has_header
    )
    return reduce(DataFrame.unionByName, audits)


@query
def car_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse car files with differing headers into one table of string columns."""
    return _read_feed(spark, data_dir, "car").select("line_id", *CAR_CSV.names)


@query
def fuel_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse fuel test files with an explicit schema and count invalid numeric values."""
    fuel_tests = _read_feed(spark, data_dir, "fuel")
    return fuel_tests.select("line_id", *FUEL_CSV.names, "bad_cells")


@query
def fuel_csv_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse fuel test files by column position and flag header mismatches."""
    fuel_tests = _read_feed(spark, data_dir, "fuel", by_position=True)
    return fuel_tests.select("line_id", *FUEL_CSV.names, "header_matches")


@query
def campaign_csv_semicolon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse quoted, semicolon-delimited campaign files, casting age and balance to double."""
    contacts = _read_feed(spark, data_dir, "campaign")
    numeric_columns = {name: parse_double(F.col(name)) for name in ("age", "balance")}
    return contacts.select("line_id", *CAMPAIGN_CSV.names).withColumns(numeric_columns)


@query
def sms_csv_headerless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse headerless SMS files. ``was_cut`` flags messages truncated by an unquoted comma."""
    messages = with_spam_label(_read_feed(spark, data_dir, "sms"))
    is_truncated = F.col("n_fields") > len(MESSAGE_CSV.fields)
    return messages.select("line_id", "label", "message", is_truncated.alias("was_cut"))


@query
def rating_csv_headerless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse headerless rating files into typed columns. Invalid values become null."""
    return _read_feed(spark, data_dir, "rating").select("line_id", *RATING_CSV.names)


@query
def rating_new_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save item factors trained on existing ratings, then recommend items to the upload's users."""
    model_path = new_scratch_path(spark, "item-factors")
    existing_ratings = filter_valid_ratings(read_table(spark, data_dir, "ratings"))
    fit_recommender(existing_ratings).items_only().save(model_path)
    return recommend_for_new_users(rating_csv_headerless(spark, data_dir), model_path)


@query
def sms_upload_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a spam filter trained on existing messages, then score the uploaded messages."""
    model_path = new_scratch_path(spark, "spam-filter")
    train_and_save_spam_filter(read_table(spark, data_dir, "sms_messages"), model_path)
    return score_messages(
        sms_csv_headerless(spark, data_dir).drop("was_cut"), model_path
    )


@query
def customer_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON Lines into typed customer records, dropping malformed lines."""
    return parse_json_lines(
        read_table(spark, data_dir, "customer_lines"), CUSTOMER_JSON
    )
