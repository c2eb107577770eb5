"""Credit card accounts: CSV ingestion, feature preparation and default rate analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.catalog import query
from tabmill.functions.numbers import finite_or_null, parse_double
from tabmill.functions.recode import recode
from tabmill.functions.vectors import all_finite, to_array
from tabmill.operators.correlation import compute_correlation_matrix
from tabmill.operators.drift import compute_drift_by_group
from tabmill.operators.profiling import compute_quantile_cuts
from tabmill.operators.rates import compute_event_rates
from tabmill.sources.delimited import CsvLayout, Field
from tabmill.sources.tables import read_table
from tabmill.sources.validated import parse_valid_records, get_rejected_lines
from tabmill.storage import new_scratch_path, store

# Six months of history: payment delays, bills and payments.
DELAYS = tuple(f"pay_{month}" for month in range(1, 7))
BILLS = tuple(f"bill_amt{month}" for month in range(1, 7))
PAYMENTS = tuple(f"pay_amt{month}" for month in range(1, 7))

CARD_CSV = CsvLayout(
    [
        Field("custid", "bigint"),
        Field("limit_bal", "double"),
        Field("sex"),
        Field("education", "double"),
        Field("marriage", "double"),
        Field("age", "double"),
        *(Field(name, "double") for name in (*DELAYS, *BILLS, *PAYMENTS)),
        Field("defaulted", "double"),
    ]
)

# Feature columns, in the order the credit default models expect.
FEATURES = (
    "limit_bal",
    "education",
    "marriage",
    "age",
    *DELAYS,
    *BILLS,
    *PAYMENTS,
    "sex",
)

# Code mappings for the categorical columns.
SEX_CODES = {"M": 1.0, "F": 2.0}
SEX_NAMES = {1.0: "Male"}
MARRIAGE_NAMES = {1.0: "Single", 2.0: "Married"}
EDUCATION_NAMES = {1.0: "Graduate", 2.0: "University", 3.0: "High School"}


def with_numeric_sex(records: DataFrame) -> DataFrame:
    """Normalise ``sex`` from a letter or number to its numeric code, or null if unparseable."""
    sex = F.col("sex").cast("string")
    return records.withColumn("sex", recode(sex, SEX_CODES, parse_double(sex)))


def known_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_numeric_sex(read_table(spark, data_dir, "card_accounts"))


def card_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_lines")


def parse_accounts(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the valid lines of a table or stream into accounts, retaining ``line_id``."""
    return with_numeric_sex(parse_valid_records(lines, CARD_CSV, keep))


def quarantine_rejects(lines: DataFrame, path: str) -> DataFrame:
    """Write rejected lines and their reasons to a new directory, then read them back."""
    return store(get_rejected_lines(lines, CARD_CSV), path)


def reject_counts(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("reason", "bad_column").agg(F.count("*").alias("n_lines"))


def delivery_drift(
    accounts: DataFrame, lines: DataFrame, file_col: str = "file_id"
) -> DataFrame:
    """Compute feature drift for each delivered file, using known accounts as the baseline."""
    return compute_drift_by_group(
        accounts, store(parse_accounts(lines, [file_col])), file_col, FEATURES
    )


def filter_scorable_accounts(accounts: DataFrame, *keep: str) -> DataFrame:
    """Return the accounts whose features are all finite."""
    return accounts.selectExpr(*keep, *FEATURES).where(all_finite(FEATURES))


def to_labelled_examples(accounts: DataFrame, *keep: str) -> DataFrame:
    """Return scorable accounts with a known outcome: ``label`` is 1 if defaulted, else 0."""
    labelled = filter_scorable_accounts(accounts, *keep, "defaulted").where(
        F.col("defaulted").isin(0.0, 1.0)
    )
    return labelled.selectExpr(*keep, "int(defaulted = 1) AS label", *FEATURES)


def default_rates(accounts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute ``total`` accounts, ``defaults`` and rounded percentage ``per_default`` by group."""
    rates = compute_event_rates(accounts, group_cols, "defaulted")
    return rates.withColumnsRenamed({"events": "defaults", "percent": "per_default"})


def rates_by_sex(accounts: DataFrame) -> DataFrame:
    """Compute default rates by sex. Any non-male code, including unknown, counts as female."""
    return default_rates(
        accounts, recode(F.col("sex"), SEX_NAMES, "Female").alias("sex_name")
    )


def rates_by_marriage_education(accounts: DataFrame) -> DataFrame:
    return default_rates(
        accounts,
        recode(F.col("marriage"), MARRIAGE_NAMES, "Others").alias("marriage_name"),
        recode(F.col("education"), EDUCATION_NAMES, "Others").alias("education_name"),
    )


def rates_by_pay_delay(accounts: DataFrame) -> DataFrame:
    """Compute default rates by mean absolute payment delay, rounded half to even.

    Accounts with an incomplete history form a null group.
    """
    mean_delay = finite_or_null(sum(map(F.abs, DELAYS)) / len(DELAYS))
    return default_rates(accounts, F.rint(mean_delay).alias("avg_pay_dur"))


@query
def card_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid card lines into typed records."""
    return parse_accounts(card_lines(spark, data_dir))


@query
def card_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected card lines with their source location and rejection reason."""
    rejects = quarantine_rejects(
        card_lines(spark, data_dir), new_scratch_path(spark, "quarantine")
    )
    return rejects.select(
        "line_id", "file_id", "line_no", "reason", "bad_column", "raw_line"
    )


@query
def card_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected card lines by reason and invalid column."""
    return reject_counts(get_rejected_lines(card_lines(spark, data_dir), CARD_CSV))


@query
def card_delivery_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift from known accounts to find delivered files where models may not apply."""
    return delivery_drift(known_accounts(spark, data_dir), card_lines(spark, data_dir))


@query
def default_rate_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many card holders default, by sex."""
    return rates_by_sex(known_accounts(spark, data_dir))


@query
def default_rate_by_marriage_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many card holders default, by marital status and education."""
    return rates_by_marriage_education(known_accounts(spark, data_dir))


@query
def default_rate_by_pay_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many card holders default, by their mean payment delay."""
    return rates_by_pay_delay(known_accounts(spark, data_dir))


@query
def card_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations across all features and the ``defaulted`` flag."""
    return compute_correlation_matrix(
        known_accounts(spark, data_dir), [*FEATURES, "defaulted"]
    )


@query
def card_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled feature vectors: signed values for trees, absolute for naive Bayes."""
    return to_labelled_examples(known_accounts(spark, data_dir), "custid").select(
        "custid",
        "label",
        to_array(FEATURES).alias("features"),
        to_array(FEATURES, absolute=True).alias("abs_features"),
    )


@query
def card_feature_bins(
    spark: SparkSession, data_dir: str, n_bins: int = 32
) -> DataFrame:
    """Compute each feature's quantile bin boundaries, for use as tree split thresholds."""
    cuts = compute_quantile_cuts(known_accounts(spark, data_dir), FEATURES, n_bins)
    return cuts.withColumnRenamed("column_name", "feature")
