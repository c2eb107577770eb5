"""Profiling and data quality audits of the input tables, prior to modeling."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.catalog import query
from tabmill.operators.profiling import audit_numeric_casts, profile_schema
from tabmill.sources.tables import read_table

BATCH_INPUTS = (
    "ratings",
    "card_accounts",
    "campaign_contacts",
    "car_specs",
    "fuel_tests",
    "flower_samples",
    "sms_messages",
)

# Numeric columns that are stored as strings.
NUMERIC_TEXT_COLUMNS = {
    "car_specs": ("hp", "rpm", "mpg_city", "mpg_hwy", "price"),
    "fuel_tests": (
        "mpg",
        "cylinders",
        "displacement",
        "horsepower",
        "weight",
        "acceleration",
        "modelyear",
    ),
    "campaign_contacts": ("age", "balance"),
}


def _union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    tagged_reports = (
        df.select(F.lit(name).alias("table_name"), "*") for name, df in reports.items()
    )
    return reduce(DataFrame.unionByName, tagged_reports)


@query
def input_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, row count and null count of every column in the batch inputs."""
    return _union_table_reports(
        {
            name: profile_schema(read_table(spark, data_dir, name))
            for name in BATCH_INPUTS
        }
    )


@query
def numeric_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, missing and invalid (silently nulled) values in each numeric string column."""
    return _union_table_reports(
        {
            name: audit_numeric_casts(read_table(spark, data_dir, name), columns)
            for name, columns in NUMERIC_TEXT_COLUMNS.items()
        }
    )
