"""Readers for Parquet tables in a data directory, each a single file or a directory of files."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Process a backlog in micro-batches of this size, so that a failure only reprocesses one batch.
FILES_PER_BATCH = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a rate-limited file stream reader with ``maxFileAge`` effectively disabled.

    By default, Spark would skip a file that arrives more than a week after it was written.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files arriving under ``path`` with an explicit schema."""
    return (
        create_file_stream_reader(spark, files_per_batch).schema(schema).parquet(path)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Read a table as a stream. The file source requires a glob to accept a single file."""
    return stream_files(spark, f"{data_dir}/{{{name}.parquet}}", schema)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small local dataset, such as model parameters.

    Using Arrow avoids running a Python task each time the DataFrame is evaluated.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
