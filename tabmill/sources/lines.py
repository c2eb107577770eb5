"""Read text files into a line table: ``line_id``, ``file_id``, ``line_no`` and ``raw_line``.

The CSV and JSON parsers all take this schema as input, so the same parsing rules apply to files
on disk and to lines in a landing table.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabmill.operators.ranking import rank_rows
from tabmill.operators.skew import LookupTable
from tabmill.sources.tables import FILES_PER_BATCH, create_file_stream_reader
from tabmill.storage import materialize, store

# The columns from `read_lines` that identify a line's source.
LINEAGE_COLUMNS = ("file_path", "line_no")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path`` into a line table that includes ``file_path``.

    ``file_id`` is zero-based in path order, ``line_no`` is one-based within each file, and
    ``line_id`` is unique. None of them depends on how Spark splits the files into blocks. Large
    files are still read in parallel: only per-block line counts are shuffled to one partition.
    """
    lines = store(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("raw_line"),
        )
    )
    file_window = Window.partitionBy("file_path").orderBy("block")
    block_stats = materialize(
        lines.groupBy("file_path", "block")
        .agg(F.count("*").alias("n"), F.max("position").alias("last_position"))
        .withColumn("last_line_no", F.sum("n").over(file_window))
    )
    max_line_count = block_stats.agg(F.max("last_line_no")).first()[0] or 0
    file_ids = rank_rows(
        block_stats.select("file_path").distinct(), ["file_path"], "file_id"
    )

    lines_with_stats = LookupTable.of(
        block_stats.join(file_ids, "file_path"), ["file_path", "block"]
    ).attach(lines)
    line_no = F.col("last_line_no") - (F.col("last_position") - F.col("position"))
    return lines_with_stats.select(
        (F.col("file_id") * max_line_count + line_no).alias("line_id"),
        "file_id",
        line_no.alias("line_no"),
        "raw_line",
        "file_path",
    )


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``place``, the zero-based index of each line within its file ``block``.

    Relies on each block being read sequentially by a single task.
    """
    block_offsets = Counter()
    for batch in batches:
        blocks = batch["block"].to_numpy()
        positions = np.arange(len(batch))
        for block, start, size in zip(
            *np.unique(blocks, return_index=True, return_counts=True)
        ):
            positions[start : start + size] += block_offsets[block] - start
            block_offsets[block] += size
        yield batch.append_column("place", pa.array(positions))


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the text files arriving under ``path``, with one row per ``raw_line``.

    ``line_id`` is a hash of the line's location, so duplicate lines get different IDs.
    ``received_at`` is the file's modification time in UTC.
    """
    since_epoch = (
        "unix_micros(_metadata.file_modification_time) * INTERVAL 1 MICROSECOND"
    )
    lines = (
        create_file_stream_reader(spark, files_per_batch)
        .text(path)
        .selectExpr(
            "xxhash64(_metadata.file_path, _metadata.file_block_start) AS block",
            "value AS raw_line",
            f"TIMESTAMP_NTZ '1970-01-01' + {since_epoch} AS received_at",
        )
    )
    schema = "block bigint, raw_line string, received_at timestamp_ntz, place bigint"
    numbered_lines = lines.mapInArrow(_number_lines, schema)
    return numbered_lines.selectExpr(
        "xxhash64(block, place) AS line_id", "raw_line", "received_at"
    )
