"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOC_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row_key row place dropped lines line node root n count size score label features block start "
    "end pos col shard values findings found source_key taken uses vote host item_id a.b c`d"
).split()


def generate_text(seed, n_words, n_distinct=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(n_distinct)}x" for _ in range(n_words))


def edited(text, positions, prefix="edit"):
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def with_conflicting_columns(df):
    """Add columns that operators must ignore, including a map that cannot be hashed or sorted."""
    extra_cols = [
        F.lit("mine").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_cols, F.create_map(F.lit("k"), F.lit(1)).alias("tags"))


def read_sample_rows(data_dir, table_name="documents"):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
