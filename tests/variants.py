"""Edge-case variants of the sample tables. All data corruption is synthetic, for testing only."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Non-nullable columns per table. The first is the primary key, if the table has one.
NON_NULLABLE_COLUMNS = {
    "ratings": (),
    "card_accounts": ("custid",),
    "post_stream": ("post_id", "received_at"),
    "card_lines": ("line_id", "file_id", "line_no", "raw_line"),
    "upload_lines": ("line_id", "feed", "file_id", "line_no", "raw_line"),
    "customer_lines": ("line_id", "raw_line"),
    "campaign_contacts": ("contact_id",),
    "car_specs": ("car_id",),
    "fuel_tests": ("test_id",),
    "flower_samples": ("sample_id",),
    "sms_messages": ("message_id",),
    "movie_posts": ("example_id",),
    "embeddings": ("vec_id",),
}
TABLES_WITHOUT_PRIMARY_KEY = ("ratings", "card_accounts", "post_stream")

EDGE_CASE_VALUES = {
    pa.float64(): [None, math.nan, math.inf, -math.inf, -0.0],
    pa.string(): [
        None,
        "",
        " ",
        "?",
        "NaN",
        "1e999",
        " 7 ",
        "7\t",
        "0x1F",
        "1d",
        "Ünï\u00a0Я",
    ],
}


def create_dataset_variant(source_dir, target_dir, transform):
    for name in NON_NULLABLE_COLUMNS:
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        pq.write_table(transform(name, table), Path(target_dir, f"{name}.parquet"))
    return str(target_dir)


def without_rows(name, table):
    return table.slice(0, 0)


def with_odd_rows(name, table):
    """Inject edge-case values, duplicates and skew (copies of one row form a third of the data)."""
    rng, rows = random.Random(name), table.to_pylist()
    hot_row = dict(rows[len(rows) // 2])
    for field in table.schema:
        if field.name not in NON_NULLABLE_COLUMNS[name]:
            for row in rng.sample(rows, len(rows) // 50):
                row[field.name] = rng.choice(EDGE_CASE_VALUES.get(field.type, [None]))
    rows += rows[::10]
    rows += [hot_row] * (len(rows) // 2)
    rng.shuffle(rows)
    if name not in TABLES_WITHOUT_PRIMARY_KEY:
        rows = [
            row | {NON_NULLABLE_COLUMNS[name][0]: 2**62 - i}
            for i, row in enumerate(rows)
        ]
    return pa.Table.from_pylist(rows, table.schema)
