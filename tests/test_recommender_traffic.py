"""Test the recommender's shuffle volume on synthetic ratings that span many blocks."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabmill.models import als
from tabmill.operators.packing import count_ids
from tabmill.operators.splitting import split_keyless
from tabmill.plans import ratings, uploads
from tabmill.sources.tables import read_table
from tests.support import assert_rows

N_RATINGS, N_BLOCKS = 60_000, 64

# Shuffling one vector per rating in each of nine ALS half-steps would cost nearly 800 bytes per rating.
BYTES_PER_RATING = 200


@pytest.fixture(scope="module")
def ratings_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("ratings")
    rng = np.random.default_rng(0)
    columns = {
        "user_id": rng.integers(2000, size=N_RATINGS),
        "item_id": (500 * rng.random(N_RATINGS) ** 4).astype(int),
        "rating": rng.integers(1, 11, size=N_RATINGS).astype(float),
    }
    pq.write_table(pa.table(columns), directory / "ratings.parquet")
    line = {
        "line_id": 1,
        "feed": "rating",
        "file_id": 1,
        "line_no": 1,
        "raw_line": "1,2,3",
    }
    pq.write_table(pa.Table.from_pylist([line]), directory / "upload_lines.parquet")
    return str(directory)


def list_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        file
        for root in disk_manager.localDirs()
        for file in Path(str(root)).glob("*/shuffle*.data")
    }


def size_of(file):
    """Return the file size in bytes, or 0 if missing. Spark may delete unused files at any time."""
    try:
        return file.stat().st_size
    except FileNotFoundError:
        return 0


@pytest.mark.parametrize(
    "query",
    [
        ratings.rating_top_items,
        ratings.rating_similar_items,
        ratings.rating_prediction_job,
        uploads.rating_new_user_job,
        ratings.rating_factors,
        ratings.rating_holdout_error,
    ],
)
def test_shuffle_volume_is_bounded_with_many_blocks(
    spark, ratings_dir, monkeypatch, query
):
    monkeypatch.setattr(als, "partition_count", lambda *args: N_BLOCKS)
    existing_files = list_shuffle_files(spark)
    sizes = {}
    original_store = als.store

    def store_and_measure(df):
        stored_df = original_store(df)
        sizes.update(
            {
                file: size_of(file)
                for file in list_shuffle_files(spark) - existing_files - set(sizes)
            }
        )
        return stored_df

    monkeypatch.setattr(als, "store", store_and_measure)
    assert not store_and_measure(query(spark, ratings_dir)).isEmpty()
    assert 0 < sum(sizes.values()) / N_RATINGS < BYTES_PER_RATING


def test_train_test_split_has_low_storage_overhead(spark, ratings_dir):
    def get_input_bytes(df):
        return sum(size_of(Path(urlparse(file).path)) for file in df.inputFiles())

    ratings_df = read_table(spark, ratings_dir, "ratings")
    split_df = split_keyless(ratings_df, ratings.TRAIN_SHARE)
    assert split_df.count() == N_RATINGS
    assert 0 < get_input_bytes(split_df) < 1.5 * get_input_bytes(ratings_df)


def test_counting_repartitioned_ratings_has_low_shuffle_volume(
    spark, ratings_dir, monkeypatch
):
    repartitioned_df = als.store(
        read_table(spark, ratings_dir, "ratings").repartition(8)
    )
    existing_files = list_shuffle_files(spark)
    sizes = []
    original_store = als.store

    def store_and_measure(df):
        stored_df = original_store(df)
        sizes.append(sum(map(size_of, list_shuffle_files(spark) - existing_files)))
        return stored_df

    monkeypatch.setattr(als, "store", store_and_measure)
    als.FactorModel.fit(
        repartitioned_df, rank=2, iterations=1, penalty=ratings.REG_PARAM
    )
    assert 0 < sizes[0] / N_RATINGS < 1


@pytest.mark.parametrize("n_buckets", [1, 5])
def test_packed_counts_preserve_64_bit_ids(table, n_buckets):
    ids = [-(2**63), -1, 0, 1, 255, 256, 2**53 + 1, 2**63 - 1]
    pairs = [
        (user, item)
        for i, user in enumerate(ids)
        for item in [ids[0], ids[-1]] * (i + 1)
    ]
    columns = dict(zip(als.SIDES, zip(*pairs)))
    expected = [
        (name, *id_count)
        for name in columns
        for id_count in Counter(columns[name]).items()
    ]
    assert_rows(
        count_ids(table("user bigint, item bigint", pairs), n_buckets), expected
    )
