"""Pack numeric rows into compressed blobs, which are far cheaper to shuffle and sort than rows."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame

from tabmill.arrays import to_matrix

BYTES_PER_SORT = 2**25
BYTES_PER_PACK = 2**19

# Number of consecutive IDs hashed to the same bucket, which keeps delta-encoded values small.
IDS_PER_RANGE = 256


def compress(values: np.ndarray) -> bytes:
    """Compress losslessly with zstd after a byte shuffle (all first bytes, then second, etc.)."""
    byte_planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T.ravel()
    return values.nbytes.to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def decompress(blob: bytes, dtype: DTypeLike) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(blob[8:], int.from_bytes(blob[:8]), "zstd"), np.uint8
    )
    return byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.ravel().view(dtype)


def unpack(blobs: Iterable[bytes], dtype: DTypeLike) -> np.ndarray:
    """Decompress zero or more blobs and concatenate their values."""
    buffer = bytearray()
    for blob in blobs:
        buffer += decompress(blob, dtype).tobytes()
    return np.frombuffer(buffer, dtype)


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= BYTES_PER_SORT:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if n_bytes:
        yield pa.Table.from_batches(buffer)


def pack_rows(df: DataFrame, key_col: str, dtype: np.dtype) -> DataFrame:
    """Compress rows into one or more ``pack`` blobs per non-negative integer key in ``key_col``.

    The structured ``dtype`` names the columns to keep, which must hold non-null numbers, booleans
    or fixed-length vectors.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _buffer_batches(batches):
            records = np.empty(len(chunk), dtype)
            for name in dtype.names:
                column = chunk[name]
                records[name] = (
                    to_matrix(column) if dtype[name].shape else column.to_numpy()
                )
            keys = chunk[key_col].to_numpy()
            order = np.argsort(keys.astype(np.min_scalar_type(keys.max())), stable=True)
            keys = keys[order]
            key_bounds = np.flatnonzero(np.diff(keys, prepend=-1, append=-1))
            bounds = np.union1d(
                key_bounds, range(0, len(keys), BYTES_PER_PACK // dtype.itemsize + 1)
            )
            blobs = [
                compress(records.take(order[start:end]))
                for start, end in pairwise(bounds)
            ]
            table = pa.table({key_col: keys[bounds[:-1]], "pack": blobs})
            yield from table.to_batches(len(table) * BYTES_PER_PACK // table.nbytes + 1)

    return df.select(key_col, *dtype.names).mapInArrow(
        pack_partition, f"{key_col} int, pack binary"
    )


def _pack_counts(column: str, values: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Compress each bucket's sorted, delta-encoded distinct values and their counts."""
    ids, counts = np.unique(values, return_counts=True)
    buckets = (pd.util.hash_array(ids // IDS_PER_RANGE) % n_buckets).astype(np.int32)
    order = np.argsort(buckets, stable=True)
    unique_buckets, offsets = np.unique(buckets[order], return_index=True)
    bucket_indices = np.split(order, offsets[1:])
    return pa.record_batch(
        {
            "column": [column] * len(unique_buckets),
            "bucket": unique_buckets,
            "gaps": [
                compress(np.diff(ids[indices], prepend=0)) for indices in bucket_indices
            ],
            "counts": [compress(counts[indices]) for indices in bucket_indices],
        }
    )


def _sum_packed_counts(packed: pa.Table) -> pa.Table:
    ids = np.concat(
        [decompress(blob, np.int64).cumsum() for blob in packed["gaps"].to_pylist()]
    )
    partials = pa.table(
        {"id": ids, "n": unpack(packed["counts"].to_pylist(), np.int64)}
    )
    totals = (
        partials.group_by("id", use_threads=False)
        .aggregate([("n", "sum")])
        .sort_by("id")
    )
    column = pa.repeat(packed["column"][0], len(totals))
    return pa.table({"column": column, "id": totals["id"], "n": totals["n_sum"]})


def count_ids(df: DataFrame, n_buckets: int) -> DataFrame:
    """Return the row count ``n`` per ``column`` and ``id``. Columns must be non-null bigints.

    When an ID is spread across many partitions, a regular groupBy count shuffles nearly one row
    per occurrence. This shuffles compressed partial counts instead, and one task sums each bucket.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _buffer_batches(batches):
            for column in chunk.column_names:
                yield _pack_counts(column, chunk[column].to_numpy(), n_buckets)

    packed_df = df.mapInArrow(
        count_partition, "column string, bucket int, gaps binary, counts binary"
    )
    grouped = packed_df.repartitionById(n_buckets, "bucket").groupBy("bucket", "column")
    return grouped.applyInArrow(
        _sum_packed_counts, "column string, id bigint, n bigint"
    )
