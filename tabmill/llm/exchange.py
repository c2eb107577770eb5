"""Exchange of corpus-wide statistics for 64-bit keys with the text shards that contain them.

A corpus has about as many shingles or bigrams as words. Shuffling one row for each, in both
directions, would move several times the corpus size. Instead, a shard sends each distinct key once,
packed into one row per *bucket* (a key range). The bucket's task replies in request order, so
replies can omit the keys. Even a hot key arrives at most once per shard.

With a very large number of buckets, each row would hold only a key or two. Requests are then routed
in hops of bounded fan-out, through *relays* that merge and forward the requests of many shards.
"""

import math
from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tabmill.arrays import sizes_to_offsets
from tabmill.operators.skew import get_shuffle_partitions

REQUEST_SCHEMA = "shard bigint, bucket int, keys binary, counts binary"
REPLY_SCHEMA = "shard bigint, bucket int, answers binary"

MAX_FAN_OUT = 8192


def pack(values: np.ndarray) -> bytes:
    """Encode non-negative integers as zstd-compressed byte planes, least significant first."""
    values = np.ascontiguousarray(values, "<u8").ravel()
    n_planes = (int(values.max(initial=1)).bit_length() + 7) // 8
    planes = values.view(np.uint8).reshape(-1, 8)[:, :n_planes].T.copy()
    header = len(values).to_bytes(4) + n_planes.to_bytes(1)
    return header + pa.compress(planes.ravel(), "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of `pack` as int64. For keys, take an unsigned ``view`` of the result."""
    size = int.from_bytes(packed[:4])
    n_planes = packed[4]
    planes = np.frombuffer(pa.decompress(packed[5:], size * n_planes, "zstd"), np.uint8)
    value_bytes = np.zeros((size, 8), np.uint8)
    for byte_index, plane in enumerate(planes.reshape(n_planes, size)):
        value_bytes[:, byte_index] = plane
    return value_bytes.view("<i8").ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Delta-encode and pack unsigned keys, which must be in ascending order."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(packed: bytes) -> np.ndarray:
    return unpack(packed).view(np.uint64).cumsum()


def _build_requests(
    shard: int, keys: np.ndarray, counts: np.ndarray | None, n_buckets: int
) -> pa.RecordBatch:
    buckets = (((keys >> 32) * np.uint64(n_buckets)) >> 32).astype(np.int32)
    bounds = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1))
    slices = list(map(slice, bounds[:-1], bounds[1:]))
    packed_counts = [
        None if counts is None else pack(counts[..., key_slice]) for key_slice in slices
    ]
    return pa.record_batch(
        {
            "shard": np.full(len(slices), shard, np.int64),
            "bucket": buckets[bounds[:-1]],
            "keys": pa.array(
                [pack_keys(keys[key_slice]) for key_slice in slices], pa.binary()
            ),
            "counts": pa.array(packed_counts, pa.binary()),
        }
    )


def answers(replies: pa.Table, n_stats: int) -> np.ndarray:
    """Decode a shard's replies into a matrix with a row per statistic and a column per key."""
    chunks = map(unpack, replies.sort_by("bucket")["answers"].to_pylist())
    empty = np.empty((n_stats, 0), np.int64)
    return np.hstack([empty, *(chunk.reshape(n_stats, -1) for chunk in chunks)])


def group_round_robin(df: DataFrame, id_col: str) -> GroupedData:
    """Group by a sequential ID, partitioned round-robin. Hash partitioning would skew the tasks."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), id_col).groupBy(
        id_col
    )


class BucketRequests(NamedTuple):
    """The requests received by a bucket, with their ``keys`` and ``counts`` concatenated."""

    rows: pa.Table
    keys: np.ndarray
    sizes: list[int]

    @classmethod
    def of(cls, rows: pa.Table) -> Self:
        keys = [unpack_keys(packed) for packed in rows["keys"].to_pylist()]
        return cls(
            rows, np.concat([np.empty(0, np.uint64), *keys]), list(map(len, keys))
        )

    def counts(self) -> np.ndarray:
        chunks = map(unpack, self.rows["counts"].to_pylist())
        return np.hstack(
            [chunk.reshape(-1, size) for chunk, size in zip(chunks, self.sizes)]
        )

    def merged(self) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the sorted distinct keys and their summed counts (None if there are no counts)."""
        keys, key_ids = np.unique(self.keys, return_inverse=True)
        if "counts" not in self.rows.column_names:
            return keys, None
        return keys, np.array(
            [np.bincount(key_ids, row) for row in self.counts()], np.int64
        )

    def numbered(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the keys in order of appearance and flag first occurrences with 1."""
        key_ids = pa.array(self.keys).dictionary_encode().indices.to_numpy()
        return key_ids, np.diff(np.maximum.accumulate(key_ids), prepend=-1)

    def reply(self, stats: np.ndarray) -> pa.Table:
        packed = [
            pack(stats[:, start:end])
            for start, end in pairwise(sizes_to_offsets(self.sizes))
        ]
        routing_keys = self.rows.select(["shard", "bucket"])
        return routing_keys.append_column("answers", pa.array(packed, pa.binary()))


def cogroup_by_bucket(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by bucket and apply ``func`` to each pair of groups."""
    return (
        group_round_robin(left, "bucket")
        .cogroup(group_round_robin(right, "bucket"))
        .applyInArrow(func, schema)
    )


def _reply_with_totals(rows: pa.Table) -> pa.Table:
    # Rotate the shard order per bucket so that no single shard owns all the frequent keys.
    order = np.roll(np.argsort(rows["shard"].to_numpy()), rows["bucket"][0].as_py())
    requests = BucketRequests.of(rows.take(order))
    key_ids, is_first = requests.numbered()
    totals = np.bincount(key_ids, requests.counts()[0]).astype(np.int64)
    return requests.reply(np.stack([totals[key_ids], is_first]))


def _forward_requests(relays: GroupedData, n_buckets: int) -> DataFrame:
    def forward(rows: pa.Table) -> pa.Table:
        return pa.table(
            _build_requests(
                rows["relay"][0].as_py(), *BucketRequests.of(rows).merged(), n_buckets
            )
        )

    return relays.applyInArrow(forward, REQUEST_SCHEMA)


def _route_replies_back(
    replies: DataFrame,
    hops: Sequence[GroupedData],
    n_stats: int,
    last_is_owner: bool = False,
) -> DataFrame:
    """Route replies back through the relays to the requesting shards."""

    def fan_out_replies(rows: pa.Table, relay_replies: pa.Table) -> pa.Table:
        requests = BucketRequests.of(rows.sort_by("shard"))
        stats = answers(relay_replies, n_stats)[
            :, np.unique(requests.keys, return_inverse=True)[1]
        ]
        if last_is_owner:
            stats[-1] *= requests.numbered()[1]
        return requests.reply(stats)

    for relays in reversed(hops):
        keyed_replies = replies.selectExpr("int(shard) AS relay", "bucket", "answers")
        replies = relays.cogroup(
            group_round_robin(keyed_replies, "relay")
        ).applyInArrow(fan_out_replies, REPLY_SCHEMA)
    return replies


class Route(NamedTuple):
    """A routing plan for ``fan_out ** n_hops`` buckets. Each hop subdivides the key ranges."""

    fan_out: int
    n_hops: int

    @classmethod
    def to(cls, n_buckets: int) -> Self:
        n_hops = max(math.ceil(math.log(n_buckets, MAX_FAN_OUT)), 1)
        return cls(math.ceil(n_buckets ** (1 / n_hops)), n_hops)

    def send(
        self, shard: int, keys: np.ndarray, counts: np.ndarray | None = None
    ) -> pa.RecordBatch:
        """Build requests for sorted, distinct keys and their ``counts``. Runs inside a task."""
        return _build_requests(shard, keys, counts, self.fan_out)

    def _relayed(self, requests: DataFrame) -> tuple[DataFrame, list[GroupedData]]:
        hops = []
        for hop in range(1, self.n_hops):
            relays_per_bucket = self.fan_out ** (self.n_hops - hop)
            relay_id = F.col("bucket") * relays_per_bucket + F.pmod(
                F.hash("shard"), F.lit(relays_per_bucket)
            )
            hops.append(
                group_round_robin(requests.withColumn("relay", relay_id), "relay")
            )
            requests = _forward_requests(hops[-1], self.fan_out ** (hop + 1)).select(
                requests.columns
            )
        return requests, hops

    def deliver(self, requests: DataFrame) -> DataFrame:
        """Route requests with counts to their final buckets."""
        return self._relayed(requests)[0]

    def add_up(self, requests: DataFrame) -> DataFrame:
        """Reply with each key's global count and an owner flag that is 1 for exactly one shard."""
        delivered, hops = self._relayed(requests)
        replies = group_round_robin(delivered, "bucket").applyInArrow(
            _reply_with_totals, REPLY_SCHEMA
        )
        return _route_replies_back(replies, hops, 2, last_is_owner=True)

    def look_up(
        self, requests: DataFrame, lookup: DataFrame, stat_indices: Sequence[int]
    ) -> DataFrame:
        """Reply with each key's counts at ``stat_indices`` in ``lookup``, or 0 for missing keys.

        ``lookup`` must have the same format as delivered requests, with no duplicate keys.
        """

        def look_up_bucket(rows: pa.Table, lookup_rows: pa.Table) -> pa.Table:
            bucket_requests = BucketRequests.of(rows)
            table = BucketRequests.of(lookup_rows)
            values = np.zeros((len(stat_indices), len(table.keys) + 1), np.int64)
            if table.sizes:
                values[:, :-1] = table.counts()[list(stat_indices)]
            indices = (
                pc.index_in(bucket_requests.keys, pa.array(table.keys))
                .fill_null(-1)
                .to_numpy()
            )
            return bucket_requests.reply(
                values.astype(np.min_scalar_type(values.max())).take(indices, axis=1)
            )

        delivered, hops = self._relayed(requests.drop("counts"))
        return _route_replies_back(
            cogroup_by_bucket(delivered, lookup, look_up_bucket, REPLY_SCHEMA),
            hops,
            len(stat_indices),
        )
