"""Exact top-k maximum inner product search for every user or item, without scoring all pairs.

Spark hash-partitions items and queries into *shards* of bounded size, searches each *tile* (one
query shard paired with one item shard), and merges each query's top-k lists. All the data is
shuffled once.

Within a tile, items are grouped into blocks of similar direction and norm. A query first scans the
block with the highest score upper bound, then four times as many blocks in each round. Its k-th
best score is a non-decreasing threshold, and blocks whose upper bound is below it are pruned.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.arrays import (
    sizes_to_offsets,
    to_list_array,
    spans,
    matrix_to_lists,
    to_matrix,
)
from tabmill.models.als import FactorModel
from tabmill.models.vector_blocks import (
    ROUNDING_TOLERANCE,
    BlockBounds,
    PartitionTree,
    compute_norms_and_unit_vectors,
)
from tabmill.operators.packing import decompress, pack_rows, unpack
from tabmill.operators.splitting import DEFAULT_SEED
from tabmill.settings import NARROW_ROW_ARROW_CONF, session_settings
from tabmill.storage import store

ITEMS_PER_BLOCK = 4096

# Number of items sampled per block to fit the partition tree.
SAMPLE_PER_BLOCK = 32

ROUND_GROWTH = 4

# A tile is the data held in memory by one call of the search UDF.
ITEMS_PER_TILE = 2**20
QUERIES_PER_TILE = 2**20
BOUNDS_PER_STEP = 2**22
QUERIES_PER_BATCH = 2**15
QUERIES_PER_STEP = 32

_LIST_SCHEMA = (
    "query_id bigint, item_ids array<bigint>, scores array<double>, n_scored bigint"
)
_PAIR_RECORD = np.dtype([("query_id", np.int64), ("item_id", np.int64)])


def _top_k_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each row's top ``k`` scores: the k-th largest of its chunk maxima."""
    starts = np.unique(
        np.linspace(0, scores.shape[1], 4 * k, endpoint=False, dtype=int)
    )
    maxima = np.sort(np.maximum.reduceat(scores, starts, axis=1), axis=1)
    return maxima[:, -min(k, len(starts))]


def _iter_candidate_pairs(
    queries: np.ndarray,
    items: np.ndarray,
    thresholds: np.ndarray,
    excluded: np.ndarray,
    k: int,
) -> Iterator[np.ndarray]:
    """Yield, per query batch, non-excluded pairs that may reach both the threshold and the top k.

    Pairs are flat indices into the query-by-item matrix. ``excluded`` must be sorted.
    """
    norms, unit_queries = compute_norms_and_unit_vectors(queries)
    thresholds = thresholds / np.where(norms > 0, norms, 1)
    tolerance = ROUNDING_TOLERANCE * compute_norms_and_unit_vectors(items)[0].max()
    items_t = np.ascontiguousarray(items.T)
    for offset in range(0, len(queries), QUERIES_PER_STEP):
        batch = slice(offset, offset + QUERIES_PER_STEP)
        pair_offset = offset * len(items)
        scores = unit_queries[batch] @ items_t
        start, stop = excluded.searchsorted([pair_offset, pair_offset + scores.size])
        scores.flat[excluded[start:stop] - pair_offset] = -np.inf
        cutoff = (
            np.maximum(_top_k_lower_bound(scores, k), thresholds[batch]) - tolerance
        )
        yield pair_offset + np.flatnonzero(
            scores >= np.maximum(cutoff, np.finfo(float).min)[:, None]
        )


class _ItemShard(NamedTuple):
    """Items sorted by block. Consecutive offsets in ``bounds`` delimit each block."""

    ids: np.ndarray
    vectors: np.ndarray
    bounds: np.ndarray
    extents: BlockBounds

    @classmethod
    def of(cls, items: np.ndarray, block_size: int) -> Self:
        rng = np.random.default_rng(DEFAULT_SEED)
        items = items.take(np.argsort(items["id"]))
        depth = max(math.ceil(math.log2(len(items) / block_size)), 0)
        draws = rng.random(len(items))
        sample = rng.permutation(len(items))[: SAMPLE_PER_BLOCK << depth]
        tree = PartitionTree.fit(items["factors"][sample], draws[sample], depth)
        blocks = tree.blocks(items["factors"], draws)
        order = np.argsort(blocks, stable=True)
        offsets = np.unique(sizes_to_offsets(np.bincount(blocks)))
        vectors = items["factors"][order]
        return cls(
            items["id"][order],
            vectors,
            offsets,
            BlockBounds.around(vectors, offsets[:-1]),
        )


class _TopKLists:
    """The running top-k items of one item shard for a batch of queries.

    ``excluded`` holds sorted flat indices into the query-by-item matrix.
    """

    def __init__(
        self, queries: np.ndarray, shard: _ItemShard, excluded: np.ndarray, k: int
    ):
        self.queries = queries
        self.shelf = shard
        self.excluded = excluded
        self.n_best = k
        self.items = np.full((len(queries), k), -1)
        self.scores = np.full((len(queries), k), -np.inf)
        self.n_scored = np.zeros(len(queries), np.int64)

    def search(self) -> dict[str, pa.Array]:
        upper_bounds = self.shelf.extents.ceilings(self.queries)
        ranked_blocks = np.argsort(-upper_bounds, axis=1)
        offset = 0
        round_size = 1
        while offset < upper_bounds.shape[1]:
            round_blocks = ranked_blocks[:, offset : offset + round_size]
            needs_scan = (
                np.take_along_axis(upper_bounds, round_blocks, axis=1)
                >= self.scores[:, -1:]
            )
            order = np.argsort(round_blocks[needs_scan], stable=True)
            query_idx = needs_scan.nonzero()[0][order]
            blocks = round_blocks[needs_scan][order]
            for start, end in pairwise(
                np.flatnonzero(np.diff(blocks, prepend=-1, append=-1))
            ):
                self._visit(query_idx[start:end], blocks[start])
            offset = offset + round_size
            round_size = round_size * ROUND_GROWTH
        is_filled = self.items >= 0
        list_offsets = sizes_to_offsets(is_filled.sum(axis=1))
        return {
            "item_ids": to_list_array(
                self.shelf.ids[self.items[is_filled]], list_offsets
            ),
            "scores": to_list_array(self.scores[is_filled], list_offsets),
            "n_scored": pa.array(self.n_scored),
        }

    def _visit(self, query_idx: np.ndarray, block: int) -> None:
        start, end = self.shelf.bounds[block : block + 2]
        size = end - start
        pair_offsets = query_idx * len(self.shelf.ids) + start
        lo, hi = self.excluded.searchsorted([pair_offsets, pair_offsets + size])
        index_shifts = np.repeat(
            np.arange(len(query_idx)) * size - pair_offsets, hi - lo
        )
        excluded = self.excluded[spans(lo, hi - lo)] + index_shifts
        queries = self.queries[query_idx]
        items = self.shelf.vectors[start:end]
        for pairs in _iter_candidate_pairs(
            queries, items, self.scores[query_idx, -1], excluded, self.n_best
        ):
            if len(pairs):
                self._enter(query_idx[pairs // size], start + pairs % size)
        self.n_scored[query_idx] += size

    def _enter(self, query: np.ndarray, item: np.ndarray) -> None:
        """Score candidate pairs and merge them into the top-k lists.

        Unlike a matrix product, scoring each pair separately gives equal vectors equal scores.
        """
        score = (self.queries[query] * self.shelf.vectors[item]).sum(axis=1)
        rows = np.unique(query)
        query = np.append(query, np.repeat(rows, self.n_best))
        item = np.append(item, self.items[rows])
        score = np.append(score, self.scores[rows])
        order = np.lexsort((self.shelf.ids[item], -score, 2 * query + (item < 0)))
        top_k = order[query[order].searchsorted(rows)[:, None] + np.arange(self.n_best)]
        self.items[rows], self.scores[rows] = item[top_k], score[top_k]


def _excluded_indices(
    packs: list[bytes], query_ids: np.ndarray, item_ids: np.ndarray
) -> np.ndarray:
    """Return the sorted flat indices of the packed pairs in the query-by-item matrix."""
    queries = pd.Index(query_ids)
    items = pd.Index(item_ids)
    flat_indices = [np.empty(0, np.int64)]
    for pairs in (decompress(pack, _PAIR_RECORD) for pack in packs):
        rows = queries.get_indexer(pairs["query_id"])
        columns = items.get_indexer(pairs["item_id"])
        flat_indices.append((rows * len(items) + columns)[(rows >= 0) & (columns >= 0)])
    flat_indices = np.concat(flat_indices)
    flat_indices.sort()
    return flat_indices


def _search_tile(
    batches: Iterator[pa.RecordBatch], record_dtype: np.dtype, k: int, block_size: int
) -> Iterator[pa.RecordBatch]:
    packs = {"queries": [], "items": [], "excluded": []}
    for row in (row for batch in batches for row in batch.to_pylist()):
        packs[row["content"]].append(row["pack"])
    if not packs["queries"] or not packs["items"]:
        return
    shard = _ItemShard.of(unpack(packs.pop("items"), record_dtype), block_size)
    queries = unpack(packs.pop("queries"), record_dtype)
    n_items = len(shard.ids)
    excluded = _excluded_indices(packs.pop("excluded"), queries["id"], shard.ids)
    chunk_size = min(BOUNDS_PER_STEP // len(shard.bounds) + 1, QUERIES_PER_BATCH)
    for offset in range(0, len(queries), chunk_size):
        chunk = queries[offset : offset + chunk_size]
        start, end = excluded.searchsorted(
            [offset * n_items, (offset + chunk_size) * n_items]
        )
        top_k = _TopKLists(
            chunk["factors"].copy(), shard, excluded[start:end] - offset * n_items, k
        )
        yield pa.record_batch({"query_id": chunk["id"]} | top_k.search())


def _build_tiles(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame,
    record_dtype: np.dtype,
    n_item_shards: int,
) -> DataFrame:
    """Pack the inputs and partition them by ``tile``.

    An excluded pair is sent only to the tile that holds both its query and its item.
    """
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_query_shards = math.ceil(
        max(queries.count() / QUERIES_PER_TILE, n_cores / n_item_shards)
    )
    n_tiles = n_query_shards * n_item_shards

    def query_shard_offset(column: str) -> Column:
        return F.pmod(F.hash(column), F.lit(n_query_shards)) * n_item_shards

    def item_shard_id(column: str) -> Column:
        return F.pmod(F.hash(column), F.lit(n_item_shards))

    def replicate(
        df: DataFrame, content: str, first_tile: Column, offsets: range, dtype: np.dtype
    ) -> DataFrame:
        packed_df = pack_rows(df.withColumn("first", first_tile), "first", dtype)
        tile_expr = (
            f"explode(sequence(first, first + {offsets[-1]}, {offsets.step})) AS tile"
        )
        return packed_df.selectExpr(tile_expr, f"'{content}' AS content", "pack")

    pair_tile = query_shard_offset("query_id") + item_shard_id("item_id")
    return (
        replicate(
            queries,
            "queries",
            query_shard_offset("id"),
            range(n_item_shards),
            record_dtype,
        )
        .union(
            replicate(
                items,
                "items",
                item_shard_id("id"),
                range(0, n_tiles, n_item_shards),
                record_dtype,
            )
        )
        .union(replicate(excluded, "excluded", pair_tile, range(1), _PAIR_RECORD))
        .repartitionById(n_tiles, "tile")
    )


def _merge_top_k(top_k_df: DataFrame, k: int) -> DataFrame:
    """Merge the per-shard top-k lists into one list per query."""
    entries_expr = "zip_with(scores, item_ids, (score, item_id) -> struct(-score AS loss, item_id))"
    merged_df = (
        top_k_df.repartition("query_id")
        .groupBy("query_id")
        .agg(
            F.slice(
                F.sort_array(F.flatten(F.collect_list(F.expr(entries_expr)))), 1, k
            ).alias("best"),
            F.sum("n_scored").alias("n_scored"),
        )
    )
    scores_expr = "transform(best.loss, loss -> -loss) AS scores"
    return merged_df.selectExpr(
        "query_id", "best.item_id AS item_ids", scores_expr, "n_scored"
    )


class SearchResult(NamedTuple):
    """Top-k search output. ``best`` has ``query_id``, ``place`` (rank), ``item_id``, ``score``."""

    best: DataFrame
    n_pairs_scored: int


def find_top_items(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame,
    k: int,
    block_size: int = ITEMS_PER_BLOCK,
) -> SearchResult:
    """Find each query's top ``k`` items by dot product, skipping the ``excluded`` pairs.

    ``queries`` and ``items`` hold (id, vector) rows, and ``excluded`` holds (query id, item id)
    rows. ``place`` is the 1-based rank by descending ``score``, then ascending ``item_id``.
    """
    queries, items = (
        df.toDF("id", "factors").selectExpr("bigint(id)", "factors")
        for df in (queries, items)
    )
    pairs_df = excluded.toDF("query_id", "item_id").selectExpr(
        "bigint(query_id)", "bigint(item_id)"
    )
    n_items, n_factors = items.selectExpr(
        "count(*)", "coalesce(max(size(factors)), 1)"
    ).first()
    n_item_shards = n_items // ITEMS_PER_TILE + 1
    record_dtype = np.dtype([("id", np.int64), ("factors", np.float64, (n_factors,))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_tile(batches, record_dtype, k, block_size)

    tiles_df = _build_tiles(
        queries, items, pairs_df.dropna(), record_dtype, n_item_shards
    )
    top_k_df = tiles_df.groupBy("tile").applyInArrow(search, _LIST_SCHEMA)
    with session_settings(queries.sparkSession, NARROW_ROW_ARROW_CONF):
        top_k_df = store(_merge_top_k(top_k_df, k) if n_item_shards > 1 else top_k_df)
    exploded_df = top_k_df.selectExpr(
        "query_id", "posexplode(arrays_zip(item_ids, scores))"
    )
    ranked_df = exploded_df.selectExpr(
        "query_id", "pos + 1 AS place", "col.item_ids AS item_id", "col.scores AS score"
    )
    return SearchResult(
        ranked_df, top_k_df.selectExpr("coalesce(sum(n_scored), 0)").first()[0]
    )


def top_unrated_items(
    model: FactorModel, ratings: DataFrame, k: int, block_size: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Run `find_top_items` for every ``user_id`` in the model, excluding pairs in ``ratings``."""
    rated_df = ratings.selectExpr("bigint(user_id)", "bigint(item_id)")
    result = find_top_items(
        model.factors("user"), model.factors("item"), rated_df, k, block_size
    )
    return result.best.withColumnRenamed("query_id", "user_id")


def similar_items(
    model: FactorModel, k: int, block_size: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Return the top ``k`` ``similar_item_id``s per ``item_id`` by cosine similarity.

    ``place`` is the rank. The ``similarity`` of a zero vector to any other vector is 0.
    """

    @F.arrow_udf("array<double>")
    def normalize(factors: pa.Array) -> pa.Array:
        return matrix_to_lists(compute_norms_and_unit_vectors(to_matrix(factors))[1])

    normalized_df = store(
        model.factors("item").withColumn("item_factors", normalize("item_factors"))
    )
    self_pairs_df = normalized_df.select("item_id", "item_id")
    ranked_df = find_top_items(
        normalized_df, normalized_df, self_pairs_df, k, block_size
    ).best
    return ranked_df.toDF("item_id", "place", "similar_item_id", "similarity")
