"""Detect near-duplicate documents with weighted MinHash.

Each text is a vector of shingles: five consecutive whitespace-separated words with A-Z lower-cased.
A shingle's TF-IDF weight is its count times ``1 + ln((N + 100) / (df + 100))``, which down-weights
boilerplate. N and df are computed exactly over the table's distinct texts. Texts that share an LSH
band of consistent weighted samples are candidates, candidates are linked if their weighted Jaccard
similarity reaches the threshold, and duplicate classes are the resulting connected components.

With plain IDF, the more copies a text has, the less its shared content weighs against each copy's
edits. So the shingles of an *edit*, a short rare span inside a frequent text, do not get their own
IDF. The five introduced by one changed word together weigh as much as one typical shingle of that text.

Buckets are never capped or expanded into pairs. A bucket's texts are first verified against one
*pivot*, which resolves a group of near duplicates in linear time. Only texts left outside their
group's largest component are then verified against the whole group, in tiles of bounded size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.arrays import to_list_array
from tabmill.llm import exchange, weighted_minhash
from tabmill.llm.components import connected_components
from tabmill.llm.documents import digest, deduplicate_by, row_key, text_or_empty
from tabmill.llm.weighted_minhash import (
    LINK_SCHEMA,
    SKETCH_SCHEMA,
    Postings,
    SimilarityConfig,
)
from tabmill.llm.words import HashedWords
from tabmill.operators.skew import LookupTable, get_shuffle_partitions
from tabmill.storage import ScratchSpace, store

SHARD_BYTES = 4 * 2**20
TILE_SHINGLES = 100_000


def _hash_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each batch's distinct texts as 32-bit word hashes to reduce shuffle size."""
    for batch in batches:
        _, first_indices = np.unique(
            batch["node"].dictionary_encode().indices, return_index=True
        )
        words = HashedWords.of(batch["text"].take(first_indices))
        word_hashes = to_list_array(words.hashes.astype(np.int32), words.bounds)
        yield pa.record_batch(
            {"node": batch["node"].take(first_indices), "words": word_hashes}
        )


def _build_sketches(
    docs: DataFrame, n_texts: int, n_shards: int, similarity: SimilarityConfig
) -> DataFrame:
    """Compute shingle document frequencies and build a weighted MinHash sketch per distinct text."""
    route = exchange.Route.to(n_shards)

    def count_shingles(shard: pa.Table) -> pa.Table:
        postings = Postings.of(shard["words"], similarity.shingle_words)
        return pa.table(
            route.send(shard["shard"][0].as_py(), postings.shingles, postings.n_texts)
        )

    def sketch_shard(shard: pa.Table, replies: pa.Table) -> pa.Table:
        doc_frequencies, _ = exchange.answers(replies, 2)
        return weighted_minhash.compute_sketches(
            shard, doc_frequencies, n_texts, similarity
        )

    shards = (
        docs.select(
            digest(text_or_empty()).alias("node"), text_or_empty().alias("text")
        )
        .mapInArrow(_hash_text_batches, "node binary, words array<int>")
        .withColumn("shard", F.pmod(F.hash("node"), F.lit(n_shards)))
        .repartitionById(get_shuffle_partitions(docs.sparkSession), "shard")
        .dropDuplicates(["shard", "node"])
        .groupBy("shard")
    )
    replies = route.add_up(shards.applyInArrow(count_shingles, exchange.REQUEST_SCHEMA))
    replies_by_shard = exchange.group_round_robin(
        replies.withColumn("shard", F.col("shard").cast("int")), "shard"
    )
    return shards.cogroup(replies_by_shard).applyInArrow(sketch_shard, SKETCH_SCHEMA)


def _find_candidate_groups(sketches: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Pair each ``pivot`` with the nodes in its LSH buckets, including itself.

    A bucket's pivot is the text with the most frequent shingles, as it is most likely the original.
    """
    entries = sketches.select(
        "node", "size", "rarity", F.explode("bands").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min(F.struct("rarity", "node"))["node"].alias("pivot"),
        F.count("*").alias("n"),
    )
    pivots = scratch.store(buckets.where("n > 1"))
    members = LookupTable.of_stored(pivots.drop("n"), ["bucket"]).attach(
        entries, loads=pivots
    )
    return members.select("pivot", "node", "size").distinct()


def _find_unresolved_groups(
    candidate_groups: DataFrame, roots: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return groups that span multiple components, marking nodes outside the largest as probes."""
    non_pivots = candidate_groups.where("node != pivot")
    root_lookup = LookupTable.of_stored(roots, ["node"]).side
    members = scratch.store(
        non_pivots.join(root_lookup, "node", "left").withColumn(
            "component", F.coalesce("root", "node")
        )
    )
    component_sizes = members.groupBy("pivot", "component").count()
    largest_component = F.max(F.struct("count", "component"))["component"]
    group_stats = component_sizes.groupBy("pivot").agg(
        largest_component.alias("main"), F.count("*").alias("n")
    )
    main_components = LookupTable.of_stored(
        scratch.store(group_stats.where("n > 1").drop("n")), ["pivot"]
    )
    return main_components.attach(members).withColumn(
        "is_probe", F.col("component") != F.col("main")
    )


def _build_tiles(
    members: DataFrame, tile_shingles: int, scratch: ScratchSpace
) -> DataFrame:
    """Partition each group into a grid of tiles, hashing probes to rows and all nodes to columns."""

    def count_blocks(size: Column) -> Column:
        return F.ceil(F.sum(size) / tile_shingles)

    grids = members.groupBy("pivot").agg(
        count_blocks(F.when(F.col("is_probe"), F.col("size"))).alias("height"),
        count_blocks(F.col("size")).alias("width"),
        F.count("*").alias("n"),
    )
    grids = scratch.store(grids)
    assigned = (
        LookupTable.of_stored(grids.drop("n"), ["pivot"])
        .attach(members, loads=grids)
        .selectExpr(
            "*",
            "if(is_probe, pmod(xxhash64(node), height), -1) AS own_row",
            "pmod(xxhash64(node), width) AS own_column",
        )
    )
    target_tiles = "sequence(own_column, height * width - 1, width)"
    probe_tiles = (
        "if(is_probe, sequence(own_row * width, (own_row + 1) * width - 1), array())"
    )
    tiled = assigned.selectExpr(
        "*", f"explode(array_union({target_tiles}, {probe_tiles})) AS tile"
    )
    role_exprs = (
        "tile div width = own_row AS is_probe",
        "tile % width = own_column AS is_target",
    )
    return tiled.selectExpr("pivot", "tile", "node", "component", *role_exprs)


def _find_verified_components(
    sketches: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the connected components of all candidates that pass verification."""
    vectors = LookupTable.of_stored(
        sketches.select("node", "mass", "shingles", "weights"), ["node"]
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return weighted_minhash.verify_tile_candidates(tile, similarity)

    def find_links(members: DataFrame) -> DataFrame:
        tiles = vectors.attach(_build_tiles(members, tile_shingles, scratch))
        return tiles.groupBy("pivot", "tile").applyInArrow(verify_tile, LINK_SCHEMA)

    candidate_groups = scratch.store(_find_candidate_groups(sketches, scratch))
    with_pivot_probes = candidate_groups.selectExpr(
        "*", "node AS component", "node = pivot AS is_probe"
    )
    roots = connected_components(find_links(with_pivot_probes), scratch)
    return connected_components(
        roots.union(
            find_links(_find_unresolved_groups(candidate_groups, roots, scratch))
        ),
        scratch,
    )


def find_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shard_bytes: int = SHARD_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``class_id``, ``class_size`` and ``is_kept`` per input row.

    A class is identified by its smallest document id, and that document is kept; ties between texts
    with the same id go to the smaller `row_key`. Identical texts, including null and empty ones,
    always share a class, and duplicate rows count towards its size. A text of fewer than five words
    is one shingle. Shard and tile sizes bound per-task memory and do not affect the result.
    """
    spark = docs.sparkSession
    with ScratchSpace(spark) as scratch:
        doc_hashes = scratch.store(
            docs.select(
                "doc_id",
                row_key(docs).alias("row_key"),
                digest(text_or_empty()).alias("node"),
                F.octet_length(text_or_empty()).alias("n_bytes"),
            )
        )
        distinct_texts = doc_hashes.select("node", "n_bytes").distinct()
        n_texts, n_bytes = distinct_texts.selectExpr(
            "count(*)", "coalesce(sum(n_bytes), 0)"
        ).first()
        n_shards = max(
            n_bytes // shard_bytes + 1, spark.sparkContext.defaultParallelism
        )
        sketches = _build_sketches(docs, n_texts, n_shards, similarity)
        sketches = scratch.store(sketches.withColumn("size", F.size("shingles")))
        roots = LookupTable.of_stored(
            _find_verified_components(sketches, similarity, tile_shingles, scratch),
            ["node"],
        )

        members = roots.attach(doc_hashes, keep_unmatched=True)
        members = scratch.store(
            members.select(
                "doc_id", "row_key", F.coalesce("root", "node").alias("root")
            )
        )
        representative = F.min(F.struct("doc_id", "row_key"))
        classes = members.groupBy("root").agg(
            representative["doc_id"].alias("first_id"),
            representative["row_key"].alias("first_key"),
            F.count("*").alias("n"),
        )
        classes = scratch.store(classes.where("n > 1"))
        labelled = LookupTable.of_stored(classes, ["root"]).attach(
            members, True, loads=classes
        )
        return store(
            labelled.selectExpr(
                "doc_id",
                "row_key",
                "if(n IS NULL, doc_id, first_id) AS class_id",
                "coalesce(n, 1) AS class_size",
                "n IS NULL OR row_key = first_key AS is_kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per class from `find_duplicate_classes`, even if that row is repeated."""
    duplicates = find_duplicate_classes(docs, similarity).where("class_size > 1")
    key_counts = duplicates.groupBy("row_key", "is_kept").count()
    duplicate_keys = store(key_counts.where("NOT is_kept OR count > 1"))

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        key_lookup = LookupTable.of_stored(keys.select("row_key"), ["row_key"]).side
        return docs.join(key_lookup, row_key(docs) == key_lookup["row_key"], how)

    unique_docs = filter_by_keys(duplicate_keys, "left_anti")
    repeated_keys = duplicate_keys.where("is_kept")
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_docs = filter_by_keys(repeated_keys, "left_semi")
    return unique_docs.union(
        deduplicate_by(repeated_docs, {"row_key": row_key(repeated_docs)}).select(
            "row.*"
        )
    )
