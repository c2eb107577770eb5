"""Mix the sources of a corpus to target weights using Sainte-Laguë apportionment.

The mix is a sequence of fixed-size word blocks, split into shards. A source with a target of T
words has quotients T/1, T/3, T/5, ... for its successive blocks, and positions are assigned in
descending quotient order. Every shard and every prefix of the mix therefore matches each source's
share as closely as whole blocks allow. To fill the blocks, each source's documents are put in a
seeded random order and their words are split into blocks in that order, over repeated passes.

Sources, documents and blocks are all DataFrames. Their running totals use range partitioning, so
neither a dominant source nor a large number of sources ends up in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.llm.documents import WORD_PATTERN, deduplicate_by, row_key, text_or_empty
from tabmill.operators.ranking import rank_rows, with_running_totals
from tabmill.operators.skew import LookupTable, repartition_for_compute
from tabmill.storage import ScratchSpace, store

QUOTIENTS_PER_ROW = 1024
DOCUMENT_KEYS = ["source_key", "row_key"]


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``scale`` times the corpus's words, in at most ``max_passes`` passes.

    The positive ``weights`` are cycled over the sources in code point order, null source last.
    """

    weights: Sequence[float] = (5, 2, 1)
    scale: float = 1.5
    max_passes: int = 2
    block_words: int = 128
    shard_blocks: int = 8192
    seed: int = 42

    def __post_init__(self) -> None:
        sizes = self.scale, self.max_passes, self.block_words, self.shard_blocks
        if min(*self.weights, *sizes) <= 0:
            raise ValueError("the weights and sizes of a mix must be positive")


def _document_sizes(docs: DataFrame) -> DataFrame:
    """Count words per document. ``source_key`` is a non-null join key that preserves source order."""
    return docs.select(
        "doc_id",
        row_key(docs).alias("row_key"),
        _source_key(docs).alias("source_key"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size"),
    )


def _source_key(docs: DataFrame) -> Column:
    return F.coalesce(F.concat(F.lit("="), docs["source"]), F.lit("null"))


def _with_source_targets(
    sources: DataFrame, n_words: float, recipe: MixConfig
) -> DataFrame:
    """Add each source's ``target``: its weight times the water-filling level, capped at its capacity.

    Sources are sorted by when they reach capacity. For each source, assuming that all earlier ones
    are at capacity gives a lower bound on the level, and the largest bound is the level itself.
    """
    weight = F.lit([float(w) for w in recipe.weights])[
        F.col("number") % len(recipe.weights)
    ]
    capacity = F.col("source_size") * recipe.max_passes
    cumulative = with_running_totals(
        sources.withColumn("weight", weight),
        [capacity / F.col("weight"), "number"],
        {"full_words": capacity, "full_weight": F.col("weight")},
    )
    total_weight = cumulative.agg(F.sum("weight")).scalar()
    lower_bound = (n_words - F.col("full_words")) / (
        total_weight - F.col("full_weight")
    )
    level = cumulative.select(lower_bound.alias("bound")).agg(F.max("bound")).scalar()
    target = F.least(capacity, level * F.col("weight"))
    return cumulative.select(*sources.columns, target.alias("target"))


def apportion(sources: DataFrame, n_blocks: int, block_words: int) -> DataFrame:
    """Return ``source_key``, ``block`` and rank ``place`` for the ``n_blocks`` highest quotients.

    ``sources`` has a ``source_key``, a ``target`` and a ``capacity`` in words. Ties go to the first
    source. A source gets no more blocks than it can fill, though its last block may be partial.
    """
    eligible = sources.where("target > 0").withColumn(
        "n", F.ceil(F.col("capacity") / block_words)
    )
    batches = eligible.selectExpr(
        "*", f"explode(sequence(0L, n - 1, {QUOTIENTS_PER_ROW})) AS first"
    )
    block_expr = (
        f"explode(sequence(first, least(first + {QUOTIENTS_PER_ROW}, n) - 1)) AS block"
    )
    candidates = repartition_for_compute(batches, "source_key", "first").selectExpr(
        "source_key", "target", block_expr
    )
    quotient = F.col("target") / (2 * F.col("block") + 1)
    ranked = rank_rows(candidates, [quotient.desc(), "source_key"], "place")
    return ranked.where(F.col("place") < n_blocks).drop("target")


@dataclass(frozen=True)
class MixPlan:
    """Document offsets and block assignments for a mix, without any text.

    ``documents`` has one row per distinct ``source_key`` and ``row_key``, with ``doc_id``, ``size``,
    ``source_size``, ``target`` and the ``offset`` within the shuffled source. ``blocks`` has each
    source's selected ``block`` numbers with their position in the mix (``place``) and ``shard``.
    """

    documents: DataFrame
    blocks: DataFrame
    recipe: MixConfig

    @classmethod
    def plan(cls, docs: DataFrame, recipe: MixConfig = MixConfig()) -> Self:
        """Build the mix plan for documents that have a ``source`` column.

        A document's size is its number of whitespace-separated words, so a null or blank text is
        never selected. Rows with the same id, source and text count as one document.
        """
        with ScratchSpace(docs.sparkSession) as scratch:
            doc_sizes = scratch.store(_document_sizes(docs).distinct())
            source_totals = doc_sizes.groupBy("source_key").agg(
                F.sum("size").alias("source_size"), F.count("*").alias("n")
            )
            sources = with_running_totals(
                source_totals,
                ["source_key"],
                {"number": F.lit(1), "source_start": F.col("source_size")},
            )
            n_words = (doc_sizes.agg(F.sum("size")).first()[0] or 0) * recipe.scale
            sources = scratch.store(_with_source_targets(sources, n_words, recipe))

            with_capacity = sources.withColumn(
                "capacity", F.col("source_size") * recipe.max_passes
            )
            blocks = apportion(
                with_capacity, round(n_words / recipe.block_words), recipe.block_words
            )

            sort_keys = [
                "source_key",
                F.xxhash64(F.lit(recipe.seed), "row_key"),
                "row_key",
            ]
            with_starts = with_running_totals(
                doc_sizes, sort_keys, {"start": F.col("size")}
            )
            joined = LookupTable.of_stored(sources, ["source_key"]).attach(
                with_starts, loads=sources
            )
            offset = (F.col("start") - F.col("source_start")).alias("offset")
            documents = store(
                joined.select(*doc_sizes.columns, "source_size", "target", offset)
            )
        shard = F.expr(f"place div {recipe.shard_blocks}")
        return cls(documents, blocks.withColumn("shard", shard), recipe)

    def quotas(self) -> DataFrame:
        """Return ``n_blocks`` for each ``shard`` and ``source``."""
        source = F.expr("if(source_key = 'null', NULL, substr(source_key, 2))").alias(
            "source"
        )
        return self.blocks.groupBy("shard", source).agg(F.count("*").alias("n_blocks"))

    def uses(self) -> DataFrame:
        """Return one row per document and pass in which the selected blocks cover it or its prefix.

        Each row has the document's keys and ``size``, the ``pass_no``, the number of words
        ``taken``, and the ``shard`` and ``place`` of its first block.
        """
        block_words = self.recipe.block_words
        start = F.col("start")
        block = F.col("block")
        end = start + F.col("size")
        group_keys = [*DOCUMENT_KEYS, "size", "pass_no"]
        overlap_words = F.least(end, (block + 1) * block_words) - F.greatest(
            start, block * block_words
        )
        block_range = (
            f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
        )
        segments = (
            self.documents.where("size > 0")
            .withColumn(
                "pass_no", F.explode(F.lit(list(range(self.recipe.max_passes))))
            )
            .withColumn(
                "start", F.col("pass_no") * F.col("source_size") + F.col("offset")
            )
            .withColumn("block", F.explode(F.expr(block_range)))
            .select(*group_keys, block, overlap_words.alias("words"))
        )
        # Force a sort-merge join: Spark estimates one block per source and would broadcast them.
        grouped = segments.join(
            self.blocks.hint("merge"), ["source_key", "block"]
        ).groupBy(*group_keys)
        first_block_cols = (F.min(name).alias(name) for name in ("shard", "place"))
        return grouped.agg(F.sum("words").alias("taken"), *first_block_cols)


def mix_documents(docs: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """Return the mixed corpus, with one row per document and pass selected by the `MixPlan`.

    Adds ``mix_pass``, ``mix_shard`` and ``mix_place``, replacing existing columns of those names.
    At most one document per source is truncated, at the end of the source's last block.
    """
    usage = F.struct("size", "pass_no", "taken", "shard", "place")
    by_document = MixPlan.plan(docs, recipe).uses().groupBy(DOCUMENT_KEYS)
    usages = by_document.agg(F.collect_list(usage).alias("uses"))
    deduplicated = deduplicate_by(
        docs, {"source_key": _source_key(docs), "row_key": row_key(docs)}
    )
    selected = deduplicated.join(usages, DOCUMENT_KEYS).select("row", F.inline("uses"))

    words = F.regexp_extract_all("row.text", F.lit(rf"\G\s*+{WORD_PATTERN}"), 0)
    truncated_text = F.array_join(F.slice(words, 1, F.col("taken").cast("int")), "")
    row = F.col("row").withField("text", truncated_text)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length(truncated_text).cast("bigint"))
    row = F.when(F.col("taken") < F.col("size"), row).otherwise(F.col("row"))
    for output_col, input_col in {
        "mix_pass": "pass_no",
        "mix_shard": "shard",
        "mix_place": "place",
    }.items():
        row = row.withField(output_col, F.col(input_col))
    return selected.select(F.inline(F.array(row)))
