"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices.

Only line hashes are shuffled. The positions to drop are then joined back to the documents, which
avoids shuffling the exploded text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.llm.documents import (
    WHITESPACE,
    digest,
    let,
    lower_ascii,
    qualified_columns,
    row_key,
    text_or_empty,
)
from tabmill.operators.skew import LookupTable
from tabmill.storage import ScratchSpace, store


@dataclass(frozen=True)
class LineRule:
    """Thresholds at which a line is considered common and deduplicated.

    Lines are compared with whitespace trimmed and A-Z lower-cased. A line is common if it then has
    at least ``min_chars`` code points and occurs in at least ``min_documents`` documents. It is kept
    only in the document with the largest id among those, where all its occurrences are retained.
    """

    min_chars: int = 20
    min_documents: int = 3


def _split_lines(docs: DataFrame) -> Column:
    return F.split(text_or_empty(docs["text"]), "\n", -1)


def _hash_lines(docs: DataFrame, rule: LineRule) -> DataFrame:
    keyed = docs.select(
        "doc_id", row_key(docs).alias("row_key"), _split_lines(docs).alias("lines")
    )
    lines = keyed.select(
        "doc_id", "row_key", F.posexplode_outer("lines").alias("place", "line")
    )
    stripped = F.btrim("line", F.lit(WHITESPACE))
    return lines.where(F.length(stripped) >= rule.min_chars).select(
        "doc_id", "row_key", "place", digest(lower_ascii(stripped)).alias("line_hash")
    )


def _find_dropped_positions(docs: DataFrame, rule: LineRule) -> DataFrame:
    """Return each affected document's ``row_key`` and its line positions to remove as ``dropped``."""
    with ScratchSpace(docs.sparkSession) as scratch:
        lines = scratch.store(_hash_lines(docs, rule))
        per_doc_counts = lines.groupBy("line_hash", "doc_id").count()
        line_stats = per_doc_counts.groupBy("line_hash").agg(
            F.count("*").alias("n_documents"),
            F.sum("count").alias("n"),
            F.max("doc_id").alias("keeper"),
        )
        common_lines = scratch.store(
            line_stats.where(F.col("n_documents") >= rule.min_documents)
        )
        keeper_lookup = LookupTable.of_stored(
            common_lines.select("line_hash", "keeper"), ["line_hash"]
        )
        dropped_lines = keeper_lookup.attach(lines, loads=common_lines).where(
            "NOT doc_id <=> keeper"
        )
        return store(
            dropped_lines.groupBy("row_key").agg(
                F.collect_set("place").alias("dropped")
            )
        )


def _join_dropped_positions(
    docs: DataFrame, rule: LineRule
) -> tuple[DataFrame, Column]:
    positions = LookupTable.of_stored(
        _find_dropped_positions(docs, rule), ["row_key"]
    ).side
    return (
        docs.join(positions, row_key(docs) == positions["row_key"], "left"),
        positions["dropped"],
    )


def _rebuild_text(docs: DataFrame, dropped_positions: Column) -> Column:
    def concat_remaining_lines(lines: Column) -> Column:
        positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
        )
        return F.array_join(
            F.transform(positions, lambda position: lines[position]), "\n"
        )

    return F.when(dropped_positions.isNull(), docs["text"]).otherwise(
        let(_split_lines(docs), concat_remaining_lines)
    )


def deduplicate_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` for each input row.

    A null or empty text counts as one empty line. Rows with the same id count as one document.
    """
    joined, dropped_positions = _join_dropped_positions(docs, rule)
    return joined.select(
        docs["doc_id"],
        F.size(_split_lines(docs)).cast("bigint").alias("n_lines"),
        F.coalesce(F.array_size(dropped_positions), F.lit(0))
        .cast("bigint")
        .alias("n_dropped"),
        text_or_empty(_rebuild_text(docs, dropped_positions)).alias("text"),
    )


def drop_common_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Remove lines as in `deduplicate_lines`, preserving all rows, columns and null texts."""
    joined, dropped_positions = _join_dropped_positions(docs, rule)
    return joined.select(
        qualified_columns(docs, _rebuild_text(docs, dropped_positions))
    )
