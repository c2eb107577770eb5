"""Detection of benchmark contamination in training documents.

Benchmark items are indexed with BM25, and every document passage is run as a query. Items that meet
a score threshold are retrieved, then verified by n-gram overlap: a word in an item is *covered* if
it belongs to a 4-gram that also occurs in the document. Case and punctuation are ignored. The index
is shipped to the executors, so documents are read once and never shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tabmill.arrays import to_list_array, spans
from tabmill.llm.bm25 import Bm25Index, CollectionStats
from tabmill.llm.documents import text_or_empty
from tabmill.llm.words import (
    LETTERS_AND_DIGITS,
    HashedWords,
    iter_text_chunks,
    fold_unicode,
)
from tabmill.operators.ranking import with_running_totals
from tabmill.storage import materialize

# Maximum number of words per index entry. Passages are twice as long and overlap by half, so a
# copy of an entry is always fully contained in some passage.
ENTRY_WORDS = 64

# Bytes of item text per index, exceeded by at most one item. Larger benchmarks are searched one
# partition at a time, which does not affect the scores.
INDEX_BYTES = 4 * 2**20

_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "bm25": pa.float64(),
            "question_overlap": pa.float64(),
            "answer_overlap": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class LeakRule:
    """Leak thresholds: an item must reach ``min_score`` for a passage and have enough coverage.

    Both question and answer must reach ``min_overlap``, or just one if at least ``telling_words``
    of its words are covered. Items shorter than the n-gram size, ``run_words``, are never detected.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5
    run_words: int = 4
    telling_words: int = 13


def split_answers(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into ``question`` and ``answer``, the last of several sentences."""
    text = text_or_empty()
    question = F.regexp_extract(text, r"(?s)^.*[.?!:]\s(?=\s*+\S)", 0)
    answer = F.substr(text, F.length(question) + 1)
    has_answer = question != ""
    return benchmark.select(
        "item_id",
        F.when(has_answer, question).otherwise(text).alias("question"),
        F.when(has_answer, answer).alias("answer"),
    )


def _tokenize(texts: pa.Array) -> HashedWords:
    return HashedWords.of(fold_unicode(texts), LETTERS_AND_DIGITS)


class _TokenizedItems(NamedTuple):
    """Benchmark tokens, grouped by item in ``words`` and by index entry in ``entries``."""

    words: HashedWords
    question_sizes: np.ndarray
    entries: HashedWords
    item_of_entry: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, rule: LeakRule) -> Self:
        questions, answers = (
            items[name].combine_chunks() for name in ("question", "answer")
        )
        words = _tokenize(pc.binary_join_element_wise(questions, answers, " "))
        question_sizes = _tokenize(questions).sizes

        # A question or answer that can count as a leak on its own must be retrievable separately.
        answer_sizes = words.sizes - question_sizes
        split_answer_sizes = answer_sizes * (
            np.minimum(question_sizes, answer_sizes) >= rule.telling_words
        )
        segment_sizes = np.column_stack(
            [words.sizes - split_answer_sizes, split_answer_sizes]
        ).ravel()
        n_entries = -(-segment_sizes // ENTRY_WORDS)
        segment_ids = np.repeat(np.arange(len(segment_sizes)), n_entries)
        entry_sizes = (segment_sizes[segment_ids] + spans(0, n_entries)) // n_entries[
            segment_ids
        ]
        return cls(
            words,
            question_sizes,
            HashedWords(words.hashes, entry_sizes),
            segment_ids // 2,
        )


class _BenchmarkIndex:
    """A BM25 index over benchmark items, with their n-grams for verifying candidates."""

    def __init__(self, items: pa.Table, stats: CollectionStats, rule: LeakRule):
        self.rule = rule
        self.item_ids = items["item_id"].to_pylist()
        self.words, self.question_sizes, entries, self.item_of = _TokenizedItems.of(
            items, rule
        )
        self.runs = self.words.shingles(rule.run_words)
        self.run_bounds = self.runs.bounds
        has_words = len(entries.sizes) > 0
        self.index = (
            Bm25Index.build(entries, stats, rule.min_score) if has_words else None
        )

    def _retrieve(self, docs: HashedWords) -> dict[int, dict[int, float]]:
        """Return each candidate item's best passage score, for every document with hits."""
        n_passages = np.maximum(-(-docs.sizes // ENTRY_WORDS) - 1, 1)
        doc_indices = np.repeat(np.arange(len(docs.sizes)), n_passages)
        offsets = spans(0, n_passages) * ENTRY_WORDS
        lengths = np.minimum(docs.sizes[doc_indices] - offsets, 2 * ENTRY_WORDS)
        terms = self.index.term_numbers(docs.hashes)[
            spans(docs.bounds[doc_indices] + offsets, lengths)
        ]
        passages = np.repeat(np.arange(len(doc_indices)), lengths)
        in_vocab = np.flatnonzero(terms >= 0)
        hits = self.index.search(passages[in_vocab], terms[in_vocab])

        best_scores: dict[int, dict[int, float]] = {}
        for doc, item, score in zip(
            doc_indices[hits.queries], self.item_of[hits.entries], hits.scores
        ):
            scores = best_scores.setdefault(doc, {})
            scores[item] = max(score, scores.get(item, 0))
        return best_scores

    def _verify(
        self, item: int, sorted_doc_ngrams: np.ndarray
    ) -> list[float | None] | None:
        """Return the question and answer overlap ratios if the item leaked, otherwise None."""
        rule, size = self.rule, self.words.sizes[item]
        if size < rule.run_words:
            return None
        ngrams = self.runs.hashes[self.run_bounds[item] : self.run_bounds[item + 1]]
        is_shared = (
            sorted_doc_ngrams.take(
                np.searchsorted(sorted_doc_ngrams, ngrams), mode="clip"
            )
            == ngrams
        )
        is_covered = np.convolve(is_shared, np.ones(rule.run_words, bool))
        masks = [
            is_covered[start:end]
            for start, end in pairwise((0, self.question_sizes[item], size))
        ]
        matched = [mask for mask in masks if mask.sum() >= rule.min_overlap * len(mask)]
        if len(matched) < 2 and not any(
            mask.sum() >= rule.telling_words for mask in matched
        ):
            return None
        return [mask.mean() if len(mask) else None for mask in masks]

    def leaks(self, texts: pa.Array) -> Iterator[list[tuple]]:
        """Yield the list of leaked items for each text."""
        docs = _tokenize(texts)
        bounds = docs.bounds
        candidates = {} if self.index is None else self._retrieve(docs)
        for doc in range(len(texts)):
            if doc not in candidates:
                yield []
                continue
            words = HashedWords(
                docs.hashes[bounds[doc] : bounds[doc + 1]], docs.sizes[doc : doc + 1]
            )
            ngrams = np.sort(words.shingles(self.rule.run_words).hashes)
            yield [
                (self.item_ids[item], min(score, 1.0), *overlaps)
                for item, score in candidates[doc].items()
                if (overlaps := self._verify(item, ngrams))
            ]


def _build_leak_finder(index: _BenchmarkIndex) -> Callable[[DataFrame], Column]:
    @F.arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def detect_leaks(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row for chunk in iter_text_chunks(texts) for row in index.leaks(chunk)],
            _LEAKS_TYPE,
        )

    return lambda docs: detect_leaks(F.make_valid_utf8(text_or_empty(docs["text"])))


def _compute_collection_stats(
    items: DataFrame, rule: LeakRule
) -> Callable[[int], CollectionStats]:
    """Compute statistics over all items and return a function that looks them up by ``part``."""

    def build_entries(partition: pa.Table) -> pa.Table:
        entries = _TokenizedItems.of(partition, rule).entries
        terms = to_list_array(entries.hashes.view(np.int64), entries.bounds)
        return pa.table(
            {"part": pa.repeat(partition["part"][0], len(terms)), "terms": terms}
        )

    schema = "part bigint, terms array<bigint>"
    entries = materialize(items.groupBy("part").applyInArrow(build_entries, schema))
    n_entries, mean_size = entries.agg(F.count("*"), F.avg(F.size("terms"))).first()
    postings = entries.select(
        "part", F.explode(F.array_distinct("terms")).alias("term")
    )
    agg_exprs = F.count("*").alias("holders"), F.collect_set("part").alias("parts")
    term_stats = materialize(postings.groupBy("term").agg(*agg_exprs))

    def get_stats(partition_id: int) -> CollectionStats:
        partition_terms = (
            term_stats.where(F.array_contains("parts", partition_id))
            .drop("parts")
            .toArrow()
        )
        order = np.argsort(partition_terms["term"].to_numpy().view(np.uint64))
        return CollectionStats(
            n_entries, mean_size, partition_terms["holders"].to_numpy()[order]
        )

    return get_stats


def _iter_leak_finders(
    items: DataFrame, rule: LeakRule, index_bytes: int
) -> Iterator[Callable[[DataFrame], Column]]:
    """Yield one function per benchmark partition that returns each document's leaks as a column."""
    text_cols = (
        F.make_valid_utf8(text_or_empty(name)).alias(name)
        for name in ("question", "answer")
    )
    unique_items = items.select(F.col("item_id").cast("bigint"), *text_cols).distinct()
    n_bytes = F.octet_length("question") + F.octet_length("answer") + 8
    with_offsets = with_running_totals(
        unique_items, unique_items.columns, {"start": n_bytes}
    )
    partitioned = materialize(
        with_offsets.withColumn("part", F.expr(f"start div {index_bytes}"))
    )
    get_stats = _compute_collection_stats(partitioned, rule)
    for partition_id in sorted(partitioned.agg(F.collect_set("part")).first()[0]) or [
        0
    ]:
        partition_items = (
            partitioned.where(F.col("part") == partition_id).toArrow().sort_by("start")
        )
        yield _build_leak_finder(
            _BenchmarkIndex(partition_items, get_stats(partition_id), rule)
        )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``bm25``, ``question_overlap`` and ``answer_overlap`` per leak.

    ``items`` must have ``item_id``, ``question`` and ``answer``. A null or empty field has a null
    overlap. Clean documents produce no rows. Items are deduplicated, but documents are not.
    """
    partition_leaks = (
        docs.select("doc_id", F.inline_outer(leak_finder(docs))).where(
            "bm25 IS NOT NULL"
        )
        for leak_finder in _iter_leak_finders(items, rule, index_bytes)
    )
    return reduce(DataFrame.union, partition_leaks)


def drop_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop the documents in which `find_leaks` detects a leak."""
    for i, leak_finder in enumerate(_iter_leak_finders(items, rule, index_bytes)):
        # Checkpoint between benchmark partitions so that a task never holds all indexes at once.
        docs = materialize(docs) if i else docs
        docs = docs.where(F.size(leak_finder(docs)) == 0)
    return docs
