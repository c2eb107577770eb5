"""Identify the language of web pages by combining their text, markup and URL.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

The first factor comes from a naive Bayes model of byte trigrams. The other two, the reliability of
each declaration and the language distribution of each host, are estimated by aggregating the
pages' text-based votes. Smoothing is hierarchical: host towards domain, domain towards URL suffix,
and suffix towards the whole crawl. Estimates are leave-one-out, so a page's own vote is excluded.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.arrays import matrix_to_lists
from tabmill.llm.documents import let, text_or_empty
from tabmill.llm.words import LETTERS, iter_text_chunks, fold_unicode, joined_bytes
from tabmill.operators.skew import LookupTable
from tabmill.storage import ScratchSpace, store

UNDETERMINED = "und"

# Trigrams are hashed into 2**TRIGRAM_BITS buckets, or fewer to keep the model within MODEL_WEIGHTS.
TRIGRAM_BITS = 16
MODEL_WEIGHTS = 2**22

# Pseudo-count, in pages, that each URL level gives to its parent level's distribution.
SMOOTHING = 10.0

# Prior pseudo-counts of correct and incorrect language declarations.
RIGHT_DECLARATIONS, WRONG_DECLARATIONS = 9.0, 1.0

# Second-level labels under which country-code domains are registered, as in example.co.uk.
SECOND_LEVEL_DOMAINS = ("ac", "co", "com", "edu", "gov", "net", "org")

_MARKUP = (
    r"(?is)<script\b.*?(?:</script|$)>?|<style\b.*?(?:</style|$)>?"
    r"|<!--.*?(?:-->|$)|<[^<>]*>|&#?\w+;"
)
_DECLARATIONS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)


def _hash_trigrams(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each byte trigram centred on a letter, and the count per text."""
    data, offsets = joined_bytes(fold_unicode(texts))
    codes = np.frombuffer(b" " + data.translate(LETTERS) + b" ", np.uint8).astype(
        np.uint32
    )
    hashes = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(2654435761)
    letter_indices = np.flatnonzero(codes[1:-1] != ord(" "))
    return hashes[letter_indices] >> (32 - bits), np.diff(
        np.searchsorted(letter_indices, offsets)
    )


@dataclass(frozen=True)
class TrigramModel:
    """Naive Bayes model with one row of trigram bucket log probabilities per language."""

    languages: Sequence[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> Self:
        """Fit the model on every ``text`` whose ``lang`` is a tag like ``de`` or ``pt-BR``.

        Region subtags and other rows are ignored. With no labelled rows, the only language is ``und``.
        """
        language = F.lower(F.regexp_extract("lang", r"^([A-Za-z]{2,3})(?:[-_]|$)", 1))
        labelled = docs.select(
            language.alias("lang"), F.make_valid_utf8(text_or_empty()).alias("text")
        )
        labelled = labelled.where("lang != ''")
        languages = sorted(labelled.agg(F.collect_set("lang")).first()[0]) or [
            UNDETERMINED
        ]
        bits = min(TRIGRAM_BITS, int(math.log2(MODEL_WEIGHTS / len(languages))))
        n_cells = len(languages) << bits

        def count_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((len(languages), 2**bits), np.int64)
            for batch in batches:
                for lang in batch["lang"].unique():
                    lang_counts = counts[languages.index(lang.as_py())]
                    for chunk in iter_text_chunks(
                        batch["text"].filter(pc.equal(batch["lang"], lang))
                    ):
                        lang_counts += np.bincount(
                            _hash_trigrams(chunk, bits)[0], minlength=len(lang_counts)
                        )
            cells = np.flatnonzero(counts)
            yield pa.record_batch({"cell": cells, "n": counts.take(cells)})

        partial_counts = labelled.mapInArrow(count_trigrams, "cell bigint, n bigint")
        totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts = np.bincount(totals["cell"], totals["n"], n_cells).reshape(
            len(languages), -1
        )
        # Smooth towards the pooled frequencies so that an unseen trigram favours no language.
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        return cls(
            languages,
            np.log(0.99 * frequencies + 0.01 * frequencies.mean(axis=0) + 1e-9),
        )

    def log_likelihoods(self, html: Column) -> Column:
        """Return the per-language log likelihoods of a page's visible text, minus their maximum."""
        weights = self.log_probabilities
        bits = int(math.log2(self.log_probabilities.shape[1]))

        def score_pages(pages: pa.Array) -> np.ndarray:
            buckets, sizes = _hash_trigrams(
                pc.replace_substring_regex(pages, _MARKUP, " "), bits
            )
            page_indices = np.repeat(np.arange(len(pages)), sizes)
            scores = np.array(
                [np.bincount(page_indices, row[buckets], len(pages)) for row in weights]
            ).T
            # Each byte appears in three trigrams, so divide to avoid counting it three times.
            return (scores - scores.max(axis=1, keepdims=True)) / 3

        @F.arrow_udf("array<double>")
        def log_likelihoods_udf(pages: pa.Array) -> pa.Array:
            return matrix_to_lists(
                np.concat(
                    [
                        np.empty((0, len(weights))),
                        *map(score_pages, iter_text_chunks(pages)),
                    ]
                )
            )

        return log_likelihoods_udf(F.make_valid_utf8(text_or_empty(html)))


def declared_language(html: Column) -> Column:
    """Extract the language from the ``html`` tag, falling back to a ``meta`` tag, then to ``""``."""
    matches = (
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in _DECLARATIONS
    )
    return F.lower(F.coalesce(*matches, F.lit("")))


def parse_host_levels(url: Column) -> dict[str, Column]:
    """Extract a URL's ``suffix``, ``domain`` and ``host``, all empty if it cannot be parsed."""
    host_pattern = (
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
    )
    host = F.lower(F.regexp_extract(text_or_empty(url), host_pattern, 1))
    suffix_pattern = rf"(?:(?:{'|'.join(SECOND_LEVEL_DOMAINS)})\.[a-z]{{2}}|[^.]+)"
    domain = F.regexp_extract(host, rf"(?:^|\.)((?:[^.]+\.)?{suffix_pattern})$", 1)
    return {"suffix": F.substring_index(host, ".", -1), "domain": domain, "host": host}


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _normalize(values: Column) -> Column:
    def divide_by_sum(array: Column) -> Column:
        return let(
            _array_sum(array),
            lambda total: F.transform(array, lambda value: value / total),
        )

    return let(values, divide_by_sum)


def _leave_one_out_votes(votes: Column) -> Column:
    """Subtract the page's own vote from its group's totals."""
    return F.zip_with(
        votes,
        "vote",
        lambda total, page_vote: F.greatest(total - page_vote, F.lit(0.0)),
    )


def _url_prior(global_votes: Column) -> Column:
    prior = _normalize(
        F.transform(_leave_one_out_votes(global_votes), lambda votes: votes + 1)
    )
    for level in ("suffix", "domain", "host"):
        votes = _leave_one_out_votes(F.col(f"{level}_votes"))
        prior = _normalize(
            F.zip_with(
                votes,
                prior,
                lambda count, parent_prior: count + SMOOTHING * parent_prior,
            )
        )
    return prior


def _declaration_likelihood(global_votes: Column, languages: Column) -> Column:
    """Estimate the fraction of each language's pages with the same declaration as this page."""

    def pseudo_count(language: Column) -> Column:
        is_correct = language == F.col("declared")
        return F.when(is_correct, RIGHT_DECLARATIONS).otherwise(WRONG_DECLARATIONS)

    observed = _leave_one_out_votes(F.col("declared_votes"))
    smoothed = F.zip_with(
        observed, languages, lambda votes, language: votes + pseudo_count(language)
    )
    pseudo_total = RIGHT_DECLARATIONS + WRONG_DECLARATIONS
    return F.zip_with(
        smoothed,
        _leave_one_out_votes(global_votes),
        lambda count, total: count / (total + pseudo_total),
    )


def identify_languages(pages: DataFrame, model: TrigramModel) -> DataFrame:
    """Predict ``language`` and ``confidence`` for each row of ``page_id``, ``url`` and ``html``.

    ``text_language``, ``declared_language`` and ``host_language`` report each signal on its own;
    the first two are null if the signal is missing. A page without text, such as null ``html``, is
    classified from the other signals and casts no vote. Unparseable URLs are treated as one host.
    Duplicate rows each vote, and ties go to the language that sorts first.
    """
    levels = parse_host_levels(F.col("url"))
    likelihoods = F.transform(
        model.log_likelihoods(F.col("html")), lambda value: F.exp(value)
    )
    has_text = F.array_min("likelihoods") < 1
    vote = F.transform(
        _normalize(F.col("likelihoods")), lambda p: p * has_text.cast("double")
    )
    vote_sums = F.array(*(F.sum(F.col("vote")[i]) for i in range(len(model.languages))))
    languages = F.lit(list(model.languages))

    def argmax_language(values: Column | str) -> Column:
        return F.get(
            languages, F.array_position(values, F.array_max(values)).cast("int") - 1
        )

    with ScratchSpace(pages.sparkSession) as scratch:
        features = pages.select(
            "page_id",
            *(column.alias(level) for level, column in levels.items()),
            declared_language(F.col("html")).alias("declared"),
            likelihoods.alias("likelihoods"),
        )
        enriched = page_votes = scratch.store(features.withColumn("vote", vote))
        for group_key in (*levels, "declared"):
            aggregates = vote_sums.alias(f"{group_key}_votes"), F.count("*").alias("n")
            group_votes = scratch.store(page_votes.groupBy(group_key).agg(*aggregates))
            enriched = LookupTable.of_stored(group_votes.drop("n"), [group_key]).attach(
                enriched, loads=group_votes
            )
        global_votes = F.lit(
            [total or 0.0 for total in page_votes.agg(vote_sums).first()[0]]
        )

        joint = F.col("likelihoods")
        for factor in (
            F.col("prior"),
            _declaration_likelihood(global_votes, languages),
        ):
            joint = F.zip_with(joint, factor, lambda a, b: a * b)
        with_prior = enriched.withColumn("prior", _url_prior(global_votes))
        return store(
            with_prior.withColumn("posterior", _normalize(joint)).select(
                "page_id",
                argmax_language("posterior").alias("language"),
                F.array_max("posterior").alias("confidence"),
                F.when(has_text, argmax_language("likelihoods")).alias("text_language"),
                F.nullif("declared", F.lit("")).alias("declared_language"),
                argmax_language("prior").alias("host_language"),
            )
        )
