"""Score texts with a hierarchical Pitman-Yor bigram model (Teh, 2006) trained on the corpus.

All training tokens are used, and nothing is pruned, broadcast or collected. Texts are materialized
once as token shards and never shuffled again; each shard fetches the word and bigram statistics it
needs through `tabmill.llm.exchange`. A Gibbs sweep resamples the seating of all context restaurants
in parallel, sums their table counts by word, and then resamples the root restaurant.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.llm import exchange, restaurants
from tabmill.llm.exchange import REQUEST_SCHEMA, Route
from tabmill.llm.restaurants import (
    LEXICON_SCHEMA,
    SCORE_SCHEMA,
    SEATING_SCHEMA,
    SHARD_SCHEMA,
    Lexicon,
    PitmanYorParams,
    RootTotals,
    Seating,
    Shard,
)
from tabmill.operators.skew import get_shuffle_partitions
from tabmill.storage import ScratchSpace, store

SHARD_BYTES = 6 * 2**20
KEYS_PER_BUCKET = 2**20


def _map_rows(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (func(batch.slice(i, 1)) for i in range(len(batch)))

    return df.mapInArrow(map_batches, schema)


def _cogroup_with_replies(
    df: DataFrame,
    replies: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    return (
        df.groupBy("shard").cogroup(replies.groupBy("shard")).applyInArrow(func, schema)
    )


def _get_shard_id(row: pa.Table | pa.RecordBatch) -> int:
    return row["shard"][0].as_py()


def _aggregate_root_totals(lexicon: DataFrame) -> RootTotals:
    return RootTotals(
        *lexicon.agg(
            *(F.zeroifnull(F.sum(field)) for field in RootTotals._fields)
        ).first()
    )


class _ShardedCorpus(NamedTuple):
    """Materialized token shards and the replies with each shard's bigram training counts."""

    shards: DataFrame
    pair_counts: DataFrame
    word_route: Route
    pair_route: Route

    @classmethod
    def of(cls, texts: DataFrame, shard_bytes: int, scratch: ScratchSpace) -> Self:
        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from restaurants.encode(batch, shard_bytes)

        encoded = texts.mapInArrow(encode_batches, SHARD_SCHEMA)
        with_shard_ids = encoded.withColumn("shard", F.monotonically_increasing_id())
        shards = scratch.store_bucketed(
            with_shard_ids, "shard", get_shuffle_partitions(texts.sparkSession)
        )
        sizes = shards.agg(F.sum("n_words"), F.sum("n_tokens")).first()
        word_route, pair_route = (
            Route.to((size or 0) // KEYS_PER_BUCKET + 1) for size in sizes
        )

        def request_pair_counts(row: pa.RecordBatch) -> pa.RecordBatch:
            return pair_route.send(
                _get_shard_id(row), *Shard.from_row(row).pair_counts()
            )

        pair_counts = scratch.store(
            pair_route.add_up(_map_rows(shards, request_pair_counts, REQUEST_SCHEMA))
        )
        return cls(shards, pair_counts, word_route, pair_route)


class _GibbsChain(NamedTuple):
    """Materialized sampler state, with the root totals at initialization and after each sweep."""

    seatings: DataFrame
    lexicon: DataFrame
    roots: list[RootTotals]

    @classmethod
    def start(cls, corpus: _ShardedCorpus, scratch: ScratchSpace) -> Self:
        route = corpus.word_route

        def init_seating(row: pa.Table, replies: pa.Table) -> pa.Table:
            seating = Seating.start(Shard.from_row(row), *exchange.answers(replies, 2))
            return seating.to_row(_get_shard_id(row), route)

        def send_word_counts(row: pa.RecordBatch) -> pa.RecordBatch:
            return route.send(_get_shard_id(row), *Shard.from_row(row).word_counts())

        def init_lexicon(rows: pa.Table) -> pa.Table:
            return Lexicon.start(rows).to_row()

        seatings = _cogroup_with_replies(
            corpus.shards, corpus.pair_counts, init_seating, SEATING_SCHEMA
        )
        word_counts = route.deliver(
            _map_rows(corpus.shards, send_word_counts, REQUEST_SCHEMA)
        )
        buckets = exchange.group_round_robin(word_counts, "bucket")
        lexicon = scratch.store(buckets.applyInArrow(init_lexicon, LEXICON_SCHEMA))
        return cls(scratch.store(seatings), lexicon, [_aggregate_root_totals(lexicon)])

    def swept(
        self, route: Route, prior: PitmanYorParams, scratch: ScratchSpace
    ) -> Self:
        """Run one Gibbs sweep, resampling the context restaurants and then the root."""
        root, sweep = self.roots[-1], len(self.roots)

        def resample_contexts(row: pa.Table, replies: pa.Table) -> pa.Table:
            seating = Seating.from_row(row).reseat(
                exchange.answers(replies, 4), root, prior, sweep
            )
            return seating.to_row(_get_shard_id(row), route)

        def resample_root(row: pa.Table, reports: pa.Table) -> pa.Table:
            return Lexicon.from_row(row).reseat(reports, root, prior, sweep).to_row()

        reports = F.inline("reports")
        count_and_latest_indices = [0, -3, -2, -1]
        word_stats = route.look_up(
            self.seatings.select(reports), self.lexicon, count_and_latest_indices
        )
        seatings = _cogroup_with_replies(
            self.seatings.drop("reports"), word_stats, resample_contexts, SEATING_SCHEMA
        )
        seatings = scratch.store(seatings)
        routed_reports = route.deliver(seatings.select(reports))
        lexicon = scratch.store(
            exchange.cogroup_by_bucket(
                self.lexicon, routed_reports, resample_root, LEXICON_SCHEMA
            )
        )
        scratch.discard(self.seatings, self.lexicon)
        return _GibbsChain(
            seatings, lexicon, [*self.roots, _aggregate_root_totals(lexicon)]
        )


def _fetch_sampled_stats(
    corpus: _ShardedCorpus, chain: _GibbsChain, n_stats: int
) -> DataFrame:
    """Fetch per-shard statistics by ``topic``: ``pairs``, ``repeats`` (repeated pairs), ``words``."""
    shards, pair_counts, word_route, pair_route = corpus

    def request_word_stats(row: pa.RecordBatch) -> pa.RecordBatch:
        return word_route.send(
            _get_shard_id(row), exchange.unpack_keys(row["words"][0].as_py())
        )

    def request_repeated_pair_stats(row: pa.Table, replies: pa.Table) -> pa.Table:
        keys, _ = Shard.from_row(row).pair_counts()
        repeated_keys = keys[exchange.answers(replies, 2)[0] > 1]
        return pa.table(pair_route.send(_get_shard_id(row), repeated_keys))

    def send_joiner_sums(row: pa.RecordBatch) -> pa.RecordBatch:
        seating = Seating.from_row(row)
        order = np.argsort(seating.keys)
        keys = seating.keys[order]
        sums = seating.joiner_sum[order]
        return pair_route.send(_get_shard_id(row), keys[sums > 0], sums[sums > 0])

    word_requests = _map_rows(
        shards.select("shard", "words"), request_word_stats, REQUEST_SCHEMA
    )
    pair_requests = _cogroup_with_replies(
        shards, pair_counts, request_repeated_pair_stats, REQUEST_SCHEMA
    )
    joiner_sums = _map_rows(
        chain.seatings.drop("reports"), send_joiner_sums, REQUEST_SCHEMA
    )
    replies_by_topic = {
        "pairs": pair_counts,
        "repeats": pair_route.look_up(
            pair_requests, pair_route.deliver(joiner_sums), [0]
        ),
        "words": word_route.look_up(word_requests, chain.lexicon, range(n_stats)),
    }
    labelled = (
        replies.withColumn("topic", F.lit(topic))
        for topic, replies in replies_by_topic.items()
    )
    return reduce(DataFrame.union, labelled)


def _score_corpus(
    corpus: _ShardedCorpus, chain: _GibbsChain, prior: PitmanYorParams
) -> DataFrame:
    (n_words, n_tokens, _), roots = chain.roots[0], chain.roots[-prior.n_samples :]
    n_stats = 1 + 3 * prior.n_samples

    def score_shard(row: pa.Table, replies: pa.Table) -> pa.Table:
        def get_stats(topic: str, n_stats: int) -> np.ndarray:
            return exchange.answers(replies.filter(pc.field("topic") == topic), n_stats)

        shard = Shard.from_row(row)
        word_stats = get_stats("words", n_stats)
        pairs = shard.pairs()
        pair_counts = get_stats("pairs", 2)[0]
        joiner_sums = np.zeros_like(pair_counts)
        joiner_sums[pair_counts > 1] = get_stats("repeats", 1)[0]
        probabilities = restaurants.predict(
            pairs, pair_counts, joiner_sums, word_stats, roots, prior
        )
        unigram_log_probs = np.log10(
            (word_stats[0] + 0.5) / (n_tokens + 0.5 * (n_words + 1))
        )
        return pa.table(
            {
                "doc_id": pc.list_flatten(row["doc_ids"]),
                "is_training": pc.list_flatten(row["is_training"]),
                "n_tokens": shard.sizes,
                "n_known": shard.per_text(np.minimum(word_stats[0], 1)[shard.tokens]),
                "unigram_score": shard.per_text(unigram_log_probs[shard.tokens]),
                "score": shard.per_text(np.log10(probabilities)[pairs.of_token]),
            }
        )

    replies = _fetch_sampled_stats(corpus, chain, n_stats)
    return _cogroup_with_replies(
        corpus.shards, replies, score_shard, SCORE_SCHEMA
    ).withColumns(
        {
            "train_tokens": F.lit(n_tokens).cast("bigint"),
            "perplexity": F.pow(10.0, -F.col("score") / F.col("n_tokens")),
        }
    )


def score_documents(
    docs: DataFrame,
    is_training: Column,
    prior: PitmanYorParams = PitmanYorParams(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score all rows.

    Tokens are whitespace-separated words with A-Z lower-cased, plus an end-of-text token, so a null
    or empty text has one token. The result has ``doc_id``, ``is_training``, ``n_tokens``,
    ``n_known`` (in-vocabulary tokens), ``train_tokens``, ``score`` (the text's log10 probability),
    ``perplexity``, and a baseline ``unigram_score`` with add-0.5 smoothing. All out-of-vocabulary
    words are treated as one word. Duplicate rows each count, and without training rows every score
    is 0. ``shard_bytes`` bounds per-task memory and does not affect the result.
    """
    training_flag = is_training.eqNullSafe(True).alias("is_training")
    texts = docs.select(F.col("doc_id").cast("bigint"), "text", training_flag)
    with ScratchSpace(docs.sparkSession) as scratch:
        corpus = _ShardedCorpus.of(texts, shard_bytes, scratch)
        chain = _GibbsChain.start(corpus, scratch)
        for _ in range(prior.burn_in + prior.n_samples):
            chain = chain.swept(corpus.word_route, prior, scratch)
        return store(_score_corpus(corpus, chain, prior))
