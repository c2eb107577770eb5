"""Tests for word hashing, shingling and the exchange of packed keys between shards."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabmill.llm import exchange
from tabmill.llm.words import HashedWords, mix64

TEXTS = st.lists(st.none() | st.text("abAB é\n\t\x00 😀", max_size=40), max_size=8)


def assert_same_partition(hashes, values):
    assert len(hashes) == len(values)
    assert (
        len(set(zip(hashes.tolist(), values)))
        == len(set(values))
        == len(set(hashes.tolist()))
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    words = HashedWords.of(pa.array(texts, pa.string()))
    assert words.sizes.tolist() == list(map(len, tokenized))
    assert_same_partition(
        words.hashes, [word for tokens in tokenized for word in tokens]
    )

    shingles = [
        tuple(tokens[i : i + 3])
        for tokens in tokenized
        if tokens
        for i in range(max(len(tokens) - 2, 1))
    ]
    assert_same_partition(words.shingles(3).hashes, shingles)


def test_long_words_are_hashed_without_truncation():
    texts = ["x" * 2_000_000 + "a", "x" * 2_000_000 + "b", "X" * 2_000_000 + "a"]
    first, second, third = HashedWords.of(pa.array(texts)).hashes
    assert first == third != second


@given(st.lists(st.integers(0, 2**64 - 1), unique=True))
@settings(deadline=None, database=None)
def test_packed_keys_round_trip(keys):
    packed = exchange.pack_keys(np.array(sorted(keys), np.uint64))
    assert exchange.unpack_keys(packed).tolist() == sorted(keys)


def shard_keys():
    return [
        np.sort(mix64(np.arange(0, 600, step, dtype=np.uint64)))
        for step in (1, 2, 3, 700)
    ]


@pytest.fixture(
    params=[exchange.Route(5, 1), exchange.Route(2, 3)], ids=["direct", "relayed"]
)
def route(request):
    return request.param


def create_requests_df(spark, route, shards):
    batches = [
        route.send(shard_id, keys, np.full(len(keys), 2))
        for shard_id, keys in enumerate(shards)
    ]
    return spark.createDataFrame(pa.Table.from_batches(batches))


def get_shard_responses(responses, shard_id, n_fields):
    return exchange.answers(
        responses.filter(np.array(responses["shard"]) == shard_id), n_fields
    )


def test_aggregation_returns_global_totals_and_one_owner_per_key(spark, route):
    shards = shard_keys()
    responses = route.add_up(create_requests_df(spark, route, shards)).toArrow()
    expected = Counter(np.concat(shards).tolist())
    owned_keys = []
    for shard_id, keys in enumerate(shards):
        totals, is_owner = get_shard_responses(responses, shard_id, 2)
        assert totals.tolist() == [2 * expected[key] for key in keys.tolist()]
        owned_keys += keys[is_owner == 1].tolist()
    assert sorted(owned_keys) == sorted(expected)


def test_lookup_returns_matching_values_and_zero_for_missing_keys(spark, route):
    shards = shard_keys()
    value_by_key = {key: i + 1 for i, key in enumerate(shards[1][:200].tolist())}
    values = np.array([[7] * len(value_by_key), list(value_by_key.values())])
    lookup_df = spark.createDataFrame(pa.table(route.send(0, shards[1][:200], values)))
    responses = route.look_up(
        create_requests_df(spark, route, shards), route.deliver(lookup_df), [1]
    ).toArrow()
    for shard_id, keys in enumerate(shards):
        expected = [value_by_key.get(key, 0) for key in keys.tolist()]
        assert get_shard_responses(responses, shard_id, 1)[0].tolist() == expected


@pytest.mark.parametrize("n_buckets", [1, 8192, 8193, 25_000_000])
def test_route_covers_all_buckets_with_bounded_fan_out(n_buckets):
    fan_out, n_hops = exchange.Route.to(n_buckets)
    assert (
        fan_out <= exchange.MAX_FAN_OUT
        and n_buckets <= fan_out**n_hops <= 1.1 * n_buckets
    )
