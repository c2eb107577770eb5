"""Collaborative filtering on explicit ratings by alternating least squares (ALS).

Implements the weighted-lambda method of Zhou, Wilkinson, Schreiber and Pan (2008). MLlib's version
only supports 32-bit ids and holds all of a user's ratings in one task, which fails on skewed keys
such as a shared guest account. This module partitions ratings by the hybrid cut of Chen, Shi, Chen
and Chen (2015):

* A non-hot user's ratings are all in one block, which receives the factors of the rated items.
* A hot user's ratings are colocated with the items. Each item lane pre-aggregates its part of the
  user's normal equations, and only those partial sums are shuffled.

Items are handled symmetrically. The block count grows with the number of ratings, so sending a
vector to every block that needs it would approach one copy per rating. Instead, each task processes
a group of blocks, called a *lane*, and vectors and sums are sent once per lane. Blocks are shuffled
only once. Training never broadcasts factors or collects factors or ids to the driver.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.models import als_blocks
from tabmill.models.als_blocks import (
    FACTOR_SCHEMA,
    MESSAGE_SCHEMA,
    RATING_RECORD,
    FitSettings,
)
from tabmill.models.fitting import partition_count
from tabmill.operators.packing import count_ids, pack_rows
from tabmill.operators.projection import stack
from tabmill.operators.skew import LookupTable, measure_table_bytes
from tabmill.operators.splitting import DEFAULT_SEED
from tabmill.settings import (
    NARROW_ROW_ARROW_CONF,
    WIDE_ROW_ARROW_CONF,
    session_settings,
)
from tabmill.storage import materialize, store

SIDES = ("user", "item")
RATINGS_PER_BLOCK = 1_000_000

# A user or item is a hot key if its ratings exceed this fraction of a block.
HOT_BLOCK_FRACTION = 1 / 32

# On the lower-cardinality side, an id is also hot above this many ratings per lane: one partial
# sum per lane is then cheaper to shuffle than the partners' vectors.
HOT_RATINGS_PER_LANE = 32

CHECKPOINT_INTERVAL = 5

# Leave headroom below the broadcast limit for approximate percentile error.
BROADCAST_FILL = 0.9

# Scaling by a power of two is exact, and prevents overflow in sums and products of huge values.
_LARGE = 2.0**520


def _count_ratings(ratings: DataFrame, fit: FitSettings) -> DataFrame:
    """Count ratings as ``n`` per ``side`` and ``entity_id`` in a single scan."""
    ids = ratings.select(*(F.col(f"{side}_id").alias(side) for side in SIDES))
    with session_settings(ratings.sparkSession, NARROW_ROW_ARROW_CONF):
        return store(count_ids(ids, fit.n_blocks).toDF("side", "entity_id", "n"))


def _find_hot_ids(
    loads: DataFrame, smaller_side: str, ratings_per_block: int, fit: FitSettings
) -> DataFrame:
    """Filter `_count_ratings` output to hot ids. ``smaller_side`` is the side with fewer ids."""
    is_popular = (F.col("side") == smaller_side) & (
        F.col("n") > HOT_RATINGS_PER_LANE * fit.n_lanes
    )
    return loads.where(
        is_popular | (F.col("n") > HOT_BLOCK_FRACTION * ratings_per_block)
    )


def _mark_hot(ratings: DataFrame, hot_ids: DataFrame) -> DataFrame:
    """Add ``user_is_hot``, ``item_is_hot`` and ``copies``, given the hot ids' rating counts.

    Ratings of a hot item by a hot user cannot be distributed by either key. Each such pair is
    aggregated to its mean rating, weighted by ``copies``, which gives the same normal equations.
    """
    n_bytes = measure_table_bytes(hot_ids)
    for side in SIDES:
        ids = hot_ids.where(F.col("side") == side).selectExpr(
            f"entity_id AS {side}_id", "n"
        )
        joined = LookupTable(ids, [f"{side}_id"], n_bytes).attach(
            ratings, True, loads=ids
        )
        ratings = joined.withColumn(f"{side}_is_hot", F.col("n").isNotNull()).drop("n")
    both_hot = F.col("user_is_hot") & F.col("item_is_hot")
    hot_pairs = ratings.where(both_hot).groupBy(*ratings.drop("rating").columns)
    aggregated = hot_pairs.agg(
        (F.avg(F.col("rating") / _LARGE) * _LARGE).alias("rating"),
        F.count("*").alias("copies"),
    )
    return (
        ratings.where(~both_hot).withColumn("copies", F.lit(1)).unionByName(aggregated)
    )


def _lane_partition_key(spark: SparkSession, n_lanes: int) -> Column:
    """Derive a key from ``block`` that hashes each lane to a distinct partition.

    Hashing lane ids directly would leave some partitions empty and put several lanes in others.
    Explicit partitioning by id would not survive a union.
    """
    by_partition = spark.range(64 * n_lanes).groupBy(
        F.pmod(F.hash("id"), F.lit(n_lanes))
    )
    keys = sorted(
        row.key for row in by_partition.agg(F.min("id").alias("key")).collect()
    )
    return F.lit(keys)[F.col("block") % n_lanes].cast("bigint")


@dataclass(frozen=True)
class _SideBlocks:
    """Materialized rating blocks for one side, either users or items."""

    blocks: DataFrame
    lane_key: Column
    fit: FitSettings

    @classmethod
    def lay_out(cls, flagged: DataFrame, fit: FitSettings) -> list[Self]:
        """Partition ratings into user blocks and item blocks in a single shuffle."""

        def get_block_id(side: str) -> Column:
            return F.pmod(F.hash(f"{side}_id"), F.lit(fit.n_blocks))

        def project(owner: str, partner: str) -> dict[str, Column]:
            return {
                "slot": get_block_id(owner) * len(SIDES) + SIDES.index(owner),
                "partner_home": get_block_id(partner),
                "owner": F.col(f"{owner}_id"),
                "partner": F.col(f"{partner}_id"),
                "owner_is_hot": F.col(f"{owner}_is_hot"),
                "partner_is_hot": F.col(f"{partner}_is_hot"),
            }

        def build_side_block(packed: pa.Table) -> pa.Table:
            block, side = divmod(packed["slot"][0].as_py(), len(SIDES))
            rows = als_blocks.build_block(block, packed["pack"].to_pylist(), fit)
            return rows.append_column("side", pa.repeat(SIDES[side], len(rows)))

        sides = stack(
            "side", {"user": project("user", "item"), "item": project("item", "user")}
        )
        rows = flagged.select("rating", "copies", sides).where(
            "NOT owner_is_hot OR partner_is_hot"
        )
        packed = pack_rows(rows, "slot", RATING_RECORD)
        by_slot = packed.repartitionById(fit.n_blocks, "slot").groupBy("slot")
        blocks = materialize(
            by_slot.applyInArrow(build_side_block, f"{MESSAGE_SCHEMA}, side string")
        )
        key = _lane_partition_key(flagged.sparkSession, fit.n_lanes)
        return [
            cls(blocks.where(F.col("side") == side).drop("side"), key, fit)
            for side in SIDES
        ]

    def _by_lane(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("lane", self.lane_key).repartition(
            self.fit.n_lanes, "lane"
        )

    def _run(self, rows: DataFrame, step: Callable, schema: str) -> DataFrame:
        """Apply ``step`` to each lane's rows, sorted with partner factors first, then by block."""
        fit = self.fit

        def process_lane(lane: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return step(lane, fit)

        # Spark skips this shuffle as long as the union preserves its inputs' partitioning.
        lanes = rows.repartition(fit.n_lanes, "lane")
        ordered = lanes.sortWithinPartitions(
            F.col("content") != "factors", "block", "sender"
        )
        return ordered.mapInArrow(process_lane, schema)

    def start(self) -> DataFrame:
        """Build the initial messages from this side's randomly initialized factors."""
        hot_partners = self.blocks.where(F.col("content") == "hot partners")
        return self._run(self._by_lane(hot_partners), als_blocks.start, MESSAGE_SCHEMA)

    def receive(
        self, messages: DataFrame, step: Callable, schema: str = MESSAGE_SCHEMA
    ) -> DataFrame:
        """Co-partition the other side's messages with the blocks and apply ``step`` per lane."""
        return self._run(
            self._by_lane(self.blocks).union(self._by_lane(messages)), step, schema
        )


def _run_als_iterations(
    users: _SideBlocks, items: _SideBlocks, iterations: int
) -> DataFrame:
    """Compute user and item factors in one query plan so that Spark reuses repeated shuffles."""
    to_users = items.start()
    for iteration in range(1, iterations):
        if iteration % CHECKPOINT_INTERVAL == 0:
            to_users = materialize(to_users)
        to_users = items.receive(
            users.receive(to_users, als_blocks.advance), als_blocks.advance
        )
    to_items = users.receive(to_users, als_blocks.advance)
    user_rows = users.receive(to_users, als_blocks.finish, FACTOR_SCHEMA)
    item_rows = items.receive(to_items, als_blocks.finish, FACTOR_SCHEMA)
    return user_rows.selectExpr("'user' AS side", "*").union(
        item_rows.selectExpr("'item'", "*")
    )


@dataclass(frozen=True)
class FactorModel:
    """ALS model with a stored ``table`` of ``side``, ``entity_id``, ``n_ratings``, ``factors``."""

    table: DataFrame
    rank: int

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        rank: int,
        iterations: int,
        penalty: float,
        seed: int = DEFAULT_SEED,
        ratings_per_block: int = RATINGS_PER_BLOCK,
    ) -> Self:
        """Fit on rows with ``user_id``, ``item_id`` and a finite ``rating``, including duplicates.

        Each vector minimizes its ratings' squared error plus ``penalty`` times their count times
        its squared L2 norm. The result is independent of block size, apart from rounding error.
        """
        if iterations < 1 or penalty <= 0:
            raise ValueError("iterations and penalty must be positive")
        ratings = ratings.selectExpr(
            "bigint(user_id)", "bigint(item_id)", "double(rating)"
        )
        fit = FitSettings(
            partition_count(ratings.count(), ratings_per_block), rank, penalty, seed
        )
        counts = _count_ratings(ratings, fit)
        smaller_side, _ = counts.groupBy("side").count().orderBy(
            "count", "side"
        ).first() or ("item", 0)
        hot_ids = _find_hot_ids(counts, smaller_side, ratings_per_block, fit)
        with session_settings(ratings.sparkSession, NARROW_ROW_ARROW_CONF):
            users, items = _SideBlocks.lay_out(_mark_hot(ratings, hot_ids), fit)
        with session_settings(ratings.sparkSession, WIDE_ROW_ARROW_CONF):
            return cls(store(_run_als_iterations(users, items, iterations)), rank)

    def items_only(self) -> Self:
        return type(self)(self.table.where("side = 'item'"), self.rank)

    def with_items_of(self, df: DataFrame) -> Self:
        """Return a model with all users but only the items in ``df``, making item joins cheaper."""
        ids = LookupTable.of(
            df.selectExpr("item_id AS entity_id").distinct(), ["entity_id"]
        )
        items = store(self.items_only().table.join(ids.side, "entity_id", "left_semi"))
        return type(self)(
            self.table.where("side = 'user'").unionByName(items), self.rank
        )

    def with_new_users(self, ratings: DataFrame, penalty: float) -> Self:
        """Return a model with only the users in ``ratings``, folded in against fixed item factors.

        Ratings of unknown items are ignored. Normal equations are pre-aggregated map-side, so a
        user's ratings never have to be shuffled to a single task.
        """
        fit = FitSettings(
            partition_count(ratings.count()), self.rank, penalty, DEFAULT_SEED
        )

        def sum_equations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from als_blocks.build_equation_messages(batch, fit)

        def solve(block_messages: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                als_blocks.finish(block_messages.to_batches(), fit)
            )

        joined = LookupTable.of_stored(self.factors("item"), ["item_id"]).attach(
            ratings
        )
        rows = joined.selectExpr(
            "bigint(user_id) AS owner", "double(rating)", "item_factors"
        )
        block_id = F.pmod(F.hash("owner"), F.lit(fit.n_blocks))
        messages = rows.withColumn("home", block_id).mapInArrow(
            sum_equations, MESSAGE_SCHEMA
        )
        by_block = messages.repartitionById(fit.n_blocks, "block").groupBy("block")
        users = store(by_block.applyInArrow(solve, FACTOR_SCHEMA))
        table = users.selectExpr("'user' AS side", "*").union(self.items_only().table)
        return type(self)(table, self.rank)

    def factors(self, side: str) -> DataFrame:
        """Return ``{side}_id`` and ``{side}_factors``, where ``side`` is ``user`` or ``item``."""
        entities = self.table.where(F.col("side") == side)
        return entities.selectExpr(
            f"entity_id AS {side}_id", f"factors AS {side}_factors"
        )

    def with_factors(self, df: DataFrame) -> DataFrame:
        """Add ``user_factors`` and ``item_factors``, which are null for ids unseen in training."""
        lookups = {
            side: LookupTable.of_stored(self.factors(side), [f"{side}_id"])
            for side in SIDES
        }
        # Join the larger side first: if only that join shuffles, rows are shuffled without factors.
        larger, smaller = sorted(SIDES, key=lambda side: -lookups[side].n_bytes)

        def join_factors(rows: DataFrame, smaller_lookup: LookupTable) -> DataFrame:
            for side, lookup in {
                larger: lookups[larger],
                smaller: smaller_lookup,
            }.items():
                entities = self.table.where(F.col("side") == side)
                counts = entities.selectExpr(
                    f"entity_id AS {side}_id", "n_ratings AS n"
                )
                rows = lookup.attach(rows, keep_unmatched=True, loads=counts)
            return rows.select(*df.columns, "user_factors", "item_factors")

        full_lookup = lookups[smaller]
        key = f"{smaller}_id"
        if not 0 < full_lookup.broadcast_share < 1:
            return join_factors(df, full_lookup)
        # Broadcast the most-rated ids, which cover most rows. Only the rest shuffle with factors.
        popular = self._most_rated(
            smaller, BROADCAST_FILL * full_lookup.broadcast_share
        )
        ids = LookupTable.of_stored(popular.select(key), [key]).side
        matched = join_factors(
            df.join(ids, key, "left_semi"), LookupTable.of_stored(popular, [key])
        )
        return matched.union(join_factors(df.join(ids, key, "left_anti"), full_lookup))

    def _most_rated(self, side: str, fraction: float) -> DataFrame:
        """Return `factors` for a side's most-rated ids, up to roughly ``fraction`` of its ids."""
        entities = self.table.where(F.col("side") == side)
        threshold = entities.agg(
            F.percentile_approx("n_ratings", 1 - fraction)
        ).first()[0]
        return type(self)(
            entities.where(F.col("n_ratings") > threshold), self.rank
        ).factors(side)

    def dot_product(self) -> Column:
        """Return the dot product of the user and item factors, avoiding NaN if terms overflow."""
        pairs = [(f"user_factors[{i}]", f"item_factors[{i}]") for i in range(self.rank)]
        unscaled = " + ".join(f"{user} * {item}" for user, item in pairs)
        scaled = " + ".join(
            f"({user} / {_LARGE}) * ({item} / {_LARGE})" for user, item in pairs
        )
        return F.nanvl(F.expr(unscaled), F.expr(scaled) * _LARGE * _LARGE)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the dot product as ``prediction``; null for users or items unseen in training."""
        return self.with_factors(df).select(
            *df.columns, self.dot_product().alias("prediction")
        )

    def save(self, path: str) -> None:
        self.table.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        table = spark.read.schema(f"side string, {FACTOR_SCHEMA}").parquet(path)
        return cls(table, max((len(row.factors) for row in table.head(1)), default=1))
