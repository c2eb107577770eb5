"""Skew-resistant joins and repartitioning."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    NumericType,
    StringType,
    StructField,
)

from tabmill.storage import materialize

BROADCAST_THRESHOLD_KEY = "spark.tabmill.broadcastBytes"
DEFAULT_BROADCAST_THRESHOLD = 64 * 2**20

# Hot keys are salted so that each salt bucket fills at most this fraction of an average partition.
SALT_PARTITION_FRACTION = 1 / 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small, compute-heavy data with an explicit count to prevent AQE coalescing."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the threshold in bytes, or -1 if Spark's automatic broadcast joins are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(
        spark.conf.get(BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_THRESHOLD))
    )


def _cell_bytes_sql(field: StructField) -> str:
    match field.dataType:
        case NumericType() | BooleanType():
            return "8"
        case StringType() | BinaryType():
            return f"16 + coalesce(octet_length(`{field.name}`), 0)"
        case ArrayType(elementType=NumericType()):
            return f"24 + 8 * coalesce(array_size(`{field.name}`), 0)"
    raise TypeError(f"cannot measure column {field.simpleString()}")


def measure_table_bytes(df: DataFrame) -> int:
    """Scan all rows to estimate their total size in bytes in a join hash table."""
    row_bytes = " + ".join(["24L", *map(_cell_bytes_sql, df.schema)])
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]


@dataclass(frozen=True)
class SaltingPlan:
    """The number of salt buckets for each hot key, chosen so that no key overloads a task.

    Key fractions sum to 1, so ``hot`` has fewer than four rows per shuffle partition and is safe
    to broadcast.
    """

    keys: Sequence[str]
    hot: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Build a plan by counting the rows for each key."""
        return cls.of_loads(df.groupBy(*keys).agg(F.count("*").alias("n")), keys)

    @classmethod
    def of_loads(cls, loads: DataFrame, keys: Sequence[str]) -> Self:
        """Build a plan from precomputed per-key row counts in column ``n``."""
        max_bucket_fraction = SALT_PARTITION_FRACTION / get_shuffle_partitions(
            loads.sparkSession
        )
        n_salts = F.ceil(
            F.try_divide("n", loads.agg(F.sum("n")).scalar()) / max_bucket_fraction
        )
        hot_keys = loads.select(
            F.xxhash64(*keys).alias("_key"), n_salts.alias("_ways")
        ).where("_ways > 1")
        return cls(keys, materialize(hot_keys))

    def salt(self, df: DataFrame) -> DataFrame:
        """Add ``_salt``, which distributes hot keys across buckets and is 0 for all other keys.

        The salt is a hash of the row and its input partition ID, so even duplicate rows are
        spread out and task retries assign the same salts.
        """
        row_hash = F.xxhash64(F.spark_partition_id(), *df.columns)
        return self._with_salt(df, F.pmod(row_hash, F.coalesce("_ways", F.lit(1))))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row on the lookup side of the join once per salt value of its key."""
        return self._with_salt(
            lookup_df, F.explode(F.expr("sequence(0L, coalesce(_ways, 1) - 1)"))
        )

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        keyed = df.withColumn("_key", F.xxhash64(*self.keys))
        joined = keyed.join(F.broadcast(self.hot), "_key", "left")
        return joined.select(*df.columns, salt.alias("_salt"))


@dataclass(frozen=True)
class LookupTable:
    """A lookup table of any size, with few rows per join key, for enriching larger tables.

    Uses a broadcast join if its measured size is within the threshold. Otherwise it falls back
    to a sort-merge join, salting the hot keys of the larger side.
    """

    table: DataFrame
    keys: Sequence[str]
    n_bytes: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> Self:
        """Materialize a table and measure its size."""
        return cls.of_stored(materialize(table), keys)

    @classmethod
    def of_stored(cls, table: DataFrame, keys: Sequence[str]) -> Self:
        """Wrap and measure a table that is already materialized or otherwise cheap to rescan."""
        return cls(table, keys, measure_table_bytes(table))

    @property
    def is_broadcast(self) -> bool:
        return self.n_bytes <= _get_broadcast_threshold(self.table.sparkSession)

    @property
    def broadcast_share(self) -> float:
        """The fraction of the table that fits within the broadcast threshold, from 0 to 1."""
        threshold = max(_get_broadcast_threshold(self.table.sparkSession), 0)
        return 1 if self.is_broadcast else threshold / max(self.n_bytes, 1)

    @property
    def side(self) -> DataFrame:
        """The table, with a broadcast hint if it fits, for unskewed joins that need no salting."""
        return F.broadcast(self.table) if self.is_broadcast else self.table

    def attach(
        self,
        df: DataFrame,
        keep_unmatched: bool = False,
        loads: DataFrame | None = None,
    ) -> DataFrame:
        """Join the lookup table's columns onto ``df``.

        Pass approximate per-key row counts (column ``n``) as ``loads`` to avoid computing them.
        """
        how = "left" if keep_unmatched else "inner"
        if self.is_broadcast:
            return df.join(self.side, list(self.keys), how)
        if loads is None:
            salting = SaltingPlan.of(df, self.keys)
        else:
            salting = SaltingPlan.of_loads(loads, self.keys)
        replicated = salting.replicate(self.table).hint("merge")
        return (
            salting.salt(df).join(replicated, [*self.keys, "_salt"], how).drop("_salt")
        )
