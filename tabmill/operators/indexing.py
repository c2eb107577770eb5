"""Encode column values as zero-based indices by descending frequency, and decode them.

Ties are broken in code point order, and nulls are not indexed. The mapping is a DataFrame, so it
supports arbitrarily high cardinality.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.operators.ranking import rank_rows
from tabmill.operators.skew import LookupTable, measure_table_bytes


@dataclass(frozen=True)
class ValueIndex:
    """A materialized lookup ``table`` of each ``value``, its row count ``n`` and its ``index``.

    Joins are salted using these counts, unless ``recount`` is set to recompute them from the input.
    """

    table: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, input_col: str, weight: str | None = None) -> Self:
        """Build the index. ``weight`` names an optional frequency weight column."""
        grouped = df.where(F.col(input_col).isNotNull()).groupBy(
            F.col(input_col).alias("value")
        )
        counts_df = grouped.agg((F.sum(weight) if weight else F.count("*")).alias("n"))
        return cls(rank_rows(counts_df, [F.desc("n"), "value"], "index"))

    def encode(
        self, df: DataFrame, input_col: str, output_col: str, recount: bool = False
    ) -> DataFrame:
        """Map values to their indices in ``output_col``. Unseen values map to null."""
        return self._translate(
            df, F.col(input_col), ("value", "index"), output_col, recount
        )

    def decode(
        self, df: DataFrame, input_col: str, output_col: str, recount: bool = False
    ) -> DataFrame:
        """Map indices back to their values in ``output_col``. Unknown indices map to null."""
        return self._translate(
            df, F.col(input_col).cast("long"), ("index", "value"), output_col, recount
        )

    @cached_property
    def _n_bytes(self) -> int:
        return measure_table_bytes(self.table.select("value", "index"))

    def _translate(
        self,
        df: DataFrame,
        join_key: Column,
        mapping_cols: tuple[str, str],
        output_col: str,
        recount: bool,
    ) -> DataFrame:
        mapping_df = self.table.select(*mapping_cols, "n").toDF("_from", "_to", "n")
        lookup = LookupTable(mapping_df.drop("n"), ["_from"], self._n_bytes)
        joined_df = lookup.attach(
            df.withColumn("_from", join_key), True, None if recount else mapping_df
        )
        return joined_df.withColumn(output_col, F.col("_to")).drop("_from", "_to")

    def save(self, path: str) -> None:
        self.table.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(spark.read.parquet(path))
