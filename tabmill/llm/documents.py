"""Column expressions shared by the document operators."""

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: Column | str = "text") -> Column:
    return F.coalesce(column, F.lit(""))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(text: Column) -> Column:
    """Return a 128-bit hash of the text. A 64-bit hash would collide across billions of texts."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def row_key(docs: DataFrame) -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return F.concat_ws(":", docs["doc_id"], F.xxhash64(text_or_empty(docs["text"])))


def in_fold(fold: int, n_folds: int = 5) -> Column:
    """Check if the ID string's CRC-32 modulo ``n_folds`` is ``fold``. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def qualified_columns(docs: DataFrame, text: Column | None = None) -> list[Column]:
    """Return the columns of ``docs``, qualified to avoid ambiguous references after a join.

    If ``text`` is given, it replaces the existing text column and ``n_chars`` is recomputed.
    """
    overrides = (
        {} if text is None else {"text": text, "n_chars": F.length(text).cast("bigint")}
    )
    return [
        (
            overrides[name].alias(name)
            if name in overrides
            else docs[f"`{name.replace('`', '``')}`"]
        )
        for name in docs.columns
    ]


def deduplicate_by(docs: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    """Return each distinct key with one deterministically chosen record in the ``row`` struct.

    Spark drops duplicates within each task before the shuffle, so skewed keys are safe.
    """
    key_cols = (key.alias(name) for name, key in keys.items())
    keyed_rows = docs.select(*key_cols, F.struct(*qualified_columns(docs)).alias("row"))
    metadata = F.col("row").withField("text", F.lit("")).cast("string")
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.xxhash64(metadata))
    )
    return keyed_rows.withColumn("place", row_number).where("place = 1").drop("place")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would re-evaluate it in lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]
