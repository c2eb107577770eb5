"""Lowercasing and tokenisation of text columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_case(text: Column) -> Column:
    """Lowercase text using the UNICODE collation, so the executor's locale has no effect."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def tokens_sql(text_column: str) -> str:
    """Return the SQL expression for `tokens`, for ML pipeline stages serialised as text."""
    lowered = (
        f"lower(coalesce(`{text_column}`, '') COLLATE UNICODE) COLLATE UTF8_BINARY"
    )
    return rf"array_remove(split({lowered}, r'\s+'), '')"


def tokens(text_column: str) -> Column:
    """Split on ASCII whitespace into non-empty lowercase tokens. Null yields an empty array."""
    return F.expr(tokens_sql(text_column))


def run_end_positions(sorted_tokens: Column) -> Column:
    """Return the 1-based end position of each run of equal tokens."""

    def run_end_or_zero(token: Column, index: Column) -> Column:
        return F.when(token == F.get(sorted_tokens, index + 1), 0).otherwise(index + 1)

    return F.array_remove(F.transform(sorted_tokens, run_end_or_zero), 0)
