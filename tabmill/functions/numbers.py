"""Strict numeric parsing that returns null for invalid input.

A plain cast is too permissive for data files: it also accepts ``NaN``, ``Infinity``, ``1d`` and hex
floats, and in ANSI mode a single malformed value fails the job.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
INTEGER_PATTERN = r"[+-]?+\d++"

# Fast path for common formats, which are too short to overflow and need no range check.
PLAIN_DECIMAL_PATTERN = r"-?+\d{1,18}+(?:\.\d++)?+"
PLAIN_INTEGER_PATTERN = r"-?+\d{1,18}+"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+{pattern} *+\z")


def is_finite(value: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def parse_double(text: Column) -> Column:
    """Parse a finite decimal as a double, ignoring surrounding spaces. Return null if invalid."""
    value = text.try_cast("double")
    is_valid = _matches_pattern(text, PLAIN_DECIMAL_PATTERN) | (
        _matches_pattern(text, DECIMAL_PATTERN) & is_finite(value)
    )
    return F.when(is_valid, value)


def parse_bigint(text: Column) -> Column:
    """Parse a signed 64-bit integer, ignoring surrounding spaces. Return null if invalid."""
    return F.when(_matches_pattern(text, INTEGER_PATTERN), text.try_cast("bigint"))


def convert(text: Column, data_type: str) -> Column:
    """Convert a string column to ``string``, ``double`` or ``bigint``."""
    match data_type:
        case "string":
            return text
        case "double":
            return parse_double(text)
        case "bigint":
            return parse_bigint(text)
    raise ValueError(f"cannot read text as {data_type}")
