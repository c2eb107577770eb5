"""Strict CSV parsing: each line is either fully accepted or rejected with a reason.

Spark's ``DROPMALFORMED`` mode only validates the columns left after column pruning, so the same
file can return different rows for different queries. This module always validates every field.
Fields are mapped by position and each line is validated independently, so streaming DataFrames
are also supported.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.functions.fields import is_blank, is_well_quoted, split_fields
from tabmill.functions.numbers import (
    PLAIN_DECIMAL_PATTERN,
    PLAIN_INTEGER_PATTERN,
    convert,
)
from tabmill.operators.projection import (
    select_with_pushdown_barrier,
    with_column_pushdown_barrier,
)
from tabmill.sources.delimited import CsvLayout


def _header_prefix_pattern(layout: CsvLayout) -> str:
    """Return a case-insensitive regex matching the first field of a header line."""
    return f"(?i:{re.escape(layout.fields[0].header_name)})"


def _passes_fast_validation(line: Column, layout: CsvLayout) -> Column:
    """Accept most valid lines with a single regex, so only the rest need per-field validation."""
    separator = re.escape(layout.separator)
    type_patterns = {
        "string": f'[^"{separator}]++',
        "double": PLAIN_DECIMAL_PATTERN,
        "bigint": PLAIN_INTEGER_PATTERN,
    }
    record_pattern = separator.join(
        f"(?:{type_patterns[field.data_type]})?+" for field in layout.fields
    )
    return line.rlike(
        rf"\A(?! *+\z|{_header_prefix_pattern(layout)}){record_pattern}\z"
    )


def _get_field_positions(layout: CsvLayout, data_type: str) -> list[int]:
    return [
        position
        for position, field in enumerate(layout.fields)
        if field.data_type == data_type
    ]


def _first_bad_column(fields: Column, layout: CsvLayout) -> Column:
    """Return the name of the first non-empty field that fails type conversion."""

    def is_invalid(text: Column, position: Column) -> Column:
        is_invalid_double, is_invalid_bigint = (
            position.isin(_get_field_positions(layout, data_type))
            & convert(text, data_type).isNull()
            for data_type in ("double", "bigint")
        )
        return (text != "") & (is_invalid_double | is_invalid_bigint)

    position = F.array_position(F.transform(fields, is_invalid), True).cast("int") - 1
    return F.get(F.lit(layout.names), position)


def _rejection_reason(line: Column, fields: Column, layout: CsvLayout) -> Column:
    """Return the rejection reason for a line, or null if it is valid."""
    return (
        F.when(_passes_fast_validation(line, layout), None)
        .when(is_blank(line), "blank")
        .when(~is_well_quoted(line, layout.separator), "quoting")
        .when(fields[0].rlike(rf"\A{_header_prefix_pattern(layout)}\z"), "header")
        .when(F.size(fields) != len(layout.fields), "field_count")
        .when(_first_bad_column(fields, layout).isNotNull(), "bad_number")
    )


def parse_valid_records(
    lines: DataFrame, layout: CsvLayout, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the valid lines into ``line_id`` and typed fields. Empty fields become null.

    ``keep`` lists additional input columns to pass through.
    """
    line = F.col("raw_line")
    fields = split_fields(line, layout.separator)
    records = lines.where(_rejection_reason(line, fields, layout).isNull()).withColumn(
        "_fields", fields
    )

    # A cast per column would make Spark generate a method too large for the JVM to compile.
    def cast_to_double(text: Column, position: Column) -> Column:
        return F.when(
            position.isin(_get_field_positions(layout, "double")) & (text != ""), text
        ).try_cast("double")

    non_double_columns, select_exprs = [], []
    for position, field in enumerate(layout.fields):
        if field.data_type == "double":
            select_exprs.append(f"get(_doubles, {position}) AS `{field.name}`")
        else:
            value = F.expr(f"nullif(_fields[{position}], '')").try_cast(field.data_type)
            non_double_columns.append(value.alias(field.name))
            select_exprs.append(f"`{field.name}`")
    doubles = F.transform("_fields", cast_to_double).alias("_doubles")
    typed_values = select_with_pushdown_barrier(
        records, "line_id", *keep, doubles, *non_double_columns
    )
    return typed_values.selectExpr("line_id", *keep, *select_exprs)


def get_rejected_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the lines that fail validation, unchanged, with ``reason`` and ``bad_column`` added.

    ``reason`` is the first failed check, in order: ``blank``, ``quoting``, ``header``,
    ``field_count``, ``bad_number``. ``bad_column`` is only set for ``bad_number``.
    """
    line = F.col("raw_line")
    fields = split_fields(line, layout.separator)
    lines_with_reason = with_column_pushdown_barrier(
        lines, "reason", _rejection_reason(line, fields, layout)
    )
    bad_column = F.when(
        F.col("reason") == "bad_number", _first_bad_column(fields, layout)
    )
    return lines_with_reason.where("reason IS NOT NULL").withColumn(
        "bad_column", bad_column
    )
