"""JSON Lines parsing for records whose values, including numbers, arrive as strings."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tabmill.functions.numbers import convert
from tabmill.operators.projection import select_with_pushdown_barrier
from tabmill.sources.delimited import Field

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"


def _quote_bare_numbers(line: Column, fields: Sequence[Field]) -> Column:
    """Quote numbers in string fields so that ``from_json`` does not normalize 1.50 to 1.5."""
    names_pattern = "|".join(
        re.escape(field.name) for field in fields if field.data_type == "string"
    )
    return F.regexp_replace(
        line, rf'("(?:{names_pattern})"\s*+:\s*+)({JSON_NUMBER})', '$1"$2"'
    )


def parse_json_lines(
    lines: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``line_id`` and typed top-level fields for each line that is exactly one JSON object.

    Field names are case-sensitive. Fields that are missing or fail type conversion are null.
    ``keep`` lists additional input columns to pass through.
    """
    names = [field.name for field in fields] + ["_seal"]
    schema = ArrayType(StructType([StructField(name, StringType()) for name in names]))
    # from_json ignores trailing content after the first value. To detect it, wrap the line in an
    # array with a sentinel, which is the second element only if the line is one complete value.
    line = F.col("raw_line")
    sentinel = F.xxhash64(line).cast("string")
    suffix = F.concat(F.lit(',{"_seal":"'), sentinel, F.lit('"}]'))
    wrapped_line = F.concat(F.lit("["), _quote_bare_numbers(line, fields), suffix)
    parsed = select_with_pushdown_barrier(
        lines.where(line.rlike(r"\A\s*+\{")),
        "line_id",
        *keep,
        sentinel.alias("seal"),
        F.from_json(wrapped_line, schema, STRICT_JSON).alias("objects"),
    )
    record = F.col("objects")[0]
    return parsed.where("get(objects, 1)._seal = seal").select(
        "line_id",
        *keep,
        *(convert(record[f.name], f.data_type).alias(f.name) for f in fields),
    )
