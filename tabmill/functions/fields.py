"""Parse CSV lines stored in a string column.

A field that starts with a double quote is quoted: it may contain separators, and quotes inside it
are escaped by doubling. All other quotes, and all backslashes, are literal. ``from_csv`` cannot be
used here, since it silently repairs malformed quoting and does not report a line's field count.

All regex quantifiers are possessive, so long lines match in linear time without growing the stack.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _field_pattern(separator: str) -> str:
    return rf'(?:"(?:[^"]++|"")*+"|(?!")[^{re.escape(separator)}]*+)'


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def is_blank(line: Column) -> Column:
    """Return true if the line is empty or contains only spaces."""
    return F.trim(line) == ""


def is_well_quoted(line: Column, separator: str) -> Column:
    """Return false if a quoted field is unterminated or has text after its closing quote."""
    pattern = _field_pattern(separator)
    return ~line.contains('"') | line.rlike(
        rf"\A{pattern}(?:{re.escape(separator)}{pattern})*+\z"
    )


def split_fields(line: Column, separator: str) -> Column:
    """Split a well-formed line into unquoted fields. Lines without quotes use a plain split."""
    escaped = re.escape(separator)
    terminated = F.concat(line, F.lit(separator))
    fields = F.regexp_extract_all(
        terminated, F.lit(f"({_field_pattern(separator)}){escaped}"), 1
    )
    unquoted = F.transform(fields, _unquote)
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, escaped))
