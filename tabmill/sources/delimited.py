"""Permissive CSV parsing: invalid values become null, and only unparseable lines are dropped.

Spark's CSV source applies a schema by position and uses one file's header for all files, so a
file with reordered columns is silently misread. This module resolves columns by name from each
file's own header, unless the layout specifies positional mapping.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.functions.fields import is_blank, is_well_quoted, split_fields
from tabmill.functions.numbers import convert
from tabmill.functions.text import lower_case
from tabmill.operators.skew import LookupTable
from tabmill.sources.lines import LINEAGE_COLUMNS, read_lines


@dataclass(frozen=True)
class Field:
    """A column definition. ``header`` is the source column name, if it differs from ``name``."""

    name: str
    data_type: str = "string"
    header: str | None = None

    @property
    def header_name(self) -> str:
        return (self.header or self.name).lower()


@dataclass(frozen=True)
class CsvLayout:
    """A CSV schema and its parsing options.

    Values that are empty or exactly match ``null_token`` are read as null.
    With ``accept_own_names``, a field is matched by ``name`` if its header name is not found.
    With ``by_position``, columns are mapped by position and the header is only checked for
    mismatches.
    """

    fields: Sequence[Field]
    separator: str = ","
    has_header: bool = True
    null_token: str = ""
    accept_own_names: bool = False
    by_position: bool = False

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]


def _filter_parseable_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    line = F.col("raw_line")
    return lines.where(~is_blank(line) & is_well_quoted(line, layout.separator))


def get_header_positions(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Locate the layout's fields in each file's header, skipping headers with invalid quoting.

    Returns ``file_id``, ``header`` (lowercase column names) and ``places`` (zero-based field
    positions, with -1 for a missing field).
    """

    def find_position(field: Field) -> Column:
        position = F.array_position("header", field.header_name)
        if layout.accept_own_names:
            position = F.coalesce(
                F.nullifzero(position), F.array_position("header", field.name)
            )
        return position - 1

    # Deduplicate headers so that one ingested twice does not duplicate records in the join.
    first_lines = lines.where("line_no = 1").groupBy("file_id")
    first_lines = first_lines.agg(F.min_by("raw_line", "line_id").alias("raw_line"))
    header = split_fields(lower_case(F.col("raw_line")), layout.separator).alias(
        "header"
    )
    is_readable = is_well_quoted(F.col("raw_line"), layout.separator)
    headers = first_lines.where(is_readable).select("file_id", header)
    return headers.withColumn(
        "places", F.array(*map(find_position, layout.fields)).cast("array<int>")
    )


def audit_headers(
    lines: DataFrame, layout: CsvLayout, keep: Sequence[str] = ()
) -> DataFrame:
    """Compare each file's header with the layout and count its non-header lines as ``n_lines``.

    ``missing`` lists the fields that will be null and ``surplus`` the columns that are ignored.
    Both are null if the header is unreadable, in which case `parse_csv` skips the file.
    """
    expected_names = F.lit([field.header_name for field in layout.fields])
    is_readable = F.col("header").isNotNull()
    positions = F.col("places")
    matched_names = F.transform(positions, lambda position: F.get("header", position))
    line_counts = lines.groupBy(*keep, "file_id").agg(
        F.count_if(F.col("line_no") != 1).alias("n_lines")
    )
    return line_counts.join(
        get_header_positions(lines, layout), "file_id", "left"
    ).select(
        *keep,
        "file_id",
        "n_lines",
        is_readable.alias("is_readable"),
        F.when(
            is_readable, F.filter(expected_names, lambda _, i: positions[i] < 0)
        ).alias("missing"),
        F.array_except("header", matched_names).alias("surplus"),
    )


def parse_csv(
    lines: DataFrame, layout: CsvLayout, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse a line table into ``line_id``, the typed fields, ``n_fields`` and ``bad_cells``.

    Blank lines, lines with invalid quoting and files with a malformed or missing header are
    dropped. Header names match regardless of case and order. Missing fields are null, extra fields
    are ignored, and ``bad_cells`` counts the values that failed type conversion. ``keep`` lists
    additional input columns to pass through.

    Positional mapping never drops a file. It adds ``header_matches``, which is true if the header
    lists exactly the layout's fields, in order.
    """
    if layout.has_header and layout.by_position:
        positions, keep = range(len(layout.fields)), [*keep, "header_matches"]
        header_matches = (F.col("places") == F.lit(list(positions))) & (
            F.size("header") == len(positions)
        )
        headers = get_header_positions(lines, layout).select(
            "file_id", header_matches.alias("header_matches")
        )
        data_lines = _filter_parseable_lines(lines.where("line_no <> 1"), layout)
        records = (
            LookupTable.of(headers, ["file_id"])
            .attach(data_lines, True)
            .fillna(False, "header_matches")
        )
    elif layout.has_header:
        headers = LookupTable.of(
            get_header_positions(lines, layout).drop("header"), ["file_id"]
        )
        records = headers.attach(
            _filter_parseable_lines(lines.where("line_no <> 1"), layout)
        )
        positions = [F.col("places")[i] for i in range(len(layout.fields))]
    else:
        records, positions = _filter_parseable_lines(lines, layout), range(
            len(layout.fields)
        )

    def get_raw_value(position: Column | int) -> Column:
        text = F.get("_fields", position)
        return F.when(~text.isin("", layout.null_token), text)

    fields = split_fields(F.col("raw_line"), layout.separator)
    raw_values = records.withColumn("_fields", fields).select(
        "line_id",
        *keep,
        F.size("_fields").alias("n_fields"),
        *(
            get_raw_value(position).alias(f"_text_{name}")
            for name, position in zip(layout.names, positions)
        ),
    )
    typed_values = raw_values.withColumns(
        {f.name: convert(F.col(f"_text_{f.name}"), f.data_type) for f in layout.fields}
    )
    cast_failure_exprs = [
        f"int(`_text_{field.name}` IS NOT NULL AND `{field.name}` IS NULL)"
        for field in layout.fields
        if field.data_type != "string"
    ]
    bad_cells = F.expr(" + ".join(cast_failure_exprs) or "0").alias("bad_cells")
    return typed_values.select("line_id", *keep, *layout.names, "n_fields", bad_cells)


def read_csv(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Read the files under ``path`` with `parse_csv`, adding file path and line number columns.

    Headers may also use the layout's output column names, so exported tables can be read back.
    """
    return parse_csv(
        read_lines(spark, path),
        replace(layout, accept_own_names=True),
        keep=LINEAGE_COLUMNS,
    )
