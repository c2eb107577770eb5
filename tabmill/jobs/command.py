"""Shared CLI helpers for argument parsing, Spark session setup and writing results."""

from argparse import ArgumentParser, Namespace
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.sources.delimited import CsvLayout, audit_headers, parse_csv, read_csv
from tabmill.sources.lines import LINEAGE_COLUMNS, read_lines
from tabmill.sources.tables import FILES_PER_BATCH
from tabmill.storage import store

PREVIEW_ROWS = 20
REPORT_ROWS = 400

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


class ModelAnalysis(Protocol):
    """A fitted model that provides per-row predictions and small summary reports."""

    def predictions(self) -> DataFrame: ...

    def reports(self) -> dict[str, DataFrame]: ...


def batch_parser(
    description: str, input_help: str, needs_output: bool = False
) -> ArgumentParser:
    parser = ArgumentParser(description=description)
    parser.add_argument("input", help=f"file, folder or glob of {input_help}")
    parser.add_argument(
        "--output", required=needs_output, help="new folder for the results"
    )
    return parser


def analysis_parser(
    description: str, input_help: str, train_fraction: float
) -> ArgumentParser:
    parser = batch_parser(description, input_help)
    parser.add_argument(
        "--train-share", type=float, default=train_fraction, help="the rest is test"
    )
    return parser


def with_header_option(parser: ArgumentParser) -> ArgumentParser:
    """Add the ``--by-position`` flag for jobs that call `load_headered_records`."""
    help_text = "take the columns in their usual order, whatever the header says"
    parser.add_argument("--by-position", action="store_true", help=help_text)
    return parser


def stream_parser(description: str, input_help: str) -> ArgumentParser:
    parser = ArgumentParser(description=description)
    parser.add_argument("input", help=f"folder in which files of {input_help} arrive")
    parser.add_argument("--format", choices=("parquet", "text"), default="parquet")
    parser.add_argument(
        "--output", required=True, help="the job's folder; reuse it to resume"
    )
    parser.add_argument(
        "--interval", help="keep running, e.g. '1 minute'; else stop when done"
    )
    parser.add_argument(
        "--files-per-batch", type=int, default=FILES_PER_BATCH, help="at most"
    )
    return parser


def start_session(name: str) -> SparkSession:
    """Get or create a Spark session.

    The master and cluster settings come from ``spark-submit`` or ``spark-defaults``.
    """
    builder = SparkSession.builder.appName(f"tabmill-{name}")
    return builder.config(map=SESSION_SETTINGS).getOrCreate()


def persist_records(records: DataFrame, output_dir: str | None) -> DataFrame:
    """Materialise the records so the input is parsed only once.

    ``<output_dir>/records`` maps each key back to its source file and line.
    """
    return store(records, f"{output_dir}/records" if output_dir else None)


def load_records(
    spark: SparkSession, args: Namespace, layout: CsvLayout, id_col: str
) -> DataFrame:
    records = read_csv(spark, args.input, layout)
    return persist_records(records.withColumnRenamed("line_id", id_col), args.output)


def report_headers(
    lines: DataFrame, layout: CsvLayout, output_dir: str | None
) -> set[str]:
    """Report unreadable or mismatched ``headers`` and return the fields missing from every file."""
    audit = store(audit_headers(lines, layout, keep=["file_path"]))
    header_issues = audit.where("NOT is_readable OR size(missing) + size(surplus) > 0")
    publish_reports({"headers": header_issues}, output_dir)
    checks = (F.array_contains("missing", field.header_name) for field in layout.fields)
    missing = audit.agg(
        *(F.bool_and(F.coalesce(check, F.lit(True))) for check in checks)
    ).first()
    return {name for name, is_missing in zip(layout.names, missing) if is_missing}


def load_headered_records(
    spark: SparkSession,
    args: Namespace,
    layout: CsvLayout,
    id_col: str,
    required: Sequence[str],
) -> DataFrame:
    """Like `load_records`, but report header issues and raise if no file has a required field."""
    layout = replace(layout, accept_own_names=True, by_position=args.by_position)
    lines = read_lines(spark, args.input)
    missing = report_headers(lines, layout, args.output) & set(required)
    if missing and not args.by_position:
        names = ", ".join(
            field.header_name for field in layout.fields if field.name in missing
        )
        raise ValueError(
            f"no file in {args.input} has the columns {names}; see --by-position"
        )
    records = parse_csv(lines, layout, keep=LINEAGE_COLUMNS)
    return persist_records(records.withColumnRenamed("line_id", id_col), args.output)


def _store_if_output(name: str, df: DataFrame, output_dir: str | None) -> DataFrame:
    return store(df, f"{output_dir}/{name}") if output_dir else df


def deliver(
    name: str, df: DataFrame, output_dir: str | None, n_rows: int = PREVIEW_ROWS
) -> None:
    """Print a preview of ``df`` and, if ``output_dir`` is set, write all rows there as Parquet."""
    print(name)
    _store_if_output(name, df, output_dir).show(n_rows, truncate=60)


def publish_reports(reports: Mapping[str, DataFrame], output_dir: str | None) -> None:
    """Like `deliver`, but for small report tables, which are printed in sorted order."""
    for name, report in reports.items():
        print(name)
        _store_if_output(name, report, output_dir).orderBy(*report.columns).show(
            REPORT_ROWS, truncate=False
        )


def publish_analysis(analysis: ModelAnalysis, output_dir: str | None) -> None:
    publish_reports(analysis.reports(), output_dir)
    deliver("predictions", analysis.predictions(), output_dir)
