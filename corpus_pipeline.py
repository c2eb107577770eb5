"""Build a training mix from raw documents in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the tables
described in `tabmill.llm.queries`. Each stage writes Parquet that the next stage reads, so losing
an executor recomputes at most one stage. All stages except the last preserve the input columns.
See each operator's docstring for how it handles null IDs and text, duplicate rows, extra columns
and empty tables.

    spark-submit corpus_pipeline.py tables/ --output corpus/
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tabmill.jobs.command import start_session
from tabmill.llm.decontamination import drop_leaks
from tabmill.llm.lines import drop_common_lines
from tabmill.llm.mixing import mix_documents
from tabmill.llm.near_duplicates import drop_near_duplicates
from tabmill.llm.queries import load_benchmark_items, fit_quality_classifier
from tabmill.sources.tables import read_table
from tabmill.storage import store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents in ``sf_dir``."""
    return fit_quality_classifier(spark, sf_dir).keep(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line shared by three or more documents in only one. No rows are dropped."""
    return drop_common_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(docs, load_benchmark_items(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target proportion."""
    return mix_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, saving each stage's result under ``output`` if set."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{output}/{name}" if output else None)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the stages' results"
    )
    args = parser.parse_args(argv)
    training_mix = run(start_session("corpus-pipeline"), args.tables, args.output)
    print(f"{training_mix.count()} documents in {args.output}/{STAGES[-1][0]}")


if __name__ == "__main__":
    main()
