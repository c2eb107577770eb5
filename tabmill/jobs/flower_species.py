"""Train a decision tree to classify flower species and evaluate it on held-out samples."""

from tabmill.jobs.command import (
    publish_analysis,
    load_headered_records,
    start_session,
    analysis_parser,
    with_header_option,
)
from tabmill.plans.flowers import FLOWER_CSV, TRAIN_SHARE, SpeciesStudy

REQUIRED_FIELDS = FLOWER_CSV.names


def main(argv: list[str] | None = None) -> None:
    parser = analysis_parser(
        __doc__, "flower samples as CSV with a header", TRAIN_SHARE
    )
    args = with_header_option(parser).parse_args(argv)
    spark = start_session("flower-species")
    samples = load_headered_records(
        spark, args, FLOWER_CSV, "sample_id", REQUIRED_FIELDS
    )
    publish_analysis(SpeciesStudy.fit(samples, args.train_share), args.output)


if __name__ == "__main__":
    main()
