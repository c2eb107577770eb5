"""Fit a linear model of fuel economy and evaluate it on held-out fuel tests."""

from tabmill.jobs.command import (
    publish_analysis,
    load_headered_records,
    start_session,
    analysis_parser,
    with_header_option,
)
from tabmill.plans.fuel import FUEL_CSV, TRAIN_SHARE, FuelEconomyStudy

REQUIRED_FIELDS = ("mpg", "cylinders", "horsepower", "acceleration", "modelyear")


def main(argv: list[str] | None = None) -> None:
    parser = analysis_parser(__doc__, "fuel tests as CSV with a header", TRAIN_SHARE)
    args = with_header_option(parser).parse_args(argv)
    spark = start_session("fuel-economy")
    fuel_tests = load_headered_records(
        spark, args, FUEL_CSV, "test_id", REQUIRED_FIELDS
    )
    publish_analysis(FuelEconomyStudy.fit(fuel_tests, args.train_share), args.output)


if __name__ == "__main__":
    main()
