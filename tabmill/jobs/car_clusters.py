"""Cluster cars on five standardised features."""

from tabmill.jobs.command import (
    batch_parser,
    publish_analysis,
    load_headered_records,
    start_session,
    with_header_option,
)
from tabmill.plans.cars import CAR_CSV, N_CLUSTERS, CarClusterStudy

REQUIRED_FIELDS = ("doors", "body", "hp", "rpm", "mpg_city")


def main(argv: list[str] | None = None) -> None:
    parser = batch_parser(__doc__, "car specifications as CSV with a header")
    parser.add_argument(
        "--clusters", type=int, default=N_CLUSTERS, help="default %(default)s"
    )
    args = with_header_option(parser).parse_args(argv)
    spark = start_session("car-clusters")
    cars = load_headered_records(spark, args, CAR_CSV, "car_id", REQUIRED_FIELDS)
    publish_analysis(CarClusterStudy.fit(cars, args.clusters), args.output)


if __name__ == "__main__":
    main()
