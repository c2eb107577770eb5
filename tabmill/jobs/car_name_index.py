"""Label-encode the car names in fuel tests and write the ``index`` lookup table for decoding."""

from tabmill.jobs.command import (
    batch_parser,
    deliver,
    load_headered_records,
    start_session,
    with_header_option,
)
from tabmill.plans.fuel import FUEL_CSV, index_car_names

REQUIRED_FIELDS = ("car_name",)


def main(argv: list[str] | None = None) -> None:
    parser = batch_parser(__doc__, "fuel tests as CSV with a header", needs_output=True)
    args = with_header_option(parser).parse_args(argv)
    spark = start_session("car-name-index")
    fuel_tests = load_headered_records(
        spark, args, FUEL_CSV, "test_id", REQUIRED_FIELDS
    )
    deliver("encoded", index_car_names(fuel_tests, f"{args.output}/index"), args.output)


if __name__ == "__main__":
    main()
