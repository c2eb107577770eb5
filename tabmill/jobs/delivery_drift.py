"""Measure feature drift in each incoming card file against the baseline accounts."""

from tabmill.jobs.command import batch_parser, deliver, start_session
from tabmill.plans.cards import delivery_drift, with_numeric_sex
from tabmill.sources.lines import read_lines


def main(argv: list[str] | None = None) -> None:
    parser = batch_parser(__doc__, "card holders as CSV with 25 columns")
    parser.add_argument(
        "--baseline", required=True, help="Parquet table of known accounts"
    )
    args = parser.parse_args(argv)
    spark = start_session("delivery-drift")
    accounts = with_numeric_sex(spark.read.parquet(args.baseline))
    drift = delivery_drift(accounts, read_lines(spark, args.input), "file_path")
    deliver("drift", drift, args.output)


if __name__ == "__main__":
    main()
