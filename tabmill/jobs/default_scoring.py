"""Score card files for default risk with a saved random forest, optionally training it first."""

from tabmill.jobs.command import batch_parser, deliver, publish_reports, start_session
from tabmill.plans.card_models import (
    compute_delivery_threshold_curve,
    score_delivery,
    train_and_save_forest,
)
from tabmill.plans.cards import with_numeric_sex
from tabmill.sources.lines import LINEAGE_COLUMNS, read_lines


def main(argv: list[str] | None = None) -> None:
    parser = batch_parser(__doc__, "card holders as CSV with 25 columns")
    parser.add_argument("--model", required=True, help="folder of the stored forest")
    parser.add_argument(
        "--train", help="Parquet accounts to train a new forest on first"
    )
    args = parser.parse_args(argv)
    spark = start_session("default-scoring")
    if args.train:
        train_and_save_forest(
            with_numeric_sex(spark.read.parquet(args.train)), args.model
        )
    lines = read_lines(spark, args.input)
    publish_reports(
        {"cutoffs": compute_delivery_threshold_curve(lines, args.model)}, args.output
    )
    deliver(
        "scores", score_delivery(lines, args.model, keep=LINEAGE_COLUMNS), args.output
    )


if __name__ == "__main__":
    main()
