"""Write a deterministic train/test split of the ratings."""

from tabmill.jobs.command import batch_parser, publish_reports, start_session
from tabmill.operators.splitting import (
    DEFAULT_SEED,
    split_keyless,
    count_split_rows,
    write_split,
)
from tabmill.plans.ratings import TRAIN_SHARE, filter_valid_ratings


def main(argv: list[str] | None = None) -> None:
    parser = batch_parser(__doc__, "ratings as Parquet", needs_output=True)
    parser.add_argument(
        "--train-share", type=float, default=TRAIN_SHARE, help="the rest is test"
    )
    parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    args = parser.parse_args(argv)
    ratings = filter_valid_ratings(
        start_session("rating-split").read.parquet(args.input)
    )
    split_df = write_split(
        split_keyless(ratings, args.train_share, args.seed), args.output
    )
    publish_reports({"row_counts": count_split_rows(split_df)}, None)


if __name__ == "__main__":
    main()
