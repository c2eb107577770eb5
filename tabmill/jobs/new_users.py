"""Recommend items to new users from their initial ratings and saved factors, without retraining."""

from tabmill.jobs.command import batch_parser, deliver, load_records, start_session
from tabmill.plans.ratings import N_RECOMMENDATIONS, RATING_CSV, recommend_for_new_users


def main(argv: list[str] | None = None) -> None:
    parser = batch_parser(__doc__, "user,item,rating lines without a header")
    parser.add_argument("--model", required=True, help="folder of the stored factors")
    parser.add_argument(
        "--top", type=int, default=N_RECOMMENDATIONS, help="items per user"
    )
    args = parser.parse_args(argv)
    ratings = load_records(start_session("new-users"), args, RATING_CSV, "line_id")
    deliver(
        "scores", recommend_for_new_users(ratings, args.model, args.top), args.output
    )


if __name__ == "__main__":
    main()
