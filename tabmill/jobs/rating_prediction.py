"""Train a collaborative filtering model and predict held-out ratings."""

from tabmill.jobs.command import (
    publish_analysis,
    load_records,
    start_session,
    analysis_parser,
)
from tabmill.plans.ratings import RATING_CSV, TRAIN_SHARE, RatingStudy


def main(argv: list[str] | None = None) -> None:
    parser = analysis_parser(
        __doc__, "user,item,rating lines without a header", TRAIN_SHARE
    )
    args = parser.parse_args(argv)
    ratings = load_records(
        start_session("rating-prediction"), args, RATING_CSV, "line_id"
    )
    publish_analysis(RatingStudy.fit(ratings, args.train_share), args.output)


if __name__ == "__main__":
    main()
