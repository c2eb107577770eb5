"""Recommend the top unrated items for each user from saved factors."""

from tabmill.jobs.command import batch_parser, deliver, start_session
from tabmill.models.als import FactorModel
from tabmill.models.top_items import top_unrated_items
from tabmill.plans.ratings import (
    N_RECOMMENDATIONS,
    fit_recommender,
    filter_valid_ratings,
)


def main(argv: list[str] | None = None) -> None:
    parser = batch_parser(__doc__, "ratings as Parquet")
    parser.add_argument("--model", required=True, help="folder of the stored factors")
    parser.add_argument(
        "--fit", action="store_true", help="learn new factors from the input first"
    )
    parser.add_argument(
        "--top", type=int, default=N_RECOMMENDATIONS, help="items per user"
    )
    args = parser.parse_args(argv)
    spark = start_session("recommendations")
    ratings = filter_valid_ratings(spark.read.parquet(args.input))
    if args.fit:
        fit_recommender(ratings).save(args.model)
    recommendations = top_unrated_items(
        FactorModel.load(spark, args.model), ratings, args.top
    )
    deliver("recommendations", recommendations, args.output)


if __name__ == "__main__":
    main()
