"""Predict campaign offer refusals with a random forest on three principal components."""

from tabmill.jobs.command import (
    publish_analysis,
    load_headered_records,
    start_session,
    analysis_parser,
    with_header_option,
)
from tabmill.models.reduced_forest import TRAIN_FRACTION
from tabmill.plans.campaign import CAMPAIGN_CSV, RefusalStudy

REQUIRED_FIELDS = ("age", "marital", "education", "in_default", "balance", "loan", "y")


def main(argv: list[str] | None = None) -> None:
    parser = analysis_parser(
        __doc__, "contacts as semicolon CSV with a header", TRAIN_FRACTION
    )
    args = with_header_option(parser).parse_args(argv)
    spark = start_session("campaign-refusals")
    contacts = load_headered_records(
        spark, args, CAMPAIGN_CSV, "contact_id", REQUIRED_FIELDS
    )
    publish_analysis(RefusalStudy.fit(contacts, args.train_share), args.output)


if __name__ == "__main__":
    main()
