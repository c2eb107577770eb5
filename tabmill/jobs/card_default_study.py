"""Build default rates, three credit default models and demographic segments from raw card files."""

from tabmill.jobs.command import (
    publish_analysis,
    persist_records,
    start_session,
    analysis_parser,
)
from tabmill.plans.card_models import TRAIN_SHARE, CreditDefaultStudy
from tabmill.plans.cards import parse_accounts
from tabmill.sources.lines import LINEAGE_COLUMNS, read_lines


def main(argv: list[str] | None = None) -> None:
    parser = analysis_parser(
        __doc__, "card holders as CSV with 25 columns", TRAIN_SHARE
    )
    args = parser.parse_args(argv)
    lines = read_lines(start_session("card-default-study"), args.input)
    accounts = persist_records(parse_accounts(lines, keep=LINEAGE_COLUMNS), args.output)
    publish_analysis(CreditDefaultStudy.fit(accounts, args.train_share), args.output)


if __name__ == "__main__":
    main()
