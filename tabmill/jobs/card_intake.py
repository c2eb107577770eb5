"""Ingest card files into ``accounts`` and write malformed lines to ``quarantine``."""

from tabmill.jobs.command import batch_parser, deliver, publish_reports, start_session
from tabmill.plans.cards import parse_accounts, quarantine_rejects, reject_counts
from tabmill.sources.lines import LINEAGE_COLUMNS, read_lines


def main(argv: list[str] | None = None) -> None:
    parser = batch_parser(
        __doc__, "card holders as CSV with 25 columns", needs_output=True
    )
    args = parser.parse_args(argv)
    lines = read_lines(start_session("card-intake"), args.input)
    deliver("accounts", parse_accounts(lines, keep=LINEAGE_COLUMNS), args.output)
    rejects = quarantine_rejects(lines, f"{args.output}/quarantine")
    publish_reports({"reject_counts": reject_counts(rejects)}, args.output)


if __name__ == "__main__":
    main()
