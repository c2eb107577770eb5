"""Ingest one feed into typed ``records`` and report files with unexpected ``headers``."""

from tabmill.jobs.command import batch_parser, deliver, report_headers, start_session
from tabmill.plans.uploads import CUSTOMER_JSON, FEEDS
from tabmill.sources.delimited import parse_csv
from tabmill.sources.json_lines import parse_json_lines
from tabmill.sources.lines import LINEAGE_COLUMNS, read_lines

JSON_FEED = "customer"


def main(argv: list[str] | None = None) -> None:
    parser = batch_parser(__doc__, "CSV files, or JSON lines of customers")
    parser.add_argument("--feed", choices=[*FEEDS, JSON_FEED], required=True)
    args = parser.parse_args(argv)
    lines = read_lines(start_session("file-intake"), args.input)

    if args.feed == JSON_FEED:
        records = parse_json_lines(lines, CUSTOMER_JSON, keep=LINEAGE_COLUMNS)
    else:
        layout = FEEDS[args.feed]
        records = parse_csv(lines, layout, keep=LINEAGE_COLUMNS)
        if layout.has_header:
            report_headers(lines, layout, args.output)
    deliver("records", records, args.output)


if __name__ == "__main__":
    main()
