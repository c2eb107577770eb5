"""Update default rates or score default risk from a stream of credit card records."""

from tabmill.jobs.command import deliver, publish_reports, start_session, stream_parser
from tabmill.plans.cards import with_numeric_sex
from tabmill.sources.lines import stream_lines
from tabmill.sources.tables import stream_files
from tabmill.streaming import cards
from tabmill.streaming.folder import StreamFolder


def main(argv: list[str] | None = None) -> None:
    parser = stream_parser(__doc__, "card lines (in Parquet: line_id, raw_line)")
    parser.add_argument("--task", choices=("rates", "scores"), required=True)
    parser.add_argument(
        "--train", help="Parquet table of known accounts, for the scores"
    )
    args = parser.parse_args(argv)
    if args.task == "scores" and not args.train:
        parser.error("--task scores needs --train")

    spark = start_session(f"card-{args.task}")
    if args.format == "text":
        lines = stream_lines(spark, args.input, args.files_per_batch)
    else:
        lines = stream_files(spark, args.input, cards.LINE_SCHEMA, args.files_per_batch)
    job_dir = StreamFolder(spark, args.output, args.interval)
    if args.task == "rates":
        cards.start_default_rates(lines, job_dir).awaitTermination()
        publish_reports({"rates": cards.read_default_rates(job_dir)}, None)
    else:
        accounts = with_numeric_sex(spark.read.parquet(args.train))
        cards.start_default_scoring(lines, accounts, job_dir).awaitTermination()
        deliver("scores", cards.read_default_scores(job_dir), None)


if __name__ == "__main__":
    main()
