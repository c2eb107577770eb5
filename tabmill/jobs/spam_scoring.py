"""Score message files with a saved spam filter, optionally training it first."""

from tabmill.jobs.command import batch_parser, deliver, load_records, start_session
from tabmill.plans.messages import (
    MESSAGE_CSV,
    score_messages,
    train_and_save_spam_filter,
)
from tabmill.sources.delimited import read_csv


def main(argv: list[str] | None = None) -> None:
    parser = batch_parser(__doc__, "category,message lines without a header")
    parser.add_argument("--model", required=True, help="folder of the stored filter")
    parser.add_argument(
        "--train", help="labelled message files to train a new filter on first"
    )
    args = parser.parse_args(argv)
    spark = start_session("spam-scoring")
    if args.train:
        train_and_save_spam_filter(read_csv(spark, args.train, MESSAGE_CSV), args.model)
    messages = load_records(spark, args, MESSAGE_CSV, "line_id")
    scores = score_messages(messages.select("line_id", *MESSAGE_CSV.names), args.model)
    deliver("scores", scores, args.output)


if __name__ == "__main__":
    main()
