"""Train a naive Bayes spam filter on hashed TF-IDF and evaluate it on held-out messages.

If an output directory is given, the fitted pipeline is saved to its ``model`` subdirectory.
"""

from tabmill.jobs.command import (
    publish_analysis,
    load_records,
    start_session,
    analysis_parser,
)
from tabmill.plans.messages import MESSAGE_CSV, TRAIN_SHARE, SpamStudy


def main(argv: list[str] | None = None) -> None:
    parser = analysis_parser(
        __doc__, "category,message lines without a header", TRAIN_SHARE
    )
    args = parser.parse_args(argv)
    messages = load_records(
        start_session("spam-filter"), args, MESSAGE_CSV, "message_id"
    )
    analysis = SpamStudy.fit(messages, args.train_share)
    publish_analysis(analysis, args.output)
    if args.output:
        analysis.model.save(f"{args.output}/model")


if __name__ == "__main__":
    main()
