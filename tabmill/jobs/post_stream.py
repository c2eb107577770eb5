"""Count or score a stream of posts."""

from tabmill.jobs.command import deliver, start_session, stream_parser
from tabmill.plans.sentiment import POST_CSV
from tabmill.sources.delimited import read_csv
from tabmill.sources.lines import stream_lines
from tabmill.sources.tables import stream_files
from tabmill.streaming import posts
from tabmill.streaming.folder import StreamFolder

# Map each task to the functions that start its streaming query and read its current result.
COUNTING_TASKS = {
    "window-counts": (posts.start_window_counts, posts.read_window_counts),
    "hourly-counts": (posts.start_hourly_counts, posts.read_hourly_counts),
}
SCORING_TASKS = {
    "sentiment": (posts.start_sentiment_scoring, posts.read_scored_posts),
    "sentiment-trend": (posts.start_sentiment_trend, posts.read_sentiment_trend),
}


def main(argv: list[str] | None = None) -> None:
    tasks = COUNTING_TASKS | SCORING_TASKS
    parser = stream_parser(__doc__, "posts")
    parser.add_argument("--task", choices=tasks, required=True)
    parser.add_argument(
        "--train", help="labelled posts: Parquet, or sentiment,text lines"
    )
    args = parser.parse_args(argv)
    if (args.task in SCORING_TASKS) != bool(args.train):
        parser.error(f"--train goes with the tasks {' and '.join(SCORING_TASKS)}")

    spark = start_session(f"post-{args.task}")
    if args.format == "text":
        post_stream = posts.lines_to_posts(
            stream_lines(spark, args.input, args.files_per_batch)
        )
        train_dfs = [read_csv(spark, args.train, POST_CSV)] if args.train else []
    else:
        post_stream = stream_files(
            spark, args.input, posts.POST_SCHEMA, args.files_per_batch
        )
        train_dfs = [spark.read.parquet(args.train)] if args.train else []
    job_dir = StreamFolder(spark, args.output, args.interval)
    start_query, read_result = tasks[args.task]
    start_query(post_stream, *train_dfs, job_dir).awaitTermination()
    deliver(args.task, read_result(job_dir), None)


if __name__ == "__main__":
    main()
