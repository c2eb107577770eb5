"""Run one corpus operator on a directory of Parquet tables."""

from argparse import ArgumentParser

from tabmill.jobs.command import deliver, start_session
from tabmill.llm import queries

QUERIES = (
    queries.credential_spans,
    queries.source_mix,
    queries.benchmark_leaks,
    queries.near_duplicate_classes,
    queries.pseudonymized_texts,
    queries.language_model_scores,
    queries.page_languages,
    queries.quality_scores,
    queries.document_fingerprints,
    queries.deduplicated_lines,
)


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument("data_dir", help="folder that holds <table>.parquet")
        subparser.add_argument(
            "--output", help="folder in which to store the result under its name"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    name = args.query.__name__
    deliver(name, args.query(start_session(name), args.data_dir), args.output)


if __name__ == "__main__":
    main()
