"""Run a built-in query on a directory of Parquet tables. Without arguments, list the queries."""

from argparse import ArgumentParser

from tabmill.catalog import all_queries
from tabmill.jobs.command import PREVIEW_ROWS, deliver, start_session


def main(argv: list[str] | None = None) -> None:
    queries = all_queries()
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("query", nargs="?", choices=queries, metavar="query")
    parser.add_argument("data_dir", nargs="?", help="folder that holds <table>.parquet")
    parser.add_argument(
        "--output", help="folder in which to store the result under its name"
    )
    parser.add_argument(
        "--show", type=int, default=PREVIEW_ROWS, help="how many rows to print"
    )
    args = parser.parse_args(argv)

    if args.query is None:
        for name, query in queries.items():
            print(f"{name}\n    {query.__doc__.splitlines()[0]}")
    elif args.data_dir is None:
        parser.error("a query needs a data_dir")
    else:
        result = queries[args.query](start_session(args.query), args.data_dir)
        deliver(args.query, result, args.output, args.show)


if __name__ == "__main__":
    main()
