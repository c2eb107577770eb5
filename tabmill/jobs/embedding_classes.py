"""Classify embeddings with a random forest on their top three principal components."""

from tabmill.jobs.command import publish_analysis, start_session, analysis_parser
from tabmill.models.reduced_forest import TRAIN_FRACTION
from tabmill.plans.embeddings import EmbeddingStudy


def main(argv: list[str] | None = None) -> None:
    parser = analysis_parser(
        __doc__, "vec_id, embedding and label as Parquet", TRAIN_FRACTION
    )
    args = parser.parse_args(argv)
    embeddings = start_session("embedding-classes").read.parquet(args.input)
    publish_analysis(EmbeddingStudy.fit(embeddings, args.train_share), args.output)


if __name__ == "__main__":
    main()
