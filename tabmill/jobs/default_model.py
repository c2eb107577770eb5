"""Train one credit default model on 70% of the accounts and evaluate it on the rest."""

from tabmill.jobs.command import (
    deliver,
    publish_reports,
    start_session,
    analysis_parser,
)
from tabmill.operators.evaluation import compute_confusion_matrix
from tabmill.operators.splitting import filter_test_rows
from tabmill.plans.card_models import TRAIN_SHARE, CreditDefaultDataset
from tabmill.plans.cards import with_numeric_sex

MODELS = {
    "tree": CreditDefaultDataset.tree_predictions,
    "forest": CreditDefaultDataset.forest_predictions,
    "bayes": CreditDefaultDataset.bayes_predictions,
}


def main(argv: list[str] | None = None) -> None:
    parser = analysis_parser(__doc__, "card accounts as Parquet", TRAIN_SHARE)
    parser.add_argument("--model", choices=MODELS, default="tree")
    args = parser.parse_args(argv)
    accounts = with_numeric_sex(start_session("default-model").read.parquet(args.input))
    predictions = MODELS[args.model](
        CreditDefaultDataset.of(accounts, args.train_share)
    )
    publish_reports(
        {"confusion": compute_confusion_matrix(filter_test_rows(predictions))},
        args.output,
    )
    deliver("predictions", predictions, args.output)


if __name__ == "__main__":
    main()
