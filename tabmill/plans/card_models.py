"""Credit card default prediction with a decision tree, a random forest and naive Bayes."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.catalog import query
from tabmill.functions.vectors import to_array
from tabmill.models.bayes import BayesModel
from tabmill.models.fitting import run_concurrently
from tabmill.models.trees import TrainingSet, TreeModel, training_set
from tabmill.models.tuning import tree_depth_sweep
from tabmill.operators.copies import materialize_with_row_hash
from tabmill.operators.evaluation import (
    compute_confusion_matrix,
    compute_threshold_curve,
)
from tabmill.operators.projection import stack
from tabmill.operators.splitting import (
    DEFAULT_SEED,
    filter_test_rows,
    assign_split,
    filter_train_rows,
)
from tabmill.plans import cards
from tabmill.plans.card_segments import Segmentation
from tabmill.plans.cards import FEATURES
from tabmill.storage import new_scratch_path, store

# Model hyperparameters and the fraction of rows used for training.
TREE_DEPTH = 6
FOREST_TREES = 5
FOREST_DEPTH = 5
TRAIN_SHARE = 0.7

CANDIDATE_DEPTHS = (2, 4, 6, 8)
N_FOLDS = 3


@dataclass(frozen=True)
class CreditDefaultDataset:
    """Labelled accounts, identified by ``key``, with train/test splits for the three models.

    The tree and the forest share ``split``. Naive Bayes uses an independent ``bayes_split``.
    """

    rows: DataFrame
    key: str

    @classmethod
    def of(
        cls,
        accounts: DataFrame,
        train_share: float = TRAIN_SHARE,
        key: str | None = None,
    ) -> Self:
        """Label and split the accounts, using a row hash as the key if no ``key`` is given."""
        if key is None:
            key = "example_id"
            labelled = materialize_with_row_hash(
                cards.to_labelled_examples(accounts, "custid"), key
            )
        else:
            labelled = cards.to_labelled_examples(accounts, key, "custid")
        splits = {
            "split": assign_split([key], train_share),
            "bayes_split": assign_split([key], train_share, DEFAULT_SEED + 1),
        }
        return cls(labelled.withColumns(splits), key)

    def tree_training_set(self) -> AbstractContextManager[TrainingSet]:
        return training_set(filter_train_rows(self.rows), FEATURES, [self.key])

    def fit_tree(self) -> TreeModel:
        with self.tree_training_set() as train_set:
            return train_set.fit_tree(TREE_DEPTH)

    def fit_forest(self) -> TreeModel:
        with self.tree_training_set() as train_set:
            return train_set.fit_forest(FOREST_TREES, FOREST_DEPTH)

    def fit_bayes(self) -> BayesModel:
        return BayesModel.fit(filter_train_rows(self.rows, "bayes_split"), FEATURES)

    def tree_predictions(self) -> DataFrame:
        scored = self.fit_tree().predict(
            self.rows, probability="probability", leaf="leaf_id"
        )
        return self._present(scored, "split", ["leaf_id", "probability", "prediction"])

    def forest_predictions(self) -> DataFrame:
        scored = self.fit_forest().predict(self.rows, probability="probability")
        return self._present(scored, "split", ["probability", "prediction"])

    def bayes_predictions(self) -> DataFrame:
        scored = self.rows.withColumn("prediction", self.fit_bayes().prediction())
        return self._present(scored, "bayes_split", ["prediction"])

    @staticmethod
    def _present(
        scored: DataFrame, split_col: str, output_cols: Sequence[str]
    ) -> DataFrame:
        features = to_array(FEATURES).alias("features")
        return scored.select(
            "custid", "label", features, F.col(split_col).alias("split"), *output_cols
        )

    def all_predictions(self) -> DataFrame:
        """Fit all models and add ``tree_prediction``, ``forest_prediction`` and ``bayes_prediction``."""
        with self.tree_training_set() as train_set:
            fit_tasks = [
                partial(train_set.fit_tree, TREE_DEPTH),
                partial(train_set.fit_forest, FOREST_TREES, FOREST_DEPTH),
                self.fit_bayes,
            ]
            tree, forest, bayes = run_concurrently(self.rows.sparkSession, fit_tasks)
        scored = forest.predict(
            tree.predict(self.rows, "tree_prediction"), "forest_prediction"
        )
        return scored.withColumn("bayes_prediction", bayes.prediction())


def compare_models(all_predictions: DataFrame) -> DataFrame:
    """Compute each model's confusion matrix and accuracy on its own test set in a single scan."""
    split_cols = {"tree": "split", "forest": "split", "bayes": "bayes_split"}
    model_outputs = {
        model: {"split": F.col(split_col), "prediction": F.col(f"{model}_prediction")}
        for model, split_col in split_cols.items()
    }
    unpivoted = all_predictions.select("label", stack("model", model_outputs))
    return compute_confusion_matrix(filter_test_rows(unpivoted), by=["model"])


@dataclass(frozen=True)
class CreditDefaultStudy:
    """Default rates, predictions from three models and demographic segments for ingested accounts."""

    accounts: DataFrame
    scored: DataFrame
    segments: Segmentation

    @classmethod
    def fit(cls, accounts: DataFrame, train_share: float = TRAIN_SHARE) -> Self:
        """Fit the models and segments. Materialize the parsed accounts, as they are read many times."""
        dataset = CreditDefaultDataset.of(accounts, train_share, key="line_id")
        fit_tasks = [dataset.all_predictions, partial(Segmentation.fit, dataset.rows)]
        return cls(accounts, *run_concurrently(accounts.sparkSession, fit_tasks))

    def predictions(self) -> DataFrame:
        columns = [
            "line_id",
            "custid",
            "label",
            "split",
            "tree_prediction",
            "forest_prediction",
        ]
        columns += ["bayes_split", "bayes_prediction"]
        return self.segments.assign(self.scored, *columns).select(
            *columns, "cluster_id"
        )

    def reports(self) -> dict[str, DataFrame]:
        return {
            "rates_by_sex": cards.rates_by_sex(self.accounts),
            "rates_by_marriage_education": cards.rates_by_marriage_education(
                self.accounts
            ),
            "rates_by_pay_delay": cards.rates_by_pay_delay(self.accounts),
            "confusion": compare_models(self.scored),
        }


def train_and_save_forest(accounts: DataFrame, model_path: str) -> None:
    """Train the forest on all accounts and save it to a new directory."""
    forest = CreditDefaultDataset.of(accounts, train_share=1.0).fit_forest()
    forest.save(accounts.sparkSession, model_path)


def score_delivery(
    lines: DataFrame, model_path: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse raw card lines and score the accounts with a saved tree or forest."""
    model = TreeModel.load(lines.sparkSession, model_path)
    accounts = cards.filter_scorable_accounts(
        cards.parse_accounts(lines, keep), "line_id", *keep, "custid"
    )
    scored = model.predict(accounts, probability="probability")
    return scored.select("line_id", *keep, "custid", "probability", "prediction")


def compute_delivery_threshold_curve(lines: DataFrame, model_path: str) -> DataFrame:
    """Evaluate a saved model with `compute_threshold_curve` on the card lines that have a label."""
    model = TreeModel.load(lines.sparkSession, model_path)
    examples = cards.to_labelled_examples(cards.parse_accounts(lines))
    return compute_threshold_curve(
        model.predict(examples, probability="probability"), "probability"
    )


def fit_bayes_on_all(accounts: DataFrame) -> BayesModel:
    return BayesModel.fit(cards.to_labelled_examples(accounts), FEATURES)


def _load_dataset(
    spark: SparkSession, data_dir: str, train_share: float = TRAIN_SHARE
) -> CreditDefaultDataset:
    return CreditDefaultDataset.of(cards.known_accounts(spark, data_dir), train_share)


@query
def card_default_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three default predictions and a demographic segment for each valid card line."""
    return CreditDefaultStudy.fit(
        store(cards.card_csv_ingest(spark, data_dir))
    ).predictions()


@query
def default_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's leaf, default probability and prediction from a decision tree."""
    return _load_dataset(spark, data_dir).tree_predictions()


@query
def default_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict default and its probability with a forest, using the tree's train/test split."""
    return _load_dataset(spark, data_dir).forest_predictions()


@query
def default_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict default for each account with naive Bayes."""
    return _load_dataset(spark, data_dir).bayes_predictions()


@query
def default_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the held-out confusion matrix and accuracy of the three models."""
    return compare_models(_load_dataset(spark, data_dir).all_predictions())


@query
def default_tree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a decision tree on all accounts and return its size and feature importances."""
    return (
        _load_dataset(spark, data_dir, train_share=1.0)
        .fit_tree()
        .summary(spark)
        .drop("rank")
    )


@query
def default_forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by normalized impurity decrease in the credit default forest."""
    summary = _load_dataset(spark, data_dir).fit_forest().summary(spark)
    return summary.select("rank", "feature", "importance")


@query
def default_tree_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the tree depth with three-fold cross-validation."""
    with _load_dataset(
        spark, data_dir, train_share=1.0
    ).tree_training_set() as train_set:
        return tree_depth_sweep(train_set, CANDIDATE_DEPTHS, N_FOLDS)


def _prepare_forest_model(spark: SparkSession, data_dir: str) -> str:
    model_path = new_scratch_path(spark, "default-forest")
    train_and_save_forest(cards.known_accounts(spark, data_dir), model_path)
    return model_path


@query
def default_forest_delivery_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest on all known accounts, save it and use it to score the incoming lines."""
    return score_delivery(
        cards.card_lines(spark, data_dir), _prepare_forest_model(spark, data_dir)
    )


@query
def default_cutoff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the forest's true and false positives on the incoming lines at each threshold."""
    return compute_delivery_threshold_curve(
        cards.card_lines(spark, data_dir), _prepare_forest_model(spark, data_dir)
    )


@query
def default_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train naive Bayes on all accounts and return its priors and feature weights."""
    return fit_bayes_on_all(cards.known_accounts(spark, data_dir)).parameters(spark)


@query
def default_bayes_delivery_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train naive Bayes on known accounts and compute its confusion matrix on incoming ones."""
    model = fit_bayes_on_all(cards.known_accounts(spark, data_dir))
    test_examples = cards.to_labelled_examples(cards.card_csv_ingest(spark, data_dir))
    return compute_confusion_matrix(
        test_examples.withColumn("prediction", model.prediction())
    )
