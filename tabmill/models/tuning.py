"""Decision tree depth tuning with k-fold cross-validation."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmill.models.fitting import run_concurrently
from tabmill.models.trees import TrainingSet, TreeModel
from tabmill.operators.splitting import TEST, TRAIN, assign_fold
from tabmill.sources.tables import create_small_df

_SWEEP_SCHEMA = (
    "max_depth int, fold int, n_rows bigint, n_test bigint, "
    "train_accuracy double, test_accuracy double, is_best boolean"
)


@dataclass
class _FoldScore:
    """Row counts by split, and correct prediction counts by split and depth."""

    rows: Counter[str] = field(default_factory=Counter)
    hits: Counter[tuple[str, int]] = field(default_factory=Counter)

    def accuracy(self, split: str, depth: int) -> float | None:
        return self.hits[split, depth] / self.rows[split] if self.rows[split] else None

    def exact_test_accuracy(self, depth: int) -> Fraction:
        """Return test accuracy as a Fraction so ties do not depend on fold summation order."""
        return Fraction(self.hits[TEST, depth], self.rows[TEST] or 1)


def _score_depths_on_fold(
    tree: TreeModel, df: DataFrame, depths: Sequence[int]
) -> _FoldScore:
    """Score all depths from per-leaf label counts, using leaf ancestors for shallower trees."""
    predictions = {node.node_id: node.prediction for node in tree.nodes}
    leaves = [node for node in tree.nodes if node.feature is None]
    leaf_counts_df = (
        tree.predict(df, leaf="leaf").groupBy("split", "leaf", "label").count()
    )
    score = _FoldScore()
    for split, leaf_index, label, n in leaf_counts_df.collect():
        score.rows[split] += n
        if leaves:
            leaf = leaves[leaf_index]
            for depth in depths:
                ancestor_id = leaf.node_id >> max(leaf.depth - depth, 0)
                score.hits[split, depth] += n * (predictions[ancestor_id] == label)
    return score


def tree_depth_sweep(
    dataset: TrainingSet, depths: Sequence[int], n_folds: int
) -> DataFrame:
    """Return train and test accuracy per ``max_depth`` and ``fold``.

    ``is_best`` marks the depth with the highest mean test accuracy, preferring the smaller on ties.
    Truncating a greedy tree is equivalent to fitting a shallower one, so each fold is fitted and
    scored only once, at the maximum depth.
    """

    def evaluate_fold(fold: int) -> _FoldScore:
        is_held_out = assign_fold(dataset.identity, n_folds) == fold
        tree = dataset.where(~is_held_out).fit_tree(max(depths))
        split = F.when(is_held_out, TEST).otherwise(TRAIN)
        return _score_depths_on_fold(
            tree, dataset.rows.withColumn("split", split), depths
        )

    spark = dataset.rows.sparkSession
    scores = run_concurrently(
        spark, [partial(evaluate_fold, fold) for fold in range(n_folds)]
    )
    best_depth = max(
        sorted(depths),
        key=lambda d: sum(score.exact_test_accuracy(d) for score in scores),
    )
    rows = []
    for depth in depths:
        for fold, score in enumerate(scores):
            accuracies = [score.accuracy(split, depth) for split in (TRAIN, TEST)]
            row_counts = [score.rows.total(), score.rows[TEST]]
            rows.append((depth, fold, *row_counts, *accuracies, depth == best_depth))
    return create_small_df(spark, rows, _SWEEP_SCHEMA)
