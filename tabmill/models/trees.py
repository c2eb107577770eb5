"""MLlib decision trees and random forests (Gini impurity), with rules exposed as DataFrames."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple, Self

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.functions.vectors import to_vector
from tabmill.models.fitting import repartition_deterministically
from tabmill.operators.splitting import DEFAULT_SEED
from tabmill.sources.tables import create_small_df
from tabmill.storage import cached

# Minimum information gain, to avoid splitting on floating-point noise.
MIN_GAIN = 1e-12

_MODEL_KINDS = {
    "tree": DecisionTreeClassificationModel,
    "forest": RandomForestClassificationModel,
}
_DESCRIPTION_SCHEMA = "features array<string>, n_classes int, kind string"
_NODE_SCHEMA = (
    "tree_id int, node_id int, depth int, feature string, threshold double, "
    "n bigint, prediction int, probability double, impurity double"
)
_SUMMARY_SCHEMA = (
    "feature string, importance double, rank int, "
    "depth int, num_nodes int, num_classes int, num_features int"
)


class Node(NamedTuple):
    """A tree node. The root is 1; node k routes values <= ``threshold`` to 2k, others to 2k + 1.

    ``n`` is the number of training rows at the node (after bootstrap sampling, in a forest), and
    ``probability`` is the fraction with label 1. Leaves have no feature or threshold.
    """

    tree_id: int
    node_id: int
    depth: int
    feature: str | None
    threshold: float | None
    n: int
    prediction: int
    probability: float
    impurity: float


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree or forest. With no training rows, ``fitted`` is None and it predicts null."""

    features: Sequence[str]
    n_classes: int
    fitted: DecisionTreeClassificationModel | RandomForestClassificationModel | None

    def predict(
        self,
        df: DataFrame,
        prediction: str = "prediction",
        probability: str | None = None,
        leaf: str | None = None,
    ) -> DataFrame:
        """Add a prediction column, plus probability and leaf columns if their names are given.

        ``probability`` holds the probability of label 1. ``leaf`` holds the zero-based leaf index
        of a single tree, counted left to right.
        """
        outputs = {
            prediction: (F.col("_prediction"), "int"),
            probability: (vector_to_array(F.col("_probabilities"))[1], "double"),
            leaf: (F.col("_leaf"), "int"),
        }
        outputs.pop(None, None)
        if self.fitted is None:
            return df.withColumns(
                {name: F.lit(None).cast(dtype) for name, (_, dtype) in outputs.items()}
            )
        scored_df = self.fitted.transform(
            df.withColumn("_features", to_vector(self.features))
        )
        output_cols = (
            value.cast(dtype).alias(name) for name, (value, dtype) in outputs.items()
        )
        return scored_df.select(*df.columns, *output_cols)

    @property
    def _kind(self) -> str | None:
        kinds = (
            kind for kind, cls in _MODEL_KINDS.items() if isinstance(self.fitted, cls)
        )
        return next(kinds, None)

    @property
    def _trees(self) -> list[DecisionTreeClassificationModel]:
        if self._kind == "forest":
            return self.fitted.trees
        return [self.fitted] if self.fitted else []

    @cached_property
    def nodes(self) -> list[Node]:
        """Each tree's nodes in preorder, read from the JVM because PySpark does not expose them."""
        roots = enumerate(tree._call_java("rootNode") for tree in self._trees)
        return [
            node
            for tree_id, root in roots
            for node in self._walk(root, tree_id, node_id=1)
        ]

    def _walk(self, node: JavaObject, tree_id: int, node_id: int) -> Iterator[Node]:
        split = node.split() if node.numDescendants() else None
        impurity_stats = node.impurityStats()
        yield Node(
            tree_id=tree_id,
            node_id=node_id,
            depth=node_id.bit_length() - 1,
            feature=self.features[split.featureIndex()] if split else None,
            threshold=split.threshold() if split else None,
            n=round(impurity_stats.count()),
            prediction=int(node.prediction()),
            probability=impurity_stats.prob(1.0),
            # Recompute impurity because the node reports -1 when no valid split was found.
            impurity=impurity_stats.calculate(),
        )
        if split:
            yield from self._walk(node.leftChild(), tree_id, 2 * node_id)
            yield from self._walk(node.rightChild(), tree_id, 2 * node_id + 1)

    def rules(self, spark: SparkSession) -> DataFrame:
        """Return `nodes` as a DataFrame."""
        return create_small_df(spark, self.nodes, _NODE_SCHEMA)

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return each feature's impurity-based importance and rank, with model size statistics."""
        trees = self._trees
        n_features = len(self.features)
        importances = (
            self.fitted.featureImportances.toArray()
            if self.fitted
            else [0.0] * n_features
        )
        depth = max((tree.depth for tree in trees), default=0)
        model_stats = (
            depth,
            sum(tree.numNodes for tree in trees),
            self.n_classes,
            n_features,
        )
        ranked = sorted(zip(self.features, importances), key=lambda entry: -entry[1])
        rows = [
            (*entry, rank, *model_stats) for rank, entry in enumerate(ranked, start=1)
        ]
        return create_small_df(spark, rows, _SUMMARY_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        if self.fitted is not None:
            self.fitted.save(f"{path}/fitted")
        metadata = (list(self.features), self.n_classes, self._kind)
        create_small_df(spark, [metadata], _DESCRIPTION_SCHEMA).write.parquet(
            f"{path}/description"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        metadata_df = spark.read.schema(_DESCRIPTION_SCHEMA).parquet(
            f"{path}/description"
        )
        features, n_classes, kind = metadata_df.first()
        return cls(
            features,
            n_classes,
            _MODEL_KINDS[kind].load(f"{path}/fitted") if kind else None,
        )


@dataclass(frozen=True)
class TrainingSet:
    """Cached training data that can be reused across tree and forest fits; see `training_set`."""

    rows: DataFrame
    features: Sequence[str]
    identity: Sequence[str]
    n_classes: int
    weight: str | None

    def where(self, condition: Column) -> Self:
        """Filter the training set on its identity columns without repartitioning."""
        subset_df = self.rows.where(condition)
        return replace(
            self, rows=subset_df, n_classes=0 if subset_df.isEmpty() else self.n_classes
        )

    def fit_tree(self, max_depth: int, seed: int = DEFAULT_SEED) -> TreeModel:
        return self._fit(DecisionTreeClassifier(maxDepth=max_depth, seed=seed))

    def fit_forest(
        self, n_trees: int, max_depth: int, seed: int = DEFAULT_SEED
    ) -> TreeModel:
        """Fit a forest using a bootstrap sample per tree and a random feature subset per node."""
        return self._fit(
            RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=seed)
        )

    def _fit(
        self, estimator: DecisionTreeClassifier | RandomForestClassifier
    ) -> TreeModel:
        if self.n_classes == 0:
            return TreeModel(self.features, 0, None)
        estimator.setParams(
            featuresCol="_features",
            labelCol="_label",
            weightCol=self.weight or "",
            predictionCol="_prediction",
            rawPredictionCol="_votes",
            probabilityCol="_probabilities",
            leafCol="_leaf",
            minInfoGain=MIN_GAIN,
        )
        # Setting the class count avoids a scan and MLlib's limit of 100 inferred classes.
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(self.n_classes, 2)}
        }
        label = F.col("label").cast("double").alias("_label", metadata=label_metadata)
        train_df = self.rows.select(
            "*", label, to_vector(self.features).alias("_features")
        )
        return TreeModel(self.features, self.n_classes, estimator.fit(train_df))


@contextmanager
def training_set(
    df: DataFrame,
    features: Sequence[str],
    id_cols: Sequence[str],
    weight: str | None = None,
) -> Iterator[TrainingSet]:
    """Repartition and cache training data for reproducible fits.

    Rows must have finite features and a ``label`` (0, 1, ...). Only exact duplicates may share the
    same ``id_cols`` values. ``weight`` names an optional frequency weight column.
    """
    columns = dict.fromkeys(
        [*id_cols, "label", *features, *([weight] if weight else [])]
    )
    with cached(
        repartition_deterministically(df.select(*columns), id_cols, df.count())
    ) as train_df:
        # This action also populates the cache, so concurrent fits do not each recompute it.
        n_classes = train_df.selectExpr("coalesce(int(max(label)) + 1, 0)").first()[0]
        yield TrainingSet(train_df, features, id_cols, n_classes, weight)
