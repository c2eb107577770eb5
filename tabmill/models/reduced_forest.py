"""A random forest classifier trained on the leading principal components."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from tabmill.models.features import Features
from tabmill.models.pca import PrincipalAxes
from tabmill.models.trees import TreeModel, training_set
from tabmill.operators.indexing import ValueIndex
from tabmill.operators.splitting import assign_split, filter_train_rows
from tabmill.storage import store

# Hyperparameters for PCA, the random forest and the train/test split.
N_COMPONENTS = 3
N_TREES = 5
MAX_DEPTH = 5
TRAIN_FRACTION = 0.7


@dataclass(frozen=True)
class ReducedForest:
    """PCA followed by a random forest.

    ``examples`` holds the key, ``label``, components and ``split`` of the input rows.
    """

    axes: PrincipalAxes
    forest: TreeModel
    examples: DataFrame
    classes: ValueIndex | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        features: Features,
        train_share: float,
        renumber: bool = False,
    ) -> Self:
        """Fit PCA on all rows, since it is unsupervised, and the forest on the training split.

        Labels must be zero-based indices, unless ``renumber`` is set.
        """
        axes = PrincipalAxes.fit(df, features, N_COMPONENTS)
        reduced_df = store(df.select(key, "label", *axes.components()))
        examples_df = reduced_df.withColumn("split", assign_split([key], train_share))
        train_df = filter_train_rows(examples_df)
        label_index = None
        if renumber:
            label_index = ValueIndex.fit(train_df, "label")
            train_df = label_index.encode(train_df, "label", "label")
        with training_set(train_df, axes.component_columns, [key]) as train_set:
            return cls(
                axes, train_set.fit_forest(N_TREES, MAX_DEPTH), examples_df, label_index
            )

    def predictions(self) -> DataFrame:
        predictions_df = self.forest.predict(self.examples)
        if self.classes is None:
            return predictions_df
        return self.classes.decode(
            predictions_df, "prediction", "prediction", recount=True
        )
