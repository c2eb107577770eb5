"""Flower species classification from four sepal and petal measurements."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.catalog import query
from tabmill.functions.vectors import all_finite
from tabmill.models.fitting import run_concurrently
from tabmill.models.trees import TreeModel, training_set
from tabmill.operators.copies import compute_value_counts
from tabmill.operators.correlation import compute_label_correlations
from tabmill.operators.evaluation import compute_confusion_matrix
from tabmill.operators.indexing import ValueIndex
from tabmill.operators.profiling import get_numeric_columns
from tabmill.operators.splitting import (
    filter_test_rows,
    assign_split,
    filter_train_rows,
)
from tabmill.sources.delimited import CsvLayout, Field
from tabmill.sources.tables import read_table

FLOWER_CSV = CsvLayout(
    [
        Field("sepal_length", "double", header="SepalLength"),
        Field("sepal_width", "double", header="SepalWidth"),
        Field("petal_length", "double", header="PetalLength"),
        Field("petal_width", "double", header="PetalWidth"),
        Field("species"),
    ],
    null_token="?",
)

# Model settings: feature columns, maximum tree depth and training fraction.
MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")
MAX_DEPTH = 6
TRAIN_SHARE = 0.7


def filter_labelled_samples(samples: DataFrame) -> DataFrame:
    """Return samples with a species label. Labels are case- and whitespace-sensitive."""
    return samples.where(~F.col("species").isin("", "?"))


def species_counts(index: ValueIndex) -> DataFrame:
    return index.table.selectExpr("value AS species", "int(index) AS label", "n")


def compute_measurement_correlations(
    labelled: DataFrame, index: ValueIndex
) -> DataFrame:
    measurement_cols = get_numeric_columns(labelled.select(*FLOWER_CSV.names))
    return compute_label_correlations(
        index.encode(labelled, "species", "label"), "label", measurement_cols
    )


def _fit_tree(examples: DataFrame) -> tuple[ValueIndex, TreeModel]:
    """Fit a class index and a decision tree on weighted examples.

    Only species in the training data are indexed, as tree statistics grow with the class count.
    """
    class_index = ValueIndex.fit(examples, "species", weight="weight")
    encoded = class_index.encode(examples, "species", "label")
    key_cols = ["label", *MEASUREMENTS]
    with training_set(encoded, MEASUREMENTS, key_cols, weight="weight") as training:
        return class_index, training.fit_tree(MAX_DEPTH)


@dataclass(frozen=True)
class SpeciesStudy:
    """A decision tree species classifier, fitted and evaluated on a train/test split.

    ``labels`` indexes the species in the full table; ``classes`` indexes those seen in training.
    """

    named: DataFrame
    labels: ValueIndex
    classes: ValueIndex
    tree: TreeModel

    @classmethod
    def fit(cls, samples: DataFrame, train_share: float = TRAIN_SHARE) -> Self:
        """Fit on deduplicated rows weighted by count, since rounded measurements often repeat."""
        labelled = filter_labelled_samples(samples).withColumn(
            "split", assign_split(["sample_id"], train_share)
        )
        weighted_samples = compute_value_counts(
            labelled, ["split", "species", *MEASUREMENTS]
        )
        fit_tasks = [
            partial(ValueIndex.fit, weighted_samples, "species", weight="weight"),
            partial(
                _fit_tree,
                filter_train_rows(weighted_samples).where(all_finite(MEASUREMENTS)),
            ),
        ]
        label_index, (class_index, tree) = run_concurrently(
            samples.sparkSession, fit_tasks
        )
        return cls(labelled, label_index, class_index, tree)

    def _name_predictions(self, df: DataFrame) -> DataFrame:
        return self.classes.decode(df, "prediction", "predicted_species", recount=True)

    def predictions(self) -> DataFrame:
        valid_samples = self.named.where(all_finite(MEASUREMENTS))
        examples = self.labels.encode(valid_samples, "species", "label")
        scored = self._name_predictions(self.tree.predict(examples, leaf="leaf_id"))
        return self.labels.encode(
            scored, "predicted_species", "prediction", recount=True
        ).select(
            "sample_id",
            "species",
            F.col("label").cast("int"),
            "split",
            "leaf_id",
            F.col("prediction").cast("int"),
            "predicted_species",
        )

    def rules(self) -> DataFrame:
        return self._name_predictions(self.tree.rules(self.named.sparkSession)).select(
            "node_id",
            "depth",
            "feature",
            "threshold",
            "n",
            "predicted_species",
            "impurity",
        )

    def summary(self) -> DataFrame:
        return self.tree.summary(self.named.sparkSession)

    def confusion(self) -> DataFrame:
        return compute_confusion_matrix(
            filter_test_rows(self.predictions()), "species", "predicted_species"
        )

    def reports(self) -> dict[str, DataFrame]:
        return {
            "species_counts": species_counts(self.labels),
            "correlations": compute_measurement_correlations(self.named, self.labels),
            "rules": self.rules(),
            "tree_summary": self.summary(),
            "confusion": self.confusion(),
        }


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flower_samples")


@query
def species_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a decision tree on 70% of the samples and predict each sample's species name."""
    return SpeciesStudy.fit(_read_samples(spark, data_dir)).predictions()


@query
def species_tree_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the decision tree's confusion matrix on the test split."""
    return SpeciesStudy.fit(_read_samples(spark, data_dir)).confusion()


@query
def species_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision rules of a tree trained on all samples, one row per node."""
    return SpeciesStudy.fit(_read_samples(spark, data_dir), train_share=1.0).rules()


@query
def species_tree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of a tree trained on all samples and the features it uses."""
    return SpeciesStudy.fit(_read_samples(spark, data_dir), train_share=1.0).summary()


@query
def species_index_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each species with its encoded label and row count."""
    return species_counts(
        ValueIndex.fit(
            filter_labelled_samples(_read_samples(spark, data_dir)), "species"
        )
    )


@query
def species_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the encoded species label with each measurement."""
    labelled = filter_labelled_samples(_read_samples(spark, data_dir))
    return compute_measurement_correlations(
        labelled, ValueIndex.fit(labelled, "species")
    )
