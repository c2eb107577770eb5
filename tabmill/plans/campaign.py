"""Bank campaign contacts: predicting offer refusal."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.catalog import query
from tabmill.functions.numbers import parse_double
from tabmill.functions.recode import indicator, one_hot
from tabmill.models.features import FeatureColumns
from tabmill.models.pca import PrincipalAxes
from tabmill.models.reduced_forest import N_COMPONENTS, TRAIN_FRACTION, ReducedForest
from tabmill.operators.correlation import compute_label_correlations
from tabmill.operators.evaluation import compute_confusion_matrix
from tabmill.operators.projection import select_with_pushdown_barrier
from tabmill.operators.splitting import filter_test_rows, count_split_rows
from tabmill.sources.delimited import CsvLayout, Field
from tabmill.sources.tables import read_table

CAMPAIGN_CSV = CsvLayout(
    [
        Field("age"),
        Field("marital"),
        Field("education"),
        Field("in_default", header="default"),
        Field("balance"),
        Field("loan"),
        Field("y"),
        Field("note"),
    ],
    separator=";",
)

# The categories to one-hot encode, and the encoded features in model input order.
MARITAL_STATES = ("single", "married", "divorced")
EDUCATION_LEVELS = ("primary", "secondary", "tertiary")
FEATURES = (
    "age",
    *MARITAL_STATES,
    *(f"edu_{level}" for level in EDUCATION_LEVELS),
    "no_default",
    "no_balance",
    "no_loan",
)


def encode_contacts(contacts: DataFrame) -> DataFrame:
    """Return ``contact_id``, ``outcome`` (1 for a refusal) and the features. Only age can be null."""
    return select_with_pushdown_barrier(
        contacts,
        "contact_id",
        indicator(F.col("y"), "no").alias("outcome"),
        parse_double(F.col("age")).alias("age"),
        *one_hot(F.col("marital"), MARITAL_STATES),
        *one_hot(F.col("education"), EDUCATION_LEVELS, prefix="edu_"),
        indicator(F.col("in_default"), "no").alias("no_default"),
        indicator(F.col("balance"), "no").alias("no_balance"),
        indicator(F.col("loan"), "no").alias("no_loan"),
    )


def _to_labelled_examples(encoded: DataFrame) -> DataFrame:
    return encoded.where("age IS NOT NULL").withColumn(
        "label", F.col("outcome").cast("int")
    )


@dataclass(frozen=True)
class RefusalStudy:
    """A random forest that predicts refusals from three principal components."""

    encoded: DataFrame
    model: ReducedForest

    @classmethod
    def fit(cls, contacts: DataFrame, train_share: float = TRAIN_FRACTION) -> Self:
        encoded = encode_contacts(contacts)
        features = FeatureColumns(FEATURES)
        model = ReducedForest.fit(
            _to_labelled_examples(encoded), "contact_id", features, train_share
        )
        return cls(encoded, model)

    def predictions(self) -> DataFrame:
        return self.model.predictions()

    def rules(self) -> DataFrame:
        """Return the tree nodes, each with the refusal rate of its training samples."""
        nodes = self.model.forest.rules(self.encoded.sparkSession)
        return nodes.select("tree_id", "node_id", "feature", "threshold", "probability")

    def confusion(self) -> DataFrame:
        return compute_confusion_matrix(filter_test_rows(self.predictions()))

    def reports(self) -> dict[str, DataFrame]:
        return {
            "correlations": compute_label_correlations(
                self.encoded, "outcome", FEATURES
            ),
            "components": self.model.axes.loadings(self.encoded.sparkSession),
            "row_counts": count_split_rows(self.model.examples),
            "rules": self.rules(),
            "confusion": self.confusion(),
        }


def _read_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_contacts")


@query
def campaign_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict refusals from three principal components, training on 70% of the contacts."""
    return RefusalStudy.fit(_read_contacts(spark, data_dir)).predictions()


@query
def campaign_forest_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forest's confusion matrix and accuracy on the test set."""
    return RefusalStudy.fit(_read_contacts(spark, data_dir)).confusion()


@query
def campaign_forest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest on all contacts and return its decision rules, one row per node."""
    return RefusalStudy.fit(_read_contacts(spark, data_dir), train_share=1.0).rules()


@query
def campaign_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each contact with one-hot columns and binary flags."""
    return encode_contacts(_read_contacts(spark, data_dir))


@query
def campaign_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate refusal with each feature. A constant feature gives null."""
    return compute_label_correlations(
        campaign_dummies(spark, data_dir), "outcome", FEATURES
    )


@query
def campaign_pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings and explained variance ratios of the three principal components."""
    examples = _to_labelled_examples(campaign_dummies(spark, data_dir))
    return PrincipalAxes.fit(examples, FeatureColumns(FEATURES), N_COMPONENTS).loadings(
        spark
    )


@query
def campaign_pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each contact onto three principal components, with its reconstruction ``residual``."""
    examples = _to_labelled_examples(campaign_dummies(spark, data_dir))
    pca = PrincipalAxes.fit(examples, FeatureColumns(FEATURES), N_COMPONENTS)
    return examples.select(
        "contact_id", *pca.components(), pca.residual().alias("residual")
    )
