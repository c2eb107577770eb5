"""Linear regression of miles per gallon (MPG) on fuel economy test records."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.catalog import query
from tabmill.functions.numbers import parse_double
from tabmill.functions.recode import impute, recode
from tabmill.functions.text import lower_case
from tabmill.models.linear import (
    LinearModel,
    fit_by_group,
    fit_overall,
    leave_one_group_out,
)
from tabmill.operators.correlation import compute_label_correlations
from tabmill.operators.indexing import ValueIndex
from tabmill.operators.projection import select_with_pushdown_barrier
from tabmill.operators.splitting import assign_split, count_split_rows
from tabmill.sources.delimited import CsvLayout, Field
from tabmill.sources.tables import read_table, create_small_df
from tabmill.storage import new_scratch_path

FUEL_CSV = CsvLayout(
    [
        Field("mpg", "double"),
        Field("cylinders", "double"),
        Field("displacement", "double"),
        Field("horsepower", "double"),
        Field("weight", "double"),
        Field("acceleration", "double"),
        Field("modelyear", "double"),
        Field("car_name", header="name"),
    ],
    null_token="?",
)

# Model settings: label, features, fill value for missing horsepower and training fraction.
LABEL = "mpg"
FEATURES = ("cylinders", "hp", "acceleration", "modelyear")
HP_FILL_VALUE = 80.0
TRAIN_SHARE = 0.8

MIN_ROWS_PER_MAKE = 20


def fuel_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``fuel_tests`` table, parsing numeric columns to match the `FUEL_CSV` schema."""
    numeric_cols = [
        field.name for field in FUEL_CSV.fields if field.data_type == "double"
    ]
    records = read_table(spark, data_dir, "fuel_tests")
    return records.withColumns(
        {name: parse_double(F.col(name)) for name in numeric_cols}
    )


def impute_horsepower(records: DataFrame) -> DataFrame:
    """Add ``hp``, the horsepower with nulls imputed, and an ``hp_imputed`` flag."""
    horsepower = F.col("horsepower")
    return records.withColumns(
        {"hp": impute(horsepower, HP_FILL_VALUE), "hp_imputed": horsepower.isNull()}
    )


def select_complete_tests(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the label and features, dropping rows where any is null after imputation."""
    projected = select_with_pushdown_barrier(
        impute_horsepower(records), *extra_cols, LABEL, *FEATURES
    )
    return projected.dropna(subset=[LABEL, *FEATURES])


@dataclass(frozen=True)
class FuelEconomyStudy:
    """A linear regression model of fuel economy, fitted and evaluated on a train/test split."""

    examples: DataFrame
    model: LinearModel

    @classmethod
    def fit(cls, records: DataFrame, train_share: float = TRAIN_SHARE) -> Self:
        split = assign_split(["test_id"], train_share)
        examples = select_complete_tests(records, "test_id").withColumn("split", split)
        return cls(examples, LinearModel.fit(examples, LABEL, FEATURES))

    def predictions(self) -> DataFrame:
        """Return each complete record with its ``prediction`` and the ``r2`` of its split."""
        r2_by_split = {split: score.r2 for split, score in self.model.scores.items()}
        r2 = recode(F.col("split"), r2_by_split, None).cast("double")
        return self.examples.withColumns(
            {"prediction": self.model.prediction(), "r2": r2}
        )

    def scores(self) -> DataFrame:
        rows = [(split, *score) for split, score in self.model.scores.items()]
        schema = "split string, n bigint, rmse double, r2 double"
        return create_small_df(self.examples.sparkSession, rows, schema)

    def coefficients(self) -> DataFrame:
        terms = [
            ("intercept", self.model.intercept),
            *zip(FEATURES, self.model.coefficients),
        ]
        return create_small_df(
            self.examples.sparkSession, terms, "term string, coefficient double"
        )

    def reports(self) -> dict[str, DataFrame]:
        return {
            "row_counts": count_split_rows(self.examples),
            "correlations": compute_label_correlations(
                self.examples, LABEL, [LABEL, *FEATURES]
            ),
            "coefficients": self.coefficients(),
            "scores": self.scores(),
        }


def index_car_names(records: DataFrame, index_path: str) -> DataFrame:
    """Fit, save and reload a car name index, then use it to encode and decode each name."""
    ValueIndex.fit(records, "car_name").save(index_path)
    index = ValueIndex.load(records.sparkSession, index_path)
    encoded = index.encode(
        records.select("test_id", "car_name"), "car_name", "name_index"
    )
    return index.decode(encoded.drop("car_name"), "name_index", "decoded_name")


@query
def mpg_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the records, predict MPG for all of them and evaluate both splits."""
    return FuelEconomyStudy.fit(fuel_tests(spark, data_dir)).predictions()


@query
def mpg_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report RMSE and R-squared on the train and test splits to check for overfitting."""
    return FuelEconomyStudy.fit(fuel_tests(spark, data_dir)).scores()


@query
def fuel_impute_horsepower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records and impute missing horsepower, flagging the imputed rows."""
    records = impute_horsepower(fuel_tests(spark, data_dir))
    return records.select("test_id", LABEL, *FEATURES, "hp_imputed")


@query
def mpg_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate MPG with itself and with each model feature."""
    return compute_label_correlations(
        select_complete_tests(fuel_tests(spark, data_dir)), LABEL, [LABEL, *FEATURES]
    )


@query
def mpg_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all complete records and return the coefficients, intercept and R-squared."""
    return fit_overall(
        select_complete_tests(fuel_tests(spark, data_dir)), LABEL, FEATURES
    )


@query
def mpg_regression_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate model for each make, taken from the first word of the car name."""
    make = lower_case(F.substring_index(F.ltrim("car_name"), " ", 1))
    records = fuel_tests(spark, data_dir).withColumn("make", make)
    records_with_make = select_complete_tests(records, "make").where(
        ~F.col("make").isin("", "?")
    )
    return fit_by_group(records_with_make, LABEL, FEATURES, "make", MIN_ROWS_PER_MAKE)


@query
def mpg_holdout_r2_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model with leave-one-group-out cross-validation by model year."""
    records = select_complete_tests(fuel_tests(spark, data_dir))
    return leave_one_group_out(records, LABEL, FEATURES, "modelyear")


@query
def car_name_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the high-cardinality car names by frequency, then decode the indices to names."""
    records = read_table(spark, data_dir, "fuel_tests")
    return index_car_names(records, new_scratch_path(spark, "car-names"))
