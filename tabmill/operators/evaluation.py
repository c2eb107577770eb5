"""Model evaluation metrics, returned as DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmill.operators.ranking import with_running_totals
from tabmill.storage import materialize


def compute_confusion_matrix(
    df: DataFrame,
    label_col: str = "label",
    prediction_col: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``n`` per observed (label, prediction) pair and ``accuracy`` per ``by`` group.

    Rows are counted first, so only the few cells of each matrix are aggregated into an array.
    """
    counts_df = df.groupBy(*by, label_col, prediction_col).agg(F.count("*").alias("n"))
    n_correct = F.when(F.col(label_col) == F.col(prediction_col), F.col("n")).otherwise(
        0
    )
    matrices_df = counts_df.groupBy(*by).agg(
        F.array_sort(F.array_agg(F.struct(label_col, prediction_col, "n"))).alias(
            "cells"
        ),
        (F.sum(n_correct) / F.sum("n")).alias("accuracy"),
    )
    return matrices_df.select(*by, F.inline("cells"), "accuracy")


def compute_threshold_curve(
    df: DataFrame, score_col: str, label_col: str = "label"
) -> DataFrame:
    """Compute ROC and precision-recall metrics using each distinct score as the ``cutoff``.

    Scores at or above the cutoff are predicted positive. Only rows with a non-null score and a
    label of 0 or 1 are included. ``auc`` is the fraction of (positive, negative) pairs ranked
    correctly, with ties counting as half. Undefined ratios are null.
    """
    valid_df = df.where(F.col(label_col).isin(0, 1) & F.col(score_col).isNotNull())
    class_counts = (
        F.count_if(F.col(label_col) == value).alias(f"n_{value}") for value in (0, 1)
    )
    counts_df = materialize(
        valid_df.groupBy(F.col(score_col).alias("cutoff")).agg(*class_counts)
    )
    n_0, n_1 = F.col("n_0"), F.col("n_1")
    cumulative_df = with_running_totals(
        counts_df, [F.desc("cutoff")], {"higher_0": n_0, "higher_1": n_1}
    )
    concordant_pairs = F.sum(n_0 * (F.col("higher_1") + n_1 / 2))
    totals = cumulative_df.agg(F.sum(n_0), F.sum(n_1), concordant_pairs).first()
    negatives, positives, n_concordant = (
        F.lit(total).cast("double") for total in totals
    )
    true_positives = F.col("higher_1") + n_1
    false_positives = F.col("higher_0") + n_0
    return cumulative_df.select(
        "cutoff",
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        (true_positives / (true_positives + false_positives)).alias("precision"),
        F.try_divide(true_positives, positives).alias("recall"),
        F.try_divide(false_positives, negatives).alias("false_positive_rate"),
        F.try_divide(n_concordant, positives * negatives).alias("auc"),
    )


def compute_regression_metrics(
    df: DataFrame,
    label_col: str,
    prediction_col: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute regression metrics over the rows that have a prediction.

    ``n`` counts all rows and ``n_unscored`` those with a null prediction. ``baseline_rmse`` is the
    RMSE of predicting the mean label; ``r2`` compares ``rmse`` with it and is null if the label is
    constant.
    """
    predicted = F.col(prediction_col)
    actual = F.when(predicted.isNotNull(), F.col(label_col))
    mse = F.avg((actual - predicted) * (actual - predicted))
    variance = F.var_pop(actual) * (F.min(actual) < F.max(actual)).cast("double")
    return df.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.count_if(predicted.isNull()).alias("n_unscored"),
        F.sqrt(mse).alias("rmse"),
        F.sqrt(variance).alias("baseline_rmse"),
        (1 - F.try_divide(mse, variance)).alias("r2"),
    )
