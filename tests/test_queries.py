"""Schema, robustness and execution plan checks for the built-in queries."""

import re
from configparser import ConfigParser
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tabmill.catalog import all_queries
from tabmill.plans import card_models, cards, embeddings, fuel, messages, uploads
from tests.specifications import REFERENCE_QUERIES
from tests.support import get_query_plan

# HotSpot does not JIT-compile larger methods, and interpreting them is many times slower.
MAX_COMPILED_METHOD_BYTES = 8000

# Reports with a fixed row count. All other queries return no rows for empty input tables.
FIXED_ROW_COUNTS = {
    "campaign_correlations": 10,
    "campaign_pca_components": 30,
    "car_centers_refined": 4,
    "car_feature_moments": 5,
    "card_correlation_matrix": 552,
    "default_forest_importances": 23,
    "default_tree_depth_sweep": 12,
    "default_tree_summary": 23,
    "input_schema_profile": 67,
    "mpg_correlations": 5,
    "mpg_regression_fit": 1,
    "numeric_cast_audit": 14,
    "rating_holdout_error": 1,
    "sms_vocabulary_size": 3,
    "species_correlations": 4,
    "species_tree_summary": 4,
}


@pytest.fixture(scope="module")
def promised_columns():
    schemas = ConfigParser()
    schemas.read(Path(__file__).with_name("result_schemas.ini"))
    return {
        name: " ".join(columns.split()) for name, columns in schemas["columns"].items()
    }


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of every DataFrame a query checkpoints, collects or writes."""
    captured_plans = []

    def patch_action(cls, action, get_df):
        original_method = getattr(cls, action)

        def wrapper(self, *args, **kwargs):
            captured_plans.append(
                get_df(self)._jdf.queryExecution().executedPlan().toString()
            )
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, wrapper)

    for action in ("checkpoint", "collect", "toArrow"):
        patch_action(DataFrame, action, lambda df: df)
    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    return captured_plans


@pytest.mark.parametrize("name", all_queries())
def test_schema_and_plans_on_empty_tables(
    spark, empty_dir, promised_columns, plans, name
):
    result = all_queries()[name](spark, empty_dir)
    assert ", ".join(map(" ".join, result.dtypes)) == promised_columns[name]
    assert result.toArrow().num_rows == FIXED_ROW_COUNTS.get(name, 0)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
    )


@pytest.mark.parametrize(
    "query", [q for q in all_queries().values() if q not in REFERENCE_QUERIES]
)
def test_model_output_is_finite_on_edge_case_rows(spark, odd_dir, query):
    result = query(spark, odd_dir).toArrow()
    assert result.num_rows > 0
    for column in result.columns:
        values = pc.list_flatten(column) if pa.types.is_list(column.type) else column
        if pa.types.is_floating(values.type):
            assert pc.all(pc.is_finite(values)).as_py()


@pytest.mark.parametrize(
    "query",
    [
        cards.card_csv_ingest,
        cards.card_feature_vectors,
        fuel.mpg_regression_job,
        messages.sms_hashed_tf,
        messages.sms_spam_job,
        messages.sms_tfidf,
        uploads.car_csv_by_header,
        uploads.customer_json_ingest,
    ],
)
def test_row_wise_queries_do_not_shuffle(spark, small_dir, query):
    assert not re.search(r"\bExchange ", get_query_plan(query(spark, small_dir)))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = get_query_plan(cards.default_rate_by_sex(spark, small_dir))
    assert "ReadSchema: struct<sex:string,defaulted:double>" in plan
    assert "EqualTo(feed,sms)" in get_query_plan(
        uploads.sms_csv_headerless(spark, small_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        card_models.card_default_study_job,
        card_models.default_bayes_delivery_confusion,
        card_models.default_forest_delivery_scoring,
        embeddings.embedding_clusters,
        uploads.fuel_csv_typed,
    ],
)
def test_codegen_for_wide_rows_stays_within_jit_limit(
    spark, small_dir, settings, query
):
    settings("spark.sql.adaptive.enabled", "false")
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(query(spark, small_dir), "codegen")
    )
    assert max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES
