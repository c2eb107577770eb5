import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tabmill.jobs.command import SESSION_SETTINGS
from tabmill.sources.tables import create_small_df
from tests import variants

pytest.register_assert_rewrite("tests.support")

# The tests run thousands of short jobs, for which the JVM's optimising compiler never pays off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tabmill-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.driver.memory", "2g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        # Use a non-UTC zone to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_dir(name):
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def data_dir():
    return _get_sample_dir(os.environ.get("TEST_DATA_SET", "sf0.01"))


@pytest.fixture(scope="session")
def small_dir():
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    return variants.create_dataset_variant(
        small_dir, tmp_path_factory.mktemp("odd"), variants.with_odd_rows
    )


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory):
    return variants.create_dataset_variant(
        small_dir, tmp_path_factory.mktemp("empty"), variants.without_rows
    )


@pytest.fixture
def table(spark):
    """Return a factory that builds a multi-partition DataFrame from a schema and rows."""
    return lambda schema, rows: create_small_df(spark, rows, schema).repartition(3)


@pytest.fixture
def settings(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["broadcast", "shuffle"])
def join_strategy(request, settings):
    """Run a test twice: once with broadcast joins and once with salted shuffle joins."""
    if request.param == "shuffle":
        settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    return request.param
