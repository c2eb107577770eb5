"""Test checkpoint directories, caching and scratch storage for intermediate results."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from tabmill.storage import (
    CHECKPOINT_DIR_KEY,
    ScratchSpace,
    cached,
    get_checkpoint_root,
    new_scratch_path,
    store,
)
from tests.support import get_query_plan


def mock_cluster_session(conf):
    """Return a mock YARN session whose SparkContext has no checkpoint directory set."""
    spark_context = Mock(master="yarn")
    spark_context.getCheckpointDir.return_value = None
    return Mock(sparkContext=spark_context, conf=conf)


def test_uses_configured_checkpoint_dir():
    session = mock_cluster_session({CHECKPOINT_DIR_KEY: "/shared/checkpoints"})
    get_checkpoint_root(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("/shared/checkpoints")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_root(mock_cluster_session({}))


def test_scratch_paths_are_unique_and_under_checkpoint_root(spark):
    first_path = new_scratch_path(spark, "a")
    second_path = new_scratch_path(spark, "a")
    assert first_path != second_path
    assert first_path.startswith(get_checkpoint_root(spark))


def test_store_does_not_overwrite_existing_directory(spark, tmp_path):
    stored_df = store(spark.range(3), f"{tmp_path}/table")
    with pytest.raises(AnalysisException, match="already exists"):
        store(spark.range(5), f"{tmp_path}/table")
    assert stored_df.count() == 3


def test_cached_unpersists_on_exception(spark):
    with pytest.raises(ZeroDivisionError), cached(spark.range(3)) as df:
        assert df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory


def test_cleanup_deletes_only_scratch_tables(spark, tmp_path):
    def exists(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    with pytest.raises(ZeroDivisionError), ScratchSpace(spark) as scratch:
        discarded_df = scratch.store(spark.range(3))
        scratch_df = scratch.store(spark.range(4))
        output_df = store(scratch_df, f"{tmp_path}/result")
        scratch.discard(discarded_df)
        assert exists(scratch_df) and not exists(discarded_df)
        with pytest.raises(KeyError):
            scratch.discard(output_df)
        raise ZeroDivisionError
    assert exists(output_df) and not exists(scratch_df)


def test_bucketed_table_aggregates_without_shuffle_and_leaves_no_catalog_entry(spark):
    with ScratchSpace(spark) as scratch:
        counts_df = (
            scratch.store_bucketed(spark.range(20), "id", 4).groupBy("id").count()
        )
        assert "Exchange" not in get_query_plan(counts_df)
        assert len(counts_df.collect()) == 20
        assert not [
            table for table in spark.catalog.listTables() if not table.isTemporary
        ]
