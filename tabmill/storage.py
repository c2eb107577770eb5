"""Storage for intermediate results that survives executor failures.

All data is written under the shared directory configured in ``spark.checkpoint.dir``.
Cleanup only removes directories that this module created during the current run.
Caller-supplied paths are never deleted or overwritten.
"""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import Self

from py4j.protocol import Py4JNetworkError
from pyspark.sql import DataFrame, SparkSession

from tabmill.settings import EAGER_SHUFFLE_CLEANUP_CONF, session_settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _create_process_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tabmill-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return this application's checkpoint directory.

    Falls back to a temporary directory only in local mode, because executors on a cluster
    cannot read the driver's local disk.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or _create_process_temp_dir())
    return sc.getCheckpointDir()


class _ManagedTempDir:
    """A unique directory under the checkpoint root, removed at interpreter exit at the latest."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.path = f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        atexit.register(self.remove)

    def remove(self) -> None:
        # The JVM may already have shut down when the exit handler runs.
        with suppress(ConnectionError, Py4JNetworkError):
            self._file_system.delete(self._location, True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint root that is cleaned up when this run ends."""
    return _ManagedTempDir(spark, prefix).path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, preserving partitions and their row order."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new directory (default: `new_scratch_path`) and read it back.

    Prefer this to `materialize` for results as large as an input table: the files are several
    times smaller, and downstream reads benefit from column pruning.
    """
    path = path or new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchSpace:
    """Context manager that stores a long job's intermediate tables and deletes them on exit.

    A table's shuffle files are released as soon as the table is written.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, _ManagedTempDir] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        temp_dir = _ManagedTempDir(self._spark, "table")
        with session_settings(self._spark, EAGER_SHUFFLE_CLEANUP_CONF):
            stored_df = store(df, temp_dir.path)
        self._folders[stored_df] = temp_dir
        return stored_df

    def store_bucketed(self, df: DataFrame, key: str, n_buckets: int) -> DataFrame:
        """Store ``df`` bucketed by ``key`` so aggregations and joins on it avoid a shuffle."""
        temp_dir = _ManagedTempDir(self._spark, "table")
        table_name = f"tabmill_{uuid.uuid4().hex}"
        df.write.bucketBy(n_buckets, key).saveAsTable(
            table_name, "parquet", path=temp_dir.path
        )
        bucketed_df = self._spark.table(table_name)
        # The DataFrame retains the bucket spec, and dropping an external table keeps its files.
        self._spark.sql(f"DROP TABLE {table_name}")
        self._folders[bucketed_df] = temp_dir
        return bucketed_df

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables that are no longer needed without waiting for the context to exit."""
        for table in tables:
            temp_dir = self._folders.pop(table)
            temp_dir.remove()
            atexit.unregister(temp_dir.remove)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of an iterative fit. Lost blocks are rebuilt from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
