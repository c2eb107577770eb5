"""Spark configuration overrides scoped to individual pipeline steps."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Unless this limit is disabled, Spark checks the Arrow batch size after every row, which costs
# several times as much as processing a narrow row. The row count limit still bounds these batches.
NARROW_ROW_ARROW_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}

# For rows with large arrays, batches that fit in pooled buffers halve executor memory usage.
WIDE_ROW_ARROW_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}

# By default, shuffle files are only deleted once their plan is garbage collected.
EAGER_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Keep streaming state on executor disks instead of the JVM heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}

# Every micro-batch commits one state store per partition, so use few partitions for small state.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "8"}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit.

    The overrides apply to actions run inside the block. A streaming query started inside the
    block keeps them for its entire lifetime.
    """
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
