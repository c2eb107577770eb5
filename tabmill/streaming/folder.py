"""Checkpoint, model and output storage for a streaming job."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabmill.sources.tables import create_small_df

# Compacts rows from multiple batches, tagged with ``batch``, into fewer rows with the same schema.
BatchReducer = Callable[[DataFrame], DataFrame]


def latest_by(*keys: str) -> BatchReducer:
    """Return a reducer for update-mode output that keeps the latest row for each key."""

    def keep_latest(versions: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*versions.columns), "batch").alias("row")
        return versions.groupBy(*keys).agg(latest_row).select("row.*")

    return keep_latest


@dataclass(frozen=True)
class StreamFolder:
    """A single job's directory on shared storage. Restarting with the same path resumes the job.

    With a trigger ``interval`` such as ``"1 minute"`` the job runs until stopped. Without one it
    processes the available data and stops. A job with a batch reducer snapshots its current table
    every ``snapshot_batches`` batches, so reads do not slow down as batches accumulate.
    """

    spark: SparkSession
    path: str
    interval: str | None = None
    snapshot_batches: int = 32

    @property
    def output(self) -> str:
        return f"{self.path}/output"

    def append_rows(self, stream: DataFrame) -> StreamingQuery:
        """Append a stateless stream to the output with Spark's exactly-once file sink."""
        return self._start(
            stream.writeStream.format("parquet").option("path", self.output)
        )

    def store_batches(
        self,
        stream: DataFrame,
        output_mode: str = "append",
        transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
        fold: BatchReducer | None = None,
    ) -> StreamingQuery:
        """Write each micro-batch, after ``transform``, exactly once to ``output/batch=<id>``."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_path = self._batch(batch_id)
            snapshot_path = self._snapshot(batch_id + 1)
            if self._exists(batch_path):
                # A replayed batch must still be evaluated, or the state store would miss its rows.
                batch_df.write.format("noop").mode("append").save()
            else:
                self._publish(batch_path, transform(batch_df).write.parquet)
            if (
                fold
                and (batch_id + 1) % self.snapshot_batches == 0
                and not self._exists(snapshot_path)
            ):
                schema = self.spark.read.parquet(batch_path).schema.toDDL()
                self._file_system.mkdirs(self._hadoop_path(snapshot_path).getParent())
                self._publish(
                    snapshot_path,
                    fold(self._history(schema, batch_id + 1)).write.parquet,
                )

        self._file_system.mkdirs(self._hadoop_path(self.output))
        return self._start(
            stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
        )

    def stored_model(self, train_and_save: Callable[[str], None]) -> str:
        """Return the model path, training only once so scores are consistent across restarts."""
        model_path = f"{self.path}/model"
        if not self._exists(model_path):
            self._publish(model_path, train_and_save)
        return model_path

    def read_rows(self, schema: str) -> DataFrame:
        """Read all output rows."""
        return self.spark.read.schema(schema).parquet(self.output).drop("batch")

    def read_current(self, schema: str, fold: BatchReducer) -> DataFrame:
        """Return the current table by reducing the batch history with ``fold``."""
        return fold(self._history(schema, self._count_batches())).drop("batch")

    def read_last_batch(self, schema: str) -> DataFrame:
        """Read the latest batch, which holds the full result of a complete-mode job."""
        return self._read_batches(schema, range(self._count_batches())[-1:]).drop(
            "batch"
        )

    def _batch(self, batch_id: int) -> str:
        return f"{self.output}/batch={batch_id}"

    def _snapshot(self, n_batches: int) -> str:
        return f"{self.path}/snapshots/{n_batches}"

    def _count_batches(self) -> int:
        """Count batches via Spark's commit log, which is pruned and cheaper to list than the output."""
        pattern = self._hadoop_path(f"{self.path}/checkpoint/commits/[0-9]*")
        commits = self._file_system.globStatus(pattern)
        n_committed = max(
            (int(commit.getPath().getName()) + 1 for commit in commits), default=0
        )
        return n_committed + self._exists(self._batch(n_committed))

    def _read_batches(self, schema: str, batch_ids: range) -> DataFrame:
        if not batch_ids:
            return create_small_df(self.spark, [], f"{schema}, batch bigint")
        reader = self.spark.read.schema(f"{schema}, batch bigint").option(
            "basePath", self.output
        )
        return reader.parquet(*map(self._batch, batch_ids))

    def _history(self, schema: str, n_batches: int) -> DataFrame:
        """Return the union of the latest snapshot and the batches written after it."""
        candidates = range(self.snapshot_batches, n_batches + 1, self.snapshot_batches)
        n_compacted = next(
            (n for n in reversed(candidates) if self._exists(self._snapshot(n))), 0
        )
        recent = self._read_batches(schema, range(n_compacted, n_batches))
        if n_compacted == 0:
            return recent
        return recent.union(
            self.spark.read.schema(recent.schema).parquet(self._snapshot(n_compacted))
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.path}/checkpoint"
        )

    def _publish(self, target: str, write: Callable[[str], None]) -> None:
        """Write to a staging directory, then rename it, so a crash never leaves partial output.

        Like Spark's own streaming checkpoints, this requires a file system with atomic renames.
        """
        staging = f"{self.path}/staging/{uuid.uuid4().hex}"
        write(staging)
        if not self._file_system.rename(
            self._hadoop_path(staging), self._hadoop_path(target)
        ):
            raise OSError(f"could not rename {staging} to {target}")

    def _exists(self, path: str) -> bool:
        return self._file_system.exists(self._hadoop_path(path))

    def _hadoop_path(self, path: str) -> JavaObject:
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    @property
    def _file_system(self) -> JavaObject:
        """The Hadoop FileSystem for this path's URI scheme, since PySpark has no file system API."""
        return self._hadoop_path(self.path).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )
