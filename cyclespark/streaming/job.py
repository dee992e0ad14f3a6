"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

import hashlib
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, first
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cyclespark import schemas
from cyclespark.operators.selection import create_empty_df
from cyclespark.session import configured
from cyclespark.sources.folders import Folder, materialized, scratch_scope

# State grows with the number of keys, so store it on disk rather than on the heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Without this lock, jobs starting concurrently could save each other's temporary config overrides
# as the original session config and later restore the wrong values.
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A resumable streaming job that stores its tables and checkpoints in one folder.

    Dimensions and models are passed as DataFrames, so a job picks up newer versions on restart.
    """

    FEED_SCHEMA = schemas.UPDATES_SCHEMA

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by name and ready to start."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def prepare(self) -> None:
        """Write any initial data needed before the first message. Called on every start."""

    def start(
        self, stream: DataFrame, partitions: int | None = None, **trigger: object
    ) -> list[StreamingQuery]:
        """Start or resume the job.

        Args:
            stream: The input stream, matching :attr:`FEED_SCHEMA`.
            partitions: The number of state partitions, which cannot change after the first start.
                Defaults to the session's number of shuffle partitions.
            trigger: Keyword arguments passed to ``DataStreamWriter.trigger``.
        """
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        self.prepare()
        writers = self.writers(stream)
        with _START_LOCK, configured(
            stream.sparkSession, ROCKSDB_STATE_STORE_CONF | shuffle_conf
        ):
            return [
                writer.option(
                    "checkpointLocation", (self.folder / "checkpoints" / name).path
                )
                .trigger(**trigger)
                .start()
                for name, writer in writers.items()
            ]

    def catch_up(self, stream: DataFrame, partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(stream, partitions, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _on_updates(
        self, aggregated_df: DataFrame, write_fn: Callable[[DataFrame, str], object]
    ) -> DataStreamWriter:
        """Build a writer that calls ``write_fn`` with each micro-batch's updated rows and label.

        A batch replayed after a failure gets the same label, which makes table writes idempotent.
        """
        job_id = hashlib.sha256(self.folder.uri.encode()).hexdigest()[:20]

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # State only advances if the batch is evaluated, so materialize it even if nothing is
            # written.
            with materialized(batch_df, "batch") as materialized_df, scratch_scope():
                write_fn(materialized_df, f"{job_id}batch{batch_id}")

        return aggregated_df.writeStream.outputMode("update").foreachBatch(write_batch)


def deduplicate_stream(stream: DataFrame, key: str = "update_id") -> DataFrame:
    """Deduplicate by ``key``, emitting each message in the first micro-batch that contains it.

    Messages with the same key must be identical. Unlike ``dropDuplicates``, this uses an
    aggregation, so duplicates are combined before the shuffle.
    """
    first_values = [
        first(column).alias(column) for column in stream.columns if column != key
    ]
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(key)
        .agg(F.min("batch_time").alias("first_seen"), *first_values)
        .filter(col("first_seen") == current_timestamp())
        .drop("first_seen")
    )


def build_append_writer(df: DataFrame, folder: Folder) -> DataStreamWriter:
    """Build a writer that appends to a Parquet table exactly once, using Spark's file sink."""
    return df.writeStream.format("parquet").option("path", folder.path)


def read_committed_rows(folder: Folder, schema: str) -> DataFrame:
    """Read the rows committed by :func:`build_append_writer`; empty before the first batch."""
    if not folder.exists():
        return create_empty_df(folder.spark, StructType.fromDDL(schema))
    return folder.spark.read.schema(schema).parquet(folder.path)
