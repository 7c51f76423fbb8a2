"""Base classes for streaming jobs, each with one folder, one checkpoint and exactly-once output."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stowline.sources.files import FileSystemClient
from stowline.sources.stored import BatchStore, MergeTable
from stowline.sources.tables import stream_table

# Applied only where not set on the session. Spark's default provider keeps all state on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output tables under one folder.

    On restart, Spark replays the uncommitted micro-batch with the same batch ID. The tables skip
    batch IDs that they have already committed, so no data is lost or duplicated.
    """

    input_table: str

    def __init__(self, stream: DataFrame, folder: str) -> None:
        self.spark = stream.sparkSession
        self.folder = folder
        self.changes = self.transform(stream)

    @classmethod
    def on_tables(cls, spark: SparkSession, data_dir: str, folder: str) -> Self:
        """Create a job that streams its input table from ``data_dir``."""
        return cls(stream_table(spark, data_dir, cls.input_table), folder)

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``transform``'s output. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``1 minute``, or else ``availableNow``."""
        fs = FileSystemClient(self.spark)
        if not fs.glob(f"{self.folder}/checkpoint") and fs.glob(f"{self.folder}/*"):
            raise FileExistsError(
                f"{self.folder} has content but no checkpoint; new micro-batches would be skipped"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.changes.writeStream.outputMode("update").trigger(**trigger)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with _default_settings(self.spark, STATE_STORE_SETTINGS):
            return writer.foreachBatch(self.store).start()

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the last run, and return the result."""
        self.start().awaitTermination()
        return self.result()


class AppendJob(StreamJob):
    """A job that appends each micro-batch to ``appended`` and optionally updates derived tables."""

    appended_table: str

    def __init__(self, stream: DataFrame, folder: str) -> None:
        super().__init__(stream, folder)
        schema = self.changes.schema.toDDL()
        self.appended = BatchStore(
            self.spark, f"{folder}/{self.appended_table}", schema
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.appended.is_finished(batch_id):
            _force_state_commit(batch_df)
        else:
            self.appended.write(batch_df, batch_id)
        self.after_append(self.appended.read([batch_id]), batch_id)

    def after_append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update derived tables from the stored micro-batch, which may be read more than once."""

    def result(self) -> DataFrame:
        return self.appended.read()


class MergeJob(StreamJob):
    """A job that merges each micro-batch into a stored table with one row per key."""

    def __init__(self, stream: DataFrame, folder: str) -> None:
        super().__init__(stream, folder)
        schema = self.combine(self.changes).schema.toDDL()
        self.table = MergeTable(self.spark, f"{folder}/table", schema, self.combine)

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Reduce the output of ``transform``, or of earlier calls, to one row per key."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_merged(batch_id):
            _force_state_commit(batch_df)
        else:
            self.table.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


def _force_state_commit(batch_df: DataFrame) -> None:
    """Write a replayed micro-batch to the noop sink; Spark commits its state only if it is run."""
    batch_df.write.format("noop").mode("append").save()


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session.

    A query copies the session config when it starts, so they can be unset afterwards.
    """
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
