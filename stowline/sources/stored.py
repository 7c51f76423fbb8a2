"""Crash-safe Parquet tables that jobs write to incrementally across runs.

Each write goes to its own numbered folder, which is considered committed only once Spark writes
its ``_SUCCESS`` marker. Committed folders are immutable, so the cost of a write depends only on
its own rows and readers are unaffected. A table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stowline.operators.changes import latest_per_key
from stowline.operators.joins import join_null_safe
from stowline.sources.files import MARK_SUCCESS, FileSystemClient
from stowline.workspace import materialize_with_counts

_VERSION_COLUMN = "merged_in_batch"


class BatchStore:
    """Reads and writes a table stored as ``<folder>/batch=<batch_id>`` folders."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self._spark, self._folder = spark, folder
        self._schema = StructType.fromDDL(schema).toNullable()
        self._files = FileSystemClient(spark)

    def path(self, batch_id: int) -> str:
        """Return the folder path of a batch."""
        return f"{self._folder}/batch={batch_id}"

    def finished(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = self._files.glob(f"{self._folder}/batch=*/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )

    def is_finished(self, batch_id: int) -> bool:
        """Check whether a batch is committed, without listing the other batches."""
        return bool(self._files.glob(f"{self.path(batch_id)}/_SUCCESS"))

    def size(self, batch_id: int) -> int:
        """Return the size of a batch in bytes."""
        return self._files.total_size(self.path(batch_id))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch with the table's schema, overwriting any partial write."""
        writer = (
            df.to(self._schema).write.mode("overwrite").option(MARK_SUCCESS, "true")
        )
        writer.parquet(self.path(batch_id))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_ids = self.finished() if batch_ids is None else batch_ids
        if not batch_ids:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(*map(self.path, batch_ids))


def append_new(
    df: DataFrame, folder: str, keys: Sequence[str], max_batches: int = 32
) -> DataFrame:
    """Append rows whose keys are not yet in the table as a new batch, and return the full table.

    Jobs use this to publish actions idempotently. Consumers process batches in order and never see
    a duplicate action, however often the job is rerun. A rerun with no new rows adds no batch.
    Every ``max_batches`` batches the table is compacted into a copy under ``_history``, so later
    runs do not have to open every batch.
    """
    spark, schema = df.sparkSession, df.schema.toDDL()
    batches = BatchStore(spark, folder, schema)
    history = BatchStore(spark, f"{folder}/_history", schema)
    history_ids = history.finished()[-1:]
    start_id = max(history_ids, default=-1) + 1
    recent_ids = list(takewhile(batches.is_finished, count(start_id)))

    def read_all() -> DataFrame:
        return (
            history.read(history_ids).union(batches.read(recent_ids))
            if history_ids
            else batches.read(recent_ids)
        )

    if batch_id := start_id + len(recent_ids):
        new_df = join_null_safe(df, read_all().select(*keys), keys, "left_anti")
        df, counts = materialize_with_counts(new_df, "new-rows", rows_added=lit(True))
        if not counts["rows_added"]:
            return read_all()
    batches.write(df, batch_id)
    recent_ids.append(batch_id)
    if len(recent_ids) >= max_batches:
        history.write(read_all(), batch_id)
    return read_all()


@dataclass(frozen=True)
class CompactionPolicy:
    """Decides when to compact pending changes into a new full version of a table.

    Waiting until they reach the fraction ``share`` of the table's size bounds write amplification.
    ``max_batches`` limits the number of folders a reader has to open.
    """

    share: float = 0.25
    max_batches: int = 32

    def is_due(self, sizes: Sequence[int]) -> bool:
        """Check whether compaction is due, given the active folders' sizes, oldest first."""
        base_size, *delta_sizes = sizes
        return bool(delta_sizes) and (
            len(delta_sizes) >= self.max_batches
            or sum(delta_sizes) >= self.share * base_size
        )


class MergeTable:
    """A keyed merge-on-read table that is updated with batches of changes.

    ``combine`` reduces rows of the table's schema to one per key, and must give the same result
    when applied to its own partial results. A large batch is compacted into a new full version
    immediately. Small batches are stored as deltas and merged with the latest version on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        compaction: CompactionPolicy | None = None,
    ) -> None:
        self._changes = BatchStore(spark, f"{folder}/changes", schema)
        self._versions = BatchStore(spark, f"{folder}/versions", schema)
        self._combine = combine
        self._compaction = compaction or CompactionPolicy()

    def last_batch(self) -> int | None:
        """Return the ID of the last merged batch, which is committed atomically with its rows."""
        return max(self._changes.finished() + self._versions.finished(), default=None)

    def has_merged(self, batch_id: int) -> bool:
        """Check whether this batch or a later one has been merged."""
        last_id = self.last_batch()
        return last_id is not None and batch_id <= last_id

    def last_changes(self) -> DataFrame:
        """Return the changes written by the last merge."""
        return self._changes.read(self._changes.finished()[-1:])

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch. Batch IDs must increase; an already merged batch is skipped."""
        if batch_id is None:
            last_id = self.last_batch()
            batch_id = 0 if last_id is None else last_id + 1
        elif self.has_merged(batch_id):
            return
        self._changes.write(self._prepare(changes, batch_id), batch_id)
        version_ids, pending_ids = self._live_batches()
        sizes = [
            *map(self._versions.size, version_ids),
            *map(self._changes.size, pending_ids),
        ]
        if self._compaction.is_due(sizes):
            self._versions.write(self._combined(), batch_id)

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        return self._combined()

    def superseded_folders(self) -> list[str]:
        """List the folders superseded by the latest full version, for cleanup."""
        version_ids, pending_ids = self._live_batches()
        return [
            *(
                self._changes.path(n)
                for n in self._changes.finished()[:-1]
                if n not in pending_ids
            ),
            *(
                self._versions.path(n)
                for n in self._versions.finished()
                if n not in version_ids
            ),
        ]

    def _prepare(self, changes: DataFrame, batch_id: int) -> DataFrame:
        return self._combine(changes)

    def _live_batches(self) -> tuple[list[int], list[int]]:
        version_ids = self._versions.finished()[-1:]
        return version_ids, [
            n for n in self._changes.finished() if not version_ids or n > version_ids[0]
        ]

    def _combined(self) -> DataFrame:
        version_ids, pending_ids = self._live_batches()
        if not pending_ids:
            return self._versions.read(version_ids)
        df = self._changes.read(pending_ids)
        if version_ids:
            df = df.unionByName(self._versions.read(version_ids))
        return self._combine(df) if len(version_ids) + len(pending_ids) > 1 else df


class UpsertTable(MergeTable):
    """A table that upserts each batch by key. A batch must have one row per key.

    If ``order_by`` is given, a row never replaces one that sorts after it on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        compaction: CompactionPolicy | None = None,
    ) -> None:
        def get_latest_records(df: DataFrame) -> DataFrame:
            return latest_per_key(df, keys, [*order_by, _VERSION_COLUMN])

        super().__init__(
            spark,
            folder,
            f"{schema}, {_VERSION_COLUMN} bigint",
            get_latest_records,
            compaction,
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        return super().read().drop(_VERSION_COLUMN)

    def _prepare(self, changes: DataFrame, batch_id: int) -> DataFrame:
        return changes.withColumn(_VERSION_COLUMN, lit(batch_id).cast("bigint"))
