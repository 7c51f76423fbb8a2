"""Streaming jobs that process snapshot observations as they arrive, instead of polling."""

from __future__ import annotations

from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from stowline.functions.states import first_ready_at, is_failed, is_ready
from stowline.functions.times import hour_start, whole_seconds_between
from stowline.operators.joins import join_skewed_to_summary
from stowline.plans.backup.ownership import get_daily_observations
from stowline.plans.backup.policy import copy_key, with_live_region
from stowline.sources.stored import BatchStore, MergeTable, UpsertTable
from stowline.sources.tables import read_table, stream_table
from stowline.streaming.job import AppendJob, MergeJob


class CopyOrders(AppendJob):
    """Appends one copy order per daily snapshot as soon as it is observed as ready.

    Stacks are joined to the stored micro-batch because adaptive query execution is disabled in
    stateful streams, where it could not split the skewed partition of a large stack.
    """

    input_table = "snapshots"
    appended_table = "finished"
    _ORDER = """
        instance_nm string, kind string, snapshot_id string, target_region string,
        encryption_key string"""

    def __init__(self, observations: DataFrame, stacks: DataFrame, folder: str) -> None:
        super().__init__(observations, folder)
        self._stacks = with_live_region(stacks)
        self._orders = BatchStore(self.spark, f"{folder}/orders", self._ORDER)

    @classmethod
    def on_tables(cls, spark: SparkSession, data_dir: str, folder: str) -> Self:
        observations = stream_table(spark, data_dir, cls.input_table)
        return cls(observations, read_table(spark, data_dir, "stacks"), folder)

    def transform(self, stream: DataFrame) -> DataFrame:
        ready_df = get_daily_observations(stream.filter(is_ready()))
        return ready_df.select(
            "instance_nm", "region", "kind", "snapshot_id"
        ).dropDuplicates()

    def after_append(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._orders.is_finished(batch_id):
            joined_df = batch_df.join(self._stacks, ["instance_nm", "region"])
            self._orders.write(
                joined_df.withColumn("encryption_key", copy_key()), batch_id
            )

    def result(self) -> DataFrame:
        return self._orders.read()


class HourlyCounts(MergeJob):
    """Counts distinct started, ready and failed snapshots per hour, region and kind."""

    input_table = "snapshots"
    _HOUR = ("hour_start", "region", "kind")
    _COUNTS = ("started_count", "ready_count", "failed_count")

    def transform(self, stream: DataFrame) -> DataFrame:
        created_at = col("created_at")
        conditions = (lit(True), is_ready(), is_failed())
        # Spark's hash skips nulls. Each event has one true flag and two null flags, so the events
        # of an observation end up adjacent in the same partition, where their shared ID and hour
        # compress well. This requires the flags to be adjacent in the state key, whose column
        # order depends on their names.
        flags = {
            f"{name}_flag": when(col("event") == name, True) for name in self._COUNTS
        }
        events = (
            stream.filter(created_at.isNotNull())
            .withColumn("hour_start", hour_start(created_at))
            .withColumn("event", explode(array(*map(when, conditions, self._COUNTS))))
            .filter(col("event").isNotNull())
            .withColumns(flags)
            .select(*flags, "snapshot_id", *self._HOUR)
            .dropDuplicates()
        )
        return events.withColumns(
            {name: isnotnull(f"{name}_flag") for name in self._COUNTS}
        )

    def combine(self, df: DataFrame) -> DataFrame:
        sums = (F.sum(col(name).cast("bigint")).alias(name) for name in self._COUNTS)
        return df.groupBy(*self._HOUR).agg(*sums)


class StalledSnapshots(AppendJob):
    """Maintains an alert for each snapshot not ready within ``timeout`` of its first observation.

    ``clock`` is the maximum event time so far. A snapshot is re-evaluated when an observation
    updates it, which may retract its alert, and in every micro-batch until its deadline passes.
    """

    input_table = "snapshots"
    appended_table = "sighted"
    _ALERT = """
        snapshot_id string, first_seen timestamp_ntz, ready_at timestamp_ntz, clock timestamp_ntz,
        stalled boolean"""

    def __init__(
        self,
        observations: DataFrame,
        folder: str,
        timeout: timedelta = timedelta(minutes=30),
    ) -> None:
        super().__init__(observations, folder)
        self._patience = timeout
        self._alerts = UpsertTable(
            self.spark, f"{folder}/alerts", self._ALERT, ["snapshot_id"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy("snapshot_id").agg(
            F.min("seen_at").alias("first_seen"),
            first_ready_at().alias("ready_at"),
            F.max("seen_at").alias("clock"),
        )

    def after_append(self, batch_df: DataFrame, batch_id: int) -> None:
        # Skip empty batches: the maximum event time is read from the last merge and would be lost.
        if batch_df.isEmpty():
            return
        previous_df = self._alerts.last_changes()
        event_times = batch_df.select("clock").union(previous_df.select("clock"))
        max_seen_at = lit(
            event_times.agg(F.max("clock").cast("string")).first()[0]
        ).cast("timestamp_ntz")
        pending_df = previous_df.filter(col("ready_at").isNull() & ~col("stalled"))
        unchanged_df = pending_df.join(batch_df, "snapshot_id", "left_anti").select(
            *batch_df.columns
        )
        is_stalled = coalesce("ready_at", max_seen_at) > col("first_seen") + lit(
            self._patience
        )
        updates = batch_df.union(unchanged_df).withColumns(
            {"clock": max_seen_at, "stalled": is_stalled}
        )
        self._alerts.merge(updates, batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read().filter("stalled").drop("clock", "stalled")


class CopyLag(AppendJob):
    """Matches ready copies to their ready source snapshots, regardless of arrival order.

    A stream-stream join would keep all copies of one source in a single state partition. Instead,
    a copy only updates its source's state, which re-emits the source in the same micro-batch if it
    has been observed. The only earlier data a micro-batch reads is the set of unmatched copies.
    """

    input_table = "snapshots"
    appended_table = "finished"
    _READY = "source_id string, copy_id string, ready_at timestamp_ntz"

    def __init__(self, observations: DataFrame, folder: str) -> None:
        super().__init__(observations, folder)
        self._waiting = BatchStore(self.spark, f"{folder}/waiting", self._READY)
        self._matches = MergeTable(
            self.spark, f"{folder}/matches", self._READY, self._earliest
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Emit a row per copy, plus one with a null ``copy_id`` per observed source with a copy."""

        def build_event(
            source_col: str, copy_col: str | None, seen: bool, referenced: bool
        ) -> Column:
            return struct(
                col(source_col).alias("source_id"),
                (col(copy_col) if copy_col else lit(None).cast("string")).alias(
                    "copy_id"
                ),
                lit(seen).alias("seen"),
                lit(referenced).alias("named"),
            )

        events = array(
            build_event("snapshot_id", None, seen=True, referenced=False),
            build_event("source_snapshot_id", None, seen=False, referenced=True),
            build_event(
                "source_snapshot_id", "snapshot_id", seen=True, referenced=True
            ),
        )
        return (
            stream.filter(is_ready())
            .select("seen_at", inline(events))
            .filter(col("source_id").isNotNull())
            .groupBy("source_id", "copy_id")
            .agg(
                F.min(when(col("seen"), col("seen_at"))).alias("ready_at"),
                (bool_or("seen") & bool_or("named")).alias("counts"),
            )
            .filter("counts")
            .drop("counts")
        )

    def after_append(self, batch_df: DataFrame, batch_id: int) -> None:
        sources, new_copies = self._sources_and_copies(batch_df)
        copies = new_copies.union(
            self._waiting.read([batch_id - 1] if batch_id else [])
        )
        matched_copies = copies.join(sources, "source_id", "left_semi")
        self._matches.merge(matched_copies.union(sources), batch_id)
        if not self._waiting.is_finished(batch_id):
            self._waiting.write(
                copies.join(sources, "source_id", "left_anti"), batch_id
            )

    def result(self) -> DataFrame:
        # A source's ready time is stored once, as late data may move it earlier for all its copies.
        sources, copies = self._sources_and_copies(self._matches.read())
        sources = sources.select("source_id", col("ready_at").alias("source_ready_at"))
        return join_skewed_to_summary(copies, sources, ["source_id"]).select(
            "copy_id",
            "source_id",
            "source_ready_at",
            col("ready_at").alias("copy_ready_at"),
            whole_seconds_between(col("source_ready_at"), col("ready_at")).alias(
                "lag_seconds"
            ),
        )

    @staticmethod
    def _sources_and_copies(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return df.filter(isnull("copy_id")), df.filter(isnotnull("copy_id"))

    @staticmethod
    def _earliest(df: DataFrame) -> DataFrame:
        return df.groupBy("source_id", "copy_id").agg(
            F.min("ready_at").alias("ready_at")
        )
