"""Queries that run each streaming job from a new checkpoint over all available input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowline.streaming.power import PowerState
from stowline.streaming.runs import RunProgress
from stowline.streaming.snapshots import (
    CopyLag,
    CopyOrders,
    HourlyCounts,
    StalledSnapshots,
)
from stowline.streaming.words import DistanceCounts
from stowline.workspace import new_work_path


def stream_snapshot_copy_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one copy order per daily snapshot as soon as it is observed as ready."""
    return CopyOrders.on_tables(
        spark, data_dir, new_work_path(spark, "copy-orders")
    ).catch_up()


def stream_stalled_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots that were not ready within 30 minutes of their first observation."""
    return StalledSnapshots.on_tables(
        spark, data_dir, new_work_path(spark, "stalled")
    ).catch_up()


def stream_snapshot_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count started, ready and failed snapshots per hour, region and kind."""
    return HourlyCounts.on_tables(
        spark, data_dir, new_work_path(spark, "hourly-counts")
    ).catch_up()


def stream_copy_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag between the first ready observations of each copy and its source."""
    return CopyLag.on_tables(
        spark, data_dir, new_work_path(spark, "copy-lag")
    ).catch_up()


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each backup run's progress, error count and latest message."""
    return RunProgress.on_tables(
        spark, data_dir, new_work_path(spark, "run-progress")
    ).catch_up()


def stream_power_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the desired power state of each stack named in a request."""
    return PowerState.on_tables(
        spark, data_dir, new_work_path(spark, "power-state")
    ).catch_up()


def stream_word_distance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of distances across all word distance lookups."""
    return DistanceCounts.on_tables(
        spark, data_dir, new_work_path(spark, "distances")
    ).catch_up()
