"""Replication of daily snapshots to the recovery region."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    when,
    zeroifnull,
)

from stowline.functions.states import DB, VOLUME_KIND, is_failed, is_ready
from stowline.functions.tags import NAME_TAG, has_tag, upsert_tags, tag_list
from stowline.operators.joins import join_skewed_to_summary
from stowline.plans.backup.ownership import get_daily_observations
from stowline.plans.backup.policy import (
    copy_key,
    with_live_region,
    standard_tags,
    target_region,
)


def snapshot_tags() -> Column:
    """Return the tags for a snapshot or copy. Only volume snapshots need a name tag."""
    base_tags = tag_list(standard_tags())
    tags_with_name = upsert_tags(base_tags, {NAME_TAG: col("snapshot_name")})
    return when(col("kind") == VOLUME_KIND, tags_with_name).otherwise(base_tags)


def copy_description() -> Column:
    """Build the description of a volume snapshot's copy from its name and source ``region``."""
    description = concat(lit("copy of "), "snapshot_name", lit(" in "), "region")
    return when(col("kind") == VOLUME_KIND, description)


def _get_completed_source_snapshots(
    stacks: DataFrame, snapshots: DataFrame, day: date | None
) -> DataFrame:
    return (
        get_daily_observations(snapshots.filter(is_ready()), day)
        .select("instance_nm", "region", "kind", "snapshot_id", "snapshot_name")
        .distinct()
        .join(with_live_region(stacks), ["instance_nm", "region"])
    )


def plan_replication(
    stacks: DataFrame, snapshots: DataFrame, run_day: date
) -> DataFrame:
    """Return copy parameters for each completed snapshot of ``run_day``, even if already copied."""
    return _get_completed_source_snapshots(stacks, snapshots, run_day).select(
        "instance_nm",
        "kind",
        "snapshot_id",
        "target_region",
        copy_key().alias("encryption_key"),
        when(col("kind") == DB, col("snapshot_name")).alias("target_name"),
        copy_description().alias("description"),
        snapshot_tags().alias("tags"),
    )


def get_existing_copies(snapshots: DataFrame) -> DataFrame:
    """Return each ``copy_id`` with its source ``snapshot_id``, ``target_region`` and ``failed``."""
    failed = snapshots.filter(is_failed()).select(
        "snapshot_id", lit(True).alias("failed")
    )
    copies = snapshots.filter(col("source_snapshot_id").isNotNull())
    copies = copies.select("snapshot_id", "region", "source_snapshot_id").distinct()
    return copies.join(failed.distinct(), "snapshot_id", "left").select(
        col("snapshot_id").alias("copy_id"),
        col("source_snapshot_id").alias("snapshot_id"),
        col("region").alias("target_region"),
        col("failed").isNotNull().alias("failed"),
    )


def plan_missing_copies(
    stacks: DataFrame, snapshots: DataFrame, copies: DataFrame
) -> DataFrame:
    """Return completed daily snapshots from any day that have no copies or only failed ones.

    ``attempt`` is the number of failed copies plus one. It distinguishes a retry after a failure
    from the same request being planned again.
    """
    copy_counts = copies.groupBy("snapshot_id", "target_region").agg(
        count("*").alias("copies"), count_if("failed").alias("failed_copies")
    )
    sources = _get_completed_source_snapshots(stacks, snapshots, None)
    return (
        join_skewed_to_summary(
            sources, copy_counts, ["snapshot_id", "target_region"], "left"
        )
        .filter(col("copies").eqNullSafe(col("failed_copies")))
        .select(
            "instance_nm",
            "kind",
            "snapshot_id",
            "snapshot_name",
            "target_region",
            copy_key().alias("encryption_key"),
            (zeroifnull("failed_copies") + 1).alias("attempt"),
        )
    )


def find_policy_violations(stacks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return a row per completed copy and required encryption key or tag never observed on it."""
    expected_settings = {"encryption_key": copy_key(), **standard_tags()}
    checks = [
        col("encryption_key").eqNullSafe(copy_key()),
        *(has_tag(col("tags"), key, value) for key, value in standard_tags().items()),
    ]
    group_keys = ["instance_nm", "kind", "snapshot_id"]
    # Keep the settings in parallel arrays and explode them only after the shuffle.
    return (
        get_daily_observations(snapshots.filter(is_ready()))
        .join(stacks.withColumn("region", target_region()), ["instance_nm", "region"])
        .groupBy(*group_keys, array(*expected_settings.values()).alias("expected"))
        .agg(array(*map(bool_or, checks)).alias("shown"))
        .withColumn("setting", lit(list(expected_settings)))
        .select(*group_keys, inline(arrays_zip("setting", "expected", "shown")))
        .filter(col("expected").isNotNull() & ~col("shown"))
        .drop("shown")
    )
