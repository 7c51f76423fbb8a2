"""Backup coverage of each stack, based on its existing snapshots."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode_outer,
    lead,
    lit,
    struct,
    when,
)

from stowline.functions.states import DB, DELETING, VOLUME_KIND, is_ready
from stowline.functions.tags import BACKUP_TAG, has_tag_key, all_tag_values_if_has_key
from stowline.functions.times import start_of_day, parse_compact_day
from stowline.operators.changes import latest_per_key
from stowline.operators.joins import left_join_salting_nulls, join_skewed_to_summary
from stowline.plans.backup.creation import compute_run_status
from stowline.plans.backup.expiry import plan_deletions
from stowline.plans.backup.ownership import (
    get_backup_tagged_volumes,
    get_daily_observations,
)
from stowline.plans.backup.policy import (
    ALTERNATE_REGION,
    DEFAULT_REGION,
    with_live_region,
    live_region,
    target_region,
)

# A snapshot whose name encodes an earlier date was named manually and is not a daily backup.
EARLIEST_DAY = date(2000, 1, 1)


def _get_completed_daily_snapshots(snapshots: DataFrame, last_day: date) -> DataFrame:
    """Return observations of completed daily snapshots, with ``day`` parsed from the name."""
    return (
        get_daily_observations(snapshots.filter(is_ready()))
        .filter(
            col("day_digits").between(f"{EARLIEST_DAY:%Y%m%d}", f"{last_day:%Y%m%d}")
        )
        .withColumn("day", parse_compact_day(col("day_digits")))
        .filter(col("day").isNotNull())
    )


def _has_db_and_volume_snapshots(condition: Column | bool = True) -> Column:
    """Return an aggregate checking that rows matching ``condition`` suffice to restore a stack."""
    has_db, has_volume = (
        bool_or((col("kind") == kind) & condition) for kind in (DB, VOLUME_KIND)
    )
    return has_db & has_volume


def get_latest_recovery_points(
    stacks: DataFrame, snapshots: DataFrame, run_day: date
) -> DataFrame:
    """Return each stack's latest recovery point in its source and target regions.

    A recovery point is a day with both a completed database and a completed volume snapshot.
    """

    def latest_day_in(region: str) -> Column:
        return F.max(when(col("region") == region, col("day")))

    def recovery_point_in(region: Column) -> Column:
        return when(region == DEFAULT_REGION, col("default")).otherwise(
            col("alternate")
        )

    recovery_points = (
        _get_completed_daily_snapshots(snapshots, run_day)
        .groupBy("instance_nm", "region", "day")
        .agg(_has_db_and_volume_snapshots().alias("complete"))
        .filter("complete")
        .groupBy("instance_nm")
        .agg(
            latest_day_in(DEFAULT_REGION).alias("default"),
            latest_day_in(ALTERNATE_REGION).alias("alternate"),
        )
    )
    return stacks.join(recovery_points, "instance_nm", "left").select(
        "instance_nm",
        recovery_point_in(live_region()).alias("source_point"),
        recovery_point_in(target_region()).alias("target_point"),
        datediff(lit(run_day), recovery_point_in(target_region())).alias(
            "target_age_days"
        ),
    )


def find_at_risk_stacks(
    stacks: DataFrame, snapshots: DataFrame, run_day: date
) -> DataFrame:
    """Find the stacks and regions that would lose all their recovery points in the daily run.

    Expiry is based only on age and does not wait for today's snapshots to complete, so after a few
    days of failures it deletes the last good ones. Deletions by another stack's rule also count.
    """
    join_keys = ["snapshot_id", "region"]
    status = compute_run_status(stacks, snapshots, run_day)
    expired = plan_deletions(status, snapshots, run_day).select(*join_keys).distinct()
    is_retained = col("expired").isNull()
    observations = _get_completed_daily_snapshots(snapshots, run_day)
    return (
        join_skewed_to_summary(
            observations, expired.withColumn("expired", lit(True)), join_keys, "left"
        )
        .groupBy("instance_nm", "region", "day")
        .agg(
            _has_db_and_volume_snapshots().alias("complete"),
            _has_db_and_volume_snapshots(is_retained).alias("survives"),
        )
        .filter("complete")
        .groupBy("instance_nm", "region")
        .agg(F.max("day").alias("last_point"), bool_or("survives").alias("survives"))
        .filter(~col("survives"))
        .join(stacks, "instance_nm", "left_semi")
        .drop("survives")
    )


def get_latest_volume_copies(
    stacks: DataFrame, volumes: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the completed recovery-region copy with the newest data per stack and volume, or null.

    A recovery point needs just one volume snapshot, but a full restore needs one for every volume.
    A copy does not reference its volume, so it is resolved through its source snapshot, which must
    still be in the inventory. Copies last observed in the deleting state are excluded.
    """
    volume_snapshots = snapshots.filter(col("kind") == VOLUME_KIND)
    sources = (
        volume_snapshots.filter(
            col("volume_id").isNotNull() & col("created_at").isNotNull()
        )
        .groupBy(col("snapshot_id").alias("source_snapshot_id"))
        .agg(F.min(struct("created_at", "volume_id")).alias("taken"))
    )
    last_seen = F.max(
        struct("seen_at", col("state").eqNullSafe(DELETING).alias("deleting"))
    )
    deleting = (
        volume_snapshots.groupBy("snapshot_id")
        .agg(last_seen.alias("last"))
        .filter("last.deleting")
    )
    copies = volume_snapshots.filter(is_ready()).select(
        "snapshot_id", "source_snapshot_id", "region"
    )
    copies = copies.join(deleting, "snapshot_id", "left_anti")
    volume_copies = join_skewed_to_summary(
        copies, sources, ["source_snapshot_id"]
    ).select(
        "taken.volume_id",
        col("region").alias("target_region"),
        col("snapshot_id").alias("copy_id"),
        col("taken.created_at").alias("data_as_of"),
    )
    volume_keys = ["volume_id", "target_region"]
    latest = latest_per_key(volume_copies, volume_keys, ["data_as_of", "copy_id"])
    stack_volumes = get_backup_tagged_volumes(volumes).join(
        with_live_region(stacks), ["instance_nm", "region"]
    )
    return stack_volumes.join(latest, volume_keys, "left").select(
        "instance_nm", *latest.columns
    )


def missed_days(stacks: DataFrame, snapshots: DataFrame, run_day: date) -> DataFrame:
    """Return date ranges with no completed snapshot, from a stack's oldest one to yesterday."""
    snapshot_days = (
        _get_completed_daily_snapshots(snapshots, run_day - timedelta(1))
        .select("instance_nm", "region", "kind", "day")
        .distinct()
        .join(with_live_region(stacks), ["instance_nm", "region"], "left_semi")
    )
    # Each window partition holds at most one row per day, regardless of the stack's size.
    window = Window.partitionBy("instance_nm", "region", "kind").orderBy("day")
    next_day = coalesce(lead("day").over(window), lit(run_day))
    return snapshot_days.select(
        "instance_nm",
        "kind",
        date_add("day", 1).alias("gap_start"),
        date_sub(next_day, 1).alias("gap_end"),
        (datediff(next_day, "day") - 1).alias("missed_days"),
    ).filter(col("missed_days") > 0)


def find_volumes_without_backup(
    volumes: DataFrame, stacks: DataFrame, snapshots: DataFrame, run_day: date
) -> DataFrame:
    """Find volumes not covered by the daily backup, each with the first reason that applies."""
    tags = col("tags")
    live_regions = stacks.select("instance_nm", live_region().alias("live_region"))
    candidate_owners = volumes.select(
        "volume_id",
        "region",
        "size_gib",
        has_tag_key(tags, BACKUP_TAG).alias("tagged"),
        explode_outer(all_tag_values_if_has_key(tags, BACKUP_TAG)).alias("instance_nm"),
    ).distinct()
    volume_status = (
        left_join_salting_nulls(
            candidate_owners, live_regions, "instance_nm", spread_by="volume_id"
        )
        .groupBy("volume_id", "region", "size_gib", "tagged")
        .agg(bool_or(col("live_region") == col("region")).alias("at_home"))
    )
    since_yesterday = col("created_at") >= start_of_day(run_day - timedelta(1))
    recent_backups = (
        snapshots.filter((col("kind") == VOLUME_KIND) & is_ready() & since_yesterday)
        .select("volume_id", lit(True).alias("recent"))
        .distinct()
    )
    reason = (
        when(~col("tagged"), "no_tag")
        .when(col("at_home").isNull(), "no_stack")
        .when(~col("at_home"), "wrong_region")
        .when(col("recent").isNull(), "no_recent_snapshot")
    )
    return (
        volume_status.join(recent_backups, "volume_id", "left")
        .select("volume_id", "region", "size_gib", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
