"""Entry points that run the backup jobs and reports against a directory of tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from stowline.functions.states import DB, VOLUME_KIND
from stowline.plans import RUN_DAY
from stowline.plans.backup import (
    copies,
    coverage,
    creation,
    expiry,
    forecast,
    jobs,
    policy,
)
from stowline.sources.tables import read_table, read_tables
from stowline.workspace import materialize, new_work_path

log = logging.getLogger(__name__)

CANDIDATE_RETENTIONS = (1, 3, 7, 14, 30)
HOLDOUT = timedelta(days=3)


def stack_policy_check(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return each stack's regions, snapshot name, cutoff and missing settings for the run day."""
    return policy.check_policies(read_table(spark, data_dir, "stacks"), run_day)


def backup_run_status(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the snapshot kinds still due for each stack and the status code for its run."""
    status = creation.compute_run_status(
        *read_tables(spark, data_dir, "stacks", "snapshots"), run_day
    )
    return status.select("instance_nm", "db_due", "volume_due", "status_code")


def _run_daily_backup(
    spark: SparkSession, data_dir: str, run_day: date
) -> jobs.DailyBackupResult:
    tables = read_tables(spark, data_dir, "stacks", "snapshots", "disk_volumes")
    return jobs.run_daily_backup(*tables, run_day, new_work_path(spark, "daily-backup"))


def daily_backup_run(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Run the daily backup job and return its create, copy and delete actions."""
    actions = _run_daily_backup(spark, data_dir, run_day).actions
    return actions.select("instance_nm", "kind", "action", "region", "resource_id")


def backup_notifications(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Run the daily backup job and return the notification for each stack's topic."""
    return _run_daily_backup(spark, data_dir, run_day).notifications


def backup_notification_lines(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY, run_time: str = "12:00"
) -> DataFrame:
    """Return each stack's notification as one row per line, listing every volume to back up."""
    stacks, snapshots, volumes = read_tables(
        spark, data_dir, "stacks", "snapshots", "disk_volumes"
    )
    status = creation.compute_run_status(
        stacks.filter(policy.retention().isNotNull()), snapshots, run_day
    )
    started_at = datetime.combine(run_day, time.fromisoformat(run_time))
    return jobs.write_notification_lines(
        materialize(status, "status"),
        volumes,
        run_day,
        started_at,
        new_work_path(spark, "lines"),
    )


def snapshot_create_run(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Write create actions for the day's missing snapshots. Later jobs handle copies and expiry."""
    tables = read_tables(spark, data_dir, "stacks", "snapshots", "disk_volumes")
    return jobs.run_snapshot_creation(
        *tables, run_day, new_work_path(spark, "snapshot-creation")
    )


def snapshot_tag_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags for each snapshot of a stack's volumes after applying the standard tags."""
    tables = read_tables(spark, data_dir, "stacks", "disk_volumes", "snapshots")
    return creation.plan_volume_snapshot_tags(*tables)


def snapshot_copy_plan(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Plan the target, encryption key, name and tags for copying the day's completed snapshots."""
    return copies.plan_replication(
        *read_tables(spark, data_dir, "stacks", "snapshots"), run_day
    )


def snapshot_copy_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write copy actions to backfill copies missing after interrupted runs or failed attempts."""
    tables = read_tables(spark, data_dir, "stacks", "snapshots")
    return jobs.run_copy_catch_up(*tables, new_work_path(spark, "copy-catch-up")).drop(
        "attempt"
    )


def copy_policy_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recovery copies whose encryption key or standard tags differ from stack settings."""
    return copies.find_policy_violations(
        *read_tables(spark, data_dir, "stacks", "snapshots")
    )


def _get_expired_snapshots(
    spark: SparkSession, data_dir: str, kind: str, run_day: date
) -> DataFrame:
    stacks, snapshots = read_tables(spark, data_dir, "stacks", "snapshots")
    expired = expiry.find_expired_snapshots(stacks, snapshots, run_day, [kind])
    return expired.select(
        "instance_nm", "region", "snapshot_id", "created_on", "cutoff"
    )


def expired_db_snapshots(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return manual database snapshots past retention, whether or not a backup is due."""
    return _get_expired_snapshots(spark, data_dir, DB, run_day)


def expired_volume_snapshots(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return volume snapshots past retention, whether or not a backup is due."""
    return _get_expired_snapshots(spark, data_dir, VOLUME_KIND, run_day)


def orphan_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots that match no expiry rule and incur costs until manually deleted."""
    return expiry.find_orphan_snapshots(
        *read_tables(spark, data_dir, "stacks", "snapshots")
    )


def purge_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stack pairs where one's expiry rule could delete the other's volume snapshots."""
    return expiry.find_name_conflicts(
        *read_tables(spark, data_dir, "stacks", "snapshots")
    )


def retention_comparison(
    spark: SparkSession,
    data_dir: str,
    run_day: date = RUN_DAY,
    candidates: Sequence[int] = CANDIDATE_RETENTIONS,
) -> DataFrame:
    """Compare how much each candidate retention period would delete per stack."""
    tables = read_tables(spark, data_dir, "stacks", "snapshots")
    return expiry.compare_retentions(*tables, run_day, candidates)


def recovery_points(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return each stack's latest recovery point in either region."""
    tables = read_tables(spark, data_dir, "stacks", "snapshots")
    return coverage.get_latest_recovery_points(*tables, run_day)


def expiry_endangered_stacks(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return stacks whose last recovery point would be deleted by the run day's expiry."""
    return coverage.find_at_risk_stacks(
        *read_tables(spark, data_dir, "stacks", "snapshots"), run_day
    )


def volume_restore_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the copy to restore each volume from if its stack's live region is lost."""
    tables = read_tables(spark, data_dir, "stacks", "disk_volumes", "snapshots")
    return coverage.get_latest_volume_copies(*tables)


def backup_missed_days(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the date ranges with no completed snapshot, per stack and kind."""
    return coverage.missed_days(
        *read_tables(spark, data_dir, "stacks", "snapshots"), run_day
    )


def unprotected_volumes(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return volumes not covered by the daily backup, with the reason."""
    tables = read_tables(spark, data_dir, "disk_volumes", "stacks", "snapshots")
    return coverage.find_volumes_without_backup(*tables, run_day)


def approx_snapshot_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate snapshot wait time percentiles for tuning polling and timeouts."""
    return forecast.compute_wait_quantiles(read_table(spark, data_dir, "snapshots"))


def snapshot_wait_model(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return predicted and actual wait times for the holdout period, and log the error metrics."""
    result = forecast.forecast_waits(
        read_table(spark, data_dir, "snapshots"), run_day - HOLDOUT
    )
    log.info("snapshot wait model on held-out snapshots: %s", result.quality)
    return result.predictions


def snapshot_failure_model(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return failure scores and actual outcomes for the holdout period, and log the ROC AUC."""
    result = forecast.forecast_failures(
        read_table(spark, data_dir, "snapshots"), run_day - HOLDOUT
    )
    log.info("snapshot failure model on held-out snapshots: %s", result.quality)
    return result.predictions
