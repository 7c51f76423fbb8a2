"""Test backup rules on hand-built stacks and check that job reruns are idempotent."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow.parquet as pq

from stowline.plans.backup.coverage import find_at_risk_stacks, get_latest_volume_copies
from stowline.plans.backup.expiry import find_expired_snapshots, find_name_conflicts
from stowline.plans.backup.jobs import (
    run_copy_catch_up,
    run_daily_backup,
    run_snapshot_creation,
    write_notification_lines,
)
from tests.support import assert_rows, collect_sorted_rows, table

DAY = date(2024, 3, 10)
EAST, WEST = "us-east-1", "us-west-2"
OLD = datetime(2024, 1, 1)
# The settings and keys are dummy values for testing.
SETTINGS = {
    "retention_days": "3",
    "instance_group": "web",
    "env_level": "prod",
    "db_key": "key-db",
    "volume_key": "key-volume",
    "topic": "backups",
}


def stacks(spark, *names):
    return table(
        spark, "stacks", *({"instance_nm": name} for name in names), **SETTINGS
    )


def db_snapshot(snapshot_id, name="hand-made", **fields):
    defaults = {
        "kind": "db",
        "instance_nm": "app",
        "snapshot_type": "manual",
        "state": "available",
    }
    return {**defaults, "snapshot_id": snapshot_id, "db_snapshot_name": name, **fields}


def volume_snapshot(snapshot_id, *names, **fields):
    tags = [("Name", name) for name in names]
    return {"kind": "volume", "snapshot_id": snapshot_id, "tags": tags, **fields}


def snapshots(spark, *records):
    return table(spark, "snapshots", *records, region=EAST, created_at=OLD)


def volumes(spark, *ids):
    records = ({"volume_id": volume_id} for volume_id in ids)
    return table(
        spark, "disk_volumes", *records, region=EAST, tags=[("SNAP_AUTOMATE", "app")]
    )


def test_only_manual_snapshots_before_cutoff_expire(spark):
    snapshots_df = snapshots(
        spark,
        db_snapshot("day-before", created_at=datetime(2024, 3, 6, 23, 59, 59)),
        db_snapshot("on-cutoff", created_at=datetime(2024, 3, 7)),
        db_snapshot("undated", created_at=None),
        db_snapshot("automated", snapshot_type="automated"),
        db_snapshot("copy", region=WEST),
        db_snapshot("elsewhere", region="eu-west-1"),
    )
    expired_df = find_expired_snapshots(stacks(spark, "app"), snapshots_df, DAY)
    assert collect_sorted_rows(expired_df, "snapshot_id") == [
        ("copy",),
        ("day-before",),
    ]


def test_snapshot_is_assigned_to_every_stack_with_a_matching_prefix(spark):
    stacks_df = stacks(spark, "app", "app-1", "app_1", "app-save", "app-save-x")
    snapshots_df = snapshots(
        spark,
        volume_snapshot("s1", "app-10-save-1"),
        volume_snapshot("s2", "app-1-save-"),
        volume_snapshot("s3", "app-save-x-save-1"),
        volume_snapshot("s4", "app-save-save-1"),
    )
    assert_rows(
        find_expired_snapshots(stacks_df, snapshots_df, DAY).select(
            "snapshot_id", "instance_nm"
        ),
        [
            ("s2", "app-1"),
            ("s3", "app"),
            ("s3", "app-save-x"),
            ("s4", "app"),
            ("s4", "app-save"),
        ],
    )
    assert_rows(
        find_name_conflicts(stacks_df, snapshots_df),
        [("app", "app-save", 1), ("app", "app-save-x", 1)],
    )


def test_daily_backup_skips_and_reports_existing_snapshot_kind(spark, tmp_path):
    stacks_df = stacks(spark, "app").union(
        table(spark, "stacks", {"instance_nm": "bad", "retention_days": "7d"})
    )
    listing_df = snapshots(
        spark,
        db_snapshot("today", "app-save-20240310", state="creating", created_at=None),
        db_snapshot("old-db"),
        volume_snapshot(
            "only-in-target", "app-save-20240310", region=WEST, created_at=None
        ),
        volume_snapshot("old-volume", "app-save-20240101"),
    )
    result = run_daily_backup(
        stacks_df, listing_df, volumes(spark, "v1", "v1"), DAY, str(tmp_path)
    )

    name = "app-save-20240310"
    tags = (
        ("INSTANCE_GROUP", "web"),
        ("ENV_LEVEL", "prod"),
        ("APP_OWNER", None),
        ("Name", name),
    )
    assert collect_sorted_rows(
        result.actions, "action", "region", "resource_id", "encryption_key", "tags"
    ) == [
        ("copy", WEST, "v1", "key-volume", tags),
        ("create", EAST, "v1", None, tags),
        ("delete", EAST, "old-volume", None, None),
    ]
    assert collect_sorted_rows(result.rejected_stacks, "instance_nm", "reason") == [
        ("bad", "invalid_retention")
    ]
    ((_, topic, status_code, message),) = collect_sorted_rows(result.notifications)
    assert (topic, status_code) == ("backups", 2)
    assert message.split("\n")[1:] == [
        f"RDS snap {name} already exists",
        f"create EBS snap {name}",
        "1 to create and copy, 1 to delete",
    ]
    for listing_df in (volumes(spark, "v1"), volumes(spark, "v2", "v10", "v2")):
        lines_df = write_notification_lines(
            result.status, listing_df, DAY, OLD, str(tmp_path)
        )
    assert collect_sorted_rows(lines_df, "seq", "line") == [
        (1, f"RDS and EBS manual snapshots via Lambda: {name}: 2024-01-01 00:00:00"),
        (2, f"RDS snap {name} already exists"),
        (3, f"create EBS snap {name}"),
        (4, "EC2 volume ID is v10"),
        (5, "EC2 volume ID is v2"),
    ]


def test_rerun_appends_only_new_actions_per_day(spark, tmp_path):
    def run(day, *volume_ids):
        tables = stacks(spark, "app"), snapshots(spark), volumes(spark, *volume_ids)
        return run_daily_backup(*tables, day, str(tmp_path)).actions.count()

    assert [run(DAY, "v1"), run(DAY, "v1"), run(DAY, "v1", "v2")] == [4, 4, 6]
    assert run(date(2024, 3, 11), "v1") == 4
    assert spark.read.parquet(str(tmp_path / "actions")).count() == 10


def test_snapshot_creation_is_idempotent(spark, tmp_path):
    tables = stacks(spark, "app"), snapshots(spark), volumes(spark, "v1")
    run_snapshot_creation(*tables, DAY, str(tmp_path))
    actions_df = run_snapshot_creation(*tables, DAY, str(tmp_path))
    assert collect_sorted_rows(actions_df, "kind", "resource_id") == [
        ("db", "app"),
        ("volume", "v1"),
    ]


def test_each_failed_copy_triggers_one_retry(spark, tmp_path):
    def run_catch_up(*copies):
        copy_records = [
            db_snapshot(copy_id, region=WEST, source_snapshot_id="s1", state=state)
            for copy_id, state in copies
        ]
        snapshots_df = snapshots(
            spark, db_snapshot("s1", "app-save-20240301"), *copy_records
        )
        missing_df = run_copy_catch_up(
            stacks(spark, "app"), snapshots_df, str(tmp_path)
        )
        return missing_df.count(), len(pq.read_table(tmp_path / "copy_actions"))

    assert run_catch_up() == run_catch_up() == (1, 1)
    assert run_catch_up(("c1", "creating")) == (0, 1)
    assert run_catch_up(("c1", "creating"), ("c1", "failed")) == (1, 2)
    assert run_catch_up() == (1, 2)
    assert run_catch_up(("c2", "failed")) == run_catch_up(("c2", "failed")) == (1, 3)
    assert run_catch_up(("c2", "failed"), ("c3", "available")) == (0, 3)


def test_stack_is_at_risk_only_while_backup_is_due(spark):
    def make_recovery_point(stack, day, **fields):
        name = f"{stack}-save-{day}"
        return [
            {**db_snapshot(f"db-{name}", name, instance_nm=stack), **fields},
            {**volume_snapshot(f"volume-{name}", name, state="completed"), **fields},
        ]

    pending = make_recovery_point(
        "begun", "20240310", state="pending", created_at=datetime(2024, 3, 10)
    )
    snapshots_df = snapshots(
        spark,
        *make_recovery_point("due", "20240101"),
        *make_recovery_point("begun", "20240101"),
        *pending,
    )
    at_risk_df = find_at_risk_stacks(stacks(spark, "due", "begun"), snapshots_df, DAY)
    assert_rows(at_risk_df, [("due", EAST, date(2024, 1, 1))])


def test_volume_restore_skips_copies_being_deleted(spark):
    def make_copy(index, state, seen_day):
        fields = {"state": state, "seen_at": datetime(2024, 2, seen_day)}
        return volume_snapshot(
            f"c{index}", source_snapshot_id=f"s{index}", region=WEST, **fields
        )

    source_snapshots = (
        volume_snapshot(f"s{day}", volume_id="v1", created_at=OLD.replace(day=day))
        for day in (1, 2)
    )
    copies = (
        make_copy(1, "completed", 1),
        make_copy(2, "completed", 1),
        make_copy(2, "deleting", 2),
    )
    snapshots_df = snapshots(spark, *source_snapshots, *copies)
    latest_copies_df = get_latest_volume_copies(
        stacks(spark, "app"), volumes(spark, "v1"), snapshots_df
    )
    assert_rows(latest_copies_df, [("app", "v1", WEST, "c1", OLD)])
