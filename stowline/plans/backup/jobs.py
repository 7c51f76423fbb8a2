"""Backup jobs that write planned actions to tables. They do not call any cloud APIs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count_if,
    format_string,
    inline,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from stowline.functions.states import DB, VOLUME_KIND
from stowline.functions.times import start_of_day, timestamp_ntz_lit
from stowline.operators.ordered import add_row_number
from stowline.plans.backup.copies import (
    copy_description,
    get_existing_copies,
    plan_missing_copies,
    snapshot_tags,
)
from stowline.plans.backup.creation import plan_snapshots, compute_run_status
from stowline.plans.backup.expiry import plan_deletions
from stowline.plans.backup.policy import copy_key, notification_header, retention
from stowline.sources.parquet import overwrite_parquet
from stowline.sources.stored import append_new
from stowline.workspace import materialize, run_concurrently

# Notification text: the label for each snapshot kind and the prefix for volume lines.
KIND_LABELS = {DB: "RDS", VOLUME_KIND: "EBS"}
VOLUME_LINE_PREFIX = "EC2 volume ID is "


@dataclass(frozen=True)
class DailyBackupResult:
    """Output tables of a daily backup run."""

    actions: DataFrame
    status: DataFrame
    notifications: DataFrame
    rejected_stacks: DataFrame


def run_daily_backup(
    stacks: DataFrame,
    snapshots: DataFrame,
    volumes: DataFrame,
    run_day: date,
    output_dir: str,
    started_at: datetime | None = None,
) -> DailyBackupResult:
    """Plan the day's create, copy and delete actions for all stacks, and write per-stack reports.

    Each table is written to ``<output_dir>/<table>/run_day=<day>``. Stacks with an invalid
    retention are rejected and get no actions. A rerun overwrites the reports and appends only new
    actions. Notifications are timestamped ``started_at``, by default the start of the run day.
    """

    def get_partition_path(table: str) -> str:
        return f"{output_dir}/{table}/run_day={run_day}"

    is_valid = retention().isNotNull()
    rejected = stacks.filter(~is_valid).withColumn("reason", lit("invalid_retention"))
    status = compute_run_status(stacks.filter(is_valid), snapshots, run_day)
    status = overwrite_parquet(status, get_partition_path("status"))
    actions = append_new(
        plan_actions(status, snapshots, volumes, run_day),
        get_partition_path("actions"),
        keys=["instance_nm", "kind", "action", "region", "resource_id"],
    )
    start_ts = timestamp_ntz_lit(started_at) if started_at else start_of_day(run_day)
    write_tasks = [
        lambda: overwrite_parquet(
            build_notifications(status, actions, start_ts),
            get_partition_path("notifications"),
        ),
        lambda: overwrite_parquet(rejected, get_partition_path("rejected_stacks")),
    ]
    return DailyBackupResult(
        actions, status, *run_concurrently(stacks.sparkSession, write_tasks)
    )


def plan_actions(
    status: DataFrame, snapshots: DataFrame, volumes: DataFrame, run_day: date
) -> DataFrame:
    """Plan a create and copy per missing snapshot, and a delete per expired one of a due kind."""

    def build_action(
        action: str, region_col: str, description: Column, encryption_key: Column
    ) -> Column:
        return struct(
            lit(action).alias("action"),
            col(region_col).alias("region"),
            description.alias("description"),
            encryption_key.cast("string").alias("encryption_key"),
        )

    action_structs = array(
        build_action("create", "region", col("description"), lit(None)),
        build_action("copy", "target_region", copy_description(), copy_key()),
    )
    creates_and_copies = plan_snapshots(status, volumes).select(
        "instance_nm",
        "kind",
        "resource_id",
        inline(action_structs),
        "snapshot_name",
        snapshot_tags().alias("tags"),
    )
    deletions = plan_deletions(status, snapshots, run_day).withColumn(
        "action", lit("delete")
    )
    deletions = deletions.withColumnRenamed("snapshot_id", "resource_id")
    return creates_and_copies.unionByName(deletions, allowMissingColumns=True)


def build_notifications(
    status: DataFrame, actions: DataFrame, started_at: Column
) -> DataFrame:
    """Return each stack's ``topic``, ``status_code`` and ``notification`` text.

    The text counts snapshots instead of listing them, so it stays short even for large stacks.
    """

    def format_section(kind: str) -> Column:
        counts = zeroifnull(f"{kind}_create"), zeroifnull(f"{kind}_delete")
        counts_line = format_string("%d to create and copy, %d to delete", *counts)
        return concat_ws(
            "\n", _kind_summary_line(kind), when(col(f"{kind}_due"), counts_line)
        )

    action_counts = actions.groupBy("instance_nm").agg(
        *(
            count_if((col("kind") == kind) & (col("action") == action)).alias(
                f"{kind}_{action}"
            )
            for kind in KIND_LABELS
            for action in ("create", "delete")
        )
    )
    header = notification_header(col("snapshot_name"), started_at)
    message = concat_ws("\n", header, *map(format_section, KIND_LABELS))
    return status.join(action_counts, "instance_nm", "left").select(
        "instance_nm", "topic", "status_code", message.alias("notification")
    )


def _kind_summary_line(kind: str) -> Column:
    label = concat(lit(f"{KIND_LABELS[kind]} snap "), "snapshot_name")
    skipped_line = concat(label, lit(" already exists"))
    return when(col(f"{kind}_due"), concat(lit("create "), label)).otherwise(
        skipped_line
    )


def write_notification_lines(
    status: DataFrame,
    volumes: DataFrame,
    run_day: date,
    started_at: datetime,
    output_dir: str,
) -> DataFrame:
    """Overwrite the day's ``notification_lines`` partition, listing every volume to snapshot.

    Each line is stored as its own row, so a stack's message can be of any length.
    """
    header = notification_header(col("snapshot_name"), timestamp_ntz_lit(started_at))
    summary_exprs = [header, *map(_kind_summary_line, KIND_LABELS)]
    summary_lines = status.select(
        "instance_nm", "topic", posexplode(array(*summary_exprs))
    )
    summary_lines = summary_lines.select("instance_nm", col("pos") + 1, "topic", "col")

    due_volumes = plan_snapshots(status, volumes).filter(col("kind") == VOLUME_KIND)
    due_volumes = due_volumes.select("instance_nm", "topic", "resource_id")
    volume_lines = add_row_number(
        due_volumes, ["instance_nm"], ["resource_id"], "number"
    ).select(
        "instance_nm",
        (col("number") + len(summary_exprs)).alias("seq"),
        "topic",
        concat(lit(VOLUME_LINE_PREFIX), "resource_id").alias("line"),
    )
    return overwrite_parquet(
        volume_lines.union(summary_lines),
        f"{output_dir}/notification_lines/run_day={run_day}",
    )


def run_snapshot_creation(
    stacks: DataFrame,
    snapshots: DataFrame,
    volumes: DataFrame,
    run_day: date,
    output_dir: str,
) -> DataFrame:
    """Append create actions for missing snapshots, and return all of the day's create actions.

    This job does not wait for snapshots to complete: ``run_copy_catch_up`` copies them later.
    """
    status = materialize(compute_run_status(stacks, snapshots, run_day), "status")
    create_actions = plan_snapshots(status, volumes).select(
        "instance_nm", "kind", "resource_id", "region", "snapshot_name", "description"
    )
    keys = ["instance_nm", "kind", "resource_id"]
    return append_new(
        create_actions, f"{output_dir}/create_actions/run_day={run_day}", keys
    )


def run_copy_catch_up(
    stacks: DataFrame, snapshots: DataFrame, output_dir: str
) -> DataFrame:
    """Append new ``copy_actions`` and return all missing copies, including those already requested.

    A copy is retried after each newly observed failure. Failed copies are soon deleted and drop out
    of the snapshot listing, so the full failure history is persisted in ``failed_copies``.
    """
    existing = get_existing_copies(snapshots)
    failed = append_new(
        existing.filter("failed"), f"{output_dir}/failed_copies", existing.columns
    )
    missing = plan_missing_copies(
        stacks, snapshots, existing.filter(~col("failed")).union(failed)
    )
    missing = overwrite_parquet(missing, f"{output_dir}/missing_copies")
    keys = ["instance_nm", "kind", "snapshot_id", "snapshot_name", "attempt"]
    append_new(missing, f"{output_dir}/copy_actions", keys)
    return missing
