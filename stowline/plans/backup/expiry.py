"""Snapshot expiry: expired snapshots, orphan snapshots and ownership conflicts between stacks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from stowline.functions.states import SNAPSHOT_KINDS, VOLUME_KIND
from stowline.functions.times import start_of_day
from stowline.operators.joins import left_join_salting_nulls
from stowline.plans.backup.creation import is_due
from stowline.plans.backup.ownership import get_observations_with_owners
from stowline.plans.backup.policy import cutoff


def find_expired_snapshots(
    stacks: DataFrame,
    snapshots: DataFrame,
    run_day: date,
    kinds: Sequence[str] = SNAPSHOT_KINDS,
) -> DataFrame:
    """Return each stack's snapshots, in both regions, created before its cutoff date.

    One row per stack, ``kind``, ``region`` and ``snapshot_id``, with ``created_on`` and ``cutoff``.
    Stacks without a valid retention period have no expired snapshots.
    """
    return (
        _get_expired_observations(
            stacks.withColumn("cutoff", cutoff(run_day)), snapshots, run_day, kinds
        )
        .groupBy("instance_nm", "kind", "region", "snapshot_id", "cutoff")
        .agg(F.min("created_at").cast("date").alias("created_on"))
    )


def plan_deletions(status: DataFrame, snapshots: DataFrame, run_day: date) -> DataFrame:
    """Return the snapshots to delete, skipping kinds a stack already backed up on the run day."""
    due_stacks = status.filter(col("db_due") | col("volume_due"))
    policies = due_stacks.select("instance_nm", "cutoff", "db_due", "volume_due")
    expired = _get_expired_observations(
        policies, snapshots, run_day, SNAPSHOT_KINDS
    ).filter(is_due())
    return expired.select("instance_nm", "kind", "region", "snapshot_id").distinct()


def _get_expired_observations(
    policies: DataFrame, snapshots: DataFrame, run_day: date, kinds: Sequence[str]
) -> DataFrame:
    """Return expired observations. The cutoff filter is selective, so it precedes aggregation."""
    created_at = col("created_at")
    observations = get_observations_with_owners(
        snapshots.filter(created_at < start_of_day(run_day)), kinds
    )
    return observations.join(policies, "instance_nm").filter(
        created_at.cast("date") < col("cutoff")
    )


def find_orphan_snapshots(stacks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return snapshots that no stack owns and that the database service does not auto-delete."""
    known_stacks = stacks.select("instance_nm", lit(True).alias("claimed"))
    is_managed = col("claimed").isNotNull() | col("snapshot_type").eqNullSafe(
        "automated"
    )
    observations = get_observations_with_owners(snapshots, keep_all=True)
    return (
        left_join_salting_nulls(
            observations, known_stacks, "instance_nm", spread_by="snapshot_id"
        )
        .groupBy("snapshot_id")
        .agg(
            F.min("created_at").alias("created_at"),
            F.max("size_gib").alias("size_gib"),
            bool_or(is_managed).alias("looked_after"),
        )
        .filter(~col("looked_after"))
        .drop("looked_after")
    )


def find_name_conflicts(stacks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return pairs of stacks that own the same volume snapshots, with the shared snapshot count.

    Snapshots are pre-aggregated by owner set, so pairs are generated once per distinct set rather
    than once per snapshot. A set of n owners expands to n(n-1)/2 result rows, so the collected set
    stays small relative to the result.
    """
    owner_sets = (
        get_observations_with_owners(snapshots, [VOLUME_KIND])
        .join(stacks, "instance_nm", "left_semi")
        .groupBy("snapshot_id")
        .agg(sort_array(collect_set("instance_nm")).alias("rivals"))
        .filter(size("rivals") > 1)
        .groupBy("rivals")
        .agg(count("*").alias("snapshots"))
    )
    remaining_owners = F.slice("rivals", col("index") + 2, size("rivals"))
    return (
        owner_sets.select("*", posexplode("rivals").alias("index", "stack_a"))
        .repartition(
            stacks.sparkSession.sparkContext.defaultParallelism, "rivals", "index"
        )
        .select("stack_a", explode(remaining_owners).alias("stack_b"), "snapshots")
        .groupBy("stack_a", "stack_b")
        .agg(F.sum("snapshots").alias("shared_snapshots"))
    )


def compare_retentions(
    stacks: DataFrame, snapshots: DataFrame, run_day: date, candidates: Sequence[int]
) -> DataFrame:
    """Return expired count, expired GiB and retained count per stack and candidate retention."""
    owned_snapshots = (
        get_observations_with_owners(snapshots.filter(col("created_at").isNotNull()))
        .groupBy("instance_nm", "snapshot_id")
        .agg(
            F.min("created_at").alias("created_at"), F.max("size_gib").alias("size_gib")
        )
    )
    # Aggregate all candidates in one pass to avoid cross joining them with the snapshots.
    agg_exprs = [count("*").alias("claimed")]
    for days in candidates:
        is_expired = col("created_at") < start_of_day(run_day - timedelta(days))
        agg_exprs.append(count_if(is_expired).alias(f"count_{days}"))
        agg_exprs.append(F.sum(when(is_expired, col("size_gib"))).alias(f"gib_{days}"))

    def build_candidate_metrics(days: int) -> Column:
        return struct(
            lit(days).alias("candidate_days"),
            zeroifnull(f"count_{days}").alias("expired_count"),
            zeroifnull(f"gib_{days}").alias("expired_gib"),
            zeroifnull(col("claimed") - col(f"count_{days}")).alias("kept_count"),
        )

    totals = stacks.join(
        owned_snapshots.groupBy("instance_nm").agg(*agg_exprs), "instance_nm", "left"
    )
    return totals.select(
        "instance_nm", inline(array(*map(build_candidate_metrics, candidates)))
    )
