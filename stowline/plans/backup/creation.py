"""Daily snapshot creation: which snapshots are due, their parameters and their tags."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    when,
)

from stowline.functions.states import DB, VOLUME_KIND
from stowline.functions.tags import BACKUP_TAG, NAME_TAG, tag_list, drop_tags
from stowline.plans.backup.ownership import (
    get_backup_tagged_volumes,
    get_daily_observations,
)
from stowline.plans.backup.policy import (
    STANDARD_TAGS,
    cutoff,
    with_live_region,
    snapshot_name,
    standard_tags,
)

# Added to a run's status code for each kind whose snapshot already exists.
STATUS_ALREADY_EXISTS = 2

# Description prefix for a new volume snapshot; the stack name is appended.
VOLUME_DESCRIPTION_PREFIX = f"snap of volume having tag {BACKUP_TAG}="


def compute_run_status(
    stacks: DataFrame, snapshots: DataFrame, run_day: date
) -> DataFrame:
    """Return each stack with its resolved policy, ``db_due``, ``volume_due`` and ``status_code``.

    A kind is due unless a snapshot with today's name exists in the live region, in any state. All
    volumes of a stack share that name, so one volume snapshot is enough.
    """
    existing = (
        get_daily_observations(snapshots, run_day)
        .groupBy("instance_nm", "region")
        .agg(*(bool_or(col("kind") == kind).alias(kind) for kind in (DB, VOLUME_KIND)))
    )
    has_db, has_volume = (coalesce(kind, lit(False)) for kind in (DB, VOLUME_KIND))
    status_cols = {
        "snapshot_name": snapshot_name(lit(run_day)),
        "cutoff": cutoff(run_day),
        "db_due": ~has_db,
        "volume_due": ~has_volume,
        "status_code": (has_db.cast("int") + has_volume.cast("int"))
        * STATUS_ALREADY_EXISTS,
    }
    joined = with_live_region(stacks).join(existing, ["instance_nm", "region"], "left")
    return joined.withColumns(status_cols).drop(DB, VOLUME_KIND)


def is_due() -> Column:
    """Return whether the row's ``kind`` is due according to its run status columns."""
    return when(col("kind") == DB, col("db_due")).otherwise(col("volume_due"))


def plan_snapshots(status: DataFrame, volumes: DataFrame) -> DataFrame:
    """Return the snapshots to create, with run status, ``kind``, ``resource_id``, ``description``.

    There is one row per due database, and one per volume of each stack whose volumes are due.
    """
    db_snapshots = status.filter("db_due").withColumns(
        {"kind": lit(DB), "resource_id": col("instance_nm")}
    )
    description = concat(lit(VOLUME_DESCRIPTION_PREFIX), "instance_nm")
    volume_snapshots = (
        get_backup_tagged_volumes(volumes)
        .withColumnRenamed("volume_id", "resource_id")
        .join(status.filter("volume_due"), ["instance_nm", "region"])
        .withColumns({"kind": lit(VOLUME_KIND), "description": description})
    )
    return db_snapshots.unionByName(volume_snapshots, allowMissingColumns=True)


def plan_volume_snapshot_tags(
    stacks: DataFrame, volumes: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the expected tags for every snapshot of a stack's volumes, one row per tag.

    Snapshots are matched by volume rather than by name, because a run that is interrupted between
    creation and tagging leaves them untagged.
    """
    stack_volumes = get_backup_tagged_volumes(volumes).join(
        with_live_region(stacks), ["instance_nm", "region"]
    )
    observations = snapshots.filter(
        (col("kind") == VOLUME_KIND) & col("created_at").isNotNull()
    )
    managed_tags = {**standard_tags(), NAME_TAG: snapshot_name(col("created_at"))}
    # Null is a placeholder for the managed tags, built once the earliest ``created_at`` is known.
    tags_with_placeholder = array_append(
        drop_tags(col("tags"), managed_tags), lit(None)
    )
    tag = col("tag")
    resolved_tags = when(tag.isNull(), tag_list(managed_tags)).otherwise(array(tag))
    return (
        observations.select("snapshot_id", "volume_id", "created_at", "tags")
        .withColumn("tag", explode(tags_with_placeholder))
        .join(stack_volumes, "volume_id")
        .groupBy("instance_nm", *STANDARD_TAGS.values(), "snapshot_id", "tag")
        .agg(F.min("created_at").alias("created_at"))
        .select("instance_nm", "snapshot_id", inline(resolved_tags))
    )
