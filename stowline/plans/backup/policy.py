"""Resolve a stack's backup policy from its raw settings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, date_sub, lit, trim, when

from stowline.functions.states import DB
from stowline.functions.tags import APP_OWNER_TAG, ENV_LEVEL_TAG, INSTANCE_GROUP_TAG
from stowline.functions.times import format_compact_date, format_timestamp

# A stack runs in one of two regions and replicates to the other. The first is the fallback.
DEFAULT_REGION = "us-east-1"
ALTERNATE_REGION = "us-west-2"
REGIONS = (DEFAULT_REGION, ALTERNATE_REGION)

# A daily snapshot is named <stack>-save-<yyyyMMdd>.
NAME_INFIX = "-save-"

# Title at the start of every backup run notification.
NOTIFICATION_TITLE = "RDS and EBS manual snapshots via Lambda"

# Tags applied to every snapshot, mapped to the stack setting that supplies each value.
STANDARD_TAGS = {
    INSTANCE_GROUP_TAG: "instance_group",
    ENV_LEVEL_TAG: "env_level",
    APP_OWNER_TAG: "app_owner",
}


def snapshot_name(day: Column) -> Column:
    """Build the daily snapshot name for the row's ``instance_nm``."""
    return concat("instance_nm", lit(NAME_INFIX), format_compact_date(day))


def notification_header(name: Column, started_at: Column) -> Column:
    """Build the notification header line from the snapshot name and run start time."""
    return concat_ws(": ", lit(NOTIFICATION_TITLE), name, format_timestamp(started_at))


def standard_tags() -> dict[str, Column]:
    """Map each standard tag key to the stack setting column that holds its value."""
    return {key: col(setting) for key, setting in STANDARD_TAGS.items()}


def copy_key() -> Column:
    """Return the stack's encryption key for copies of the row's ``kind``."""
    return when(col("kind") == DB, col("db_key")).otherwise(col("volume_key"))


def live_region() -> Column:
    """Return the region the stack runs in: the alternate on an exact match, else the default."""
    is_alternate = col("source_region") == ALTERNATE_REGION
    return when(is_alternate, ALTERNATE_REGION).otherwise(DEFAULT_REGION)


def target_region() -> Column:
    """Return the destination region for the stack's recovery copies."""
    return when(live_region() == DEFAULT_REGION, ALTERNATE_REGION).otherwise(
        DEFAULT_REGION
    )


def with_live_region(stacks: DataFrame) -> DataFrame:
    """Add ``target_region``, and the live region as the join key ``region``."""
    return stacks.withColumns(
        {"region": live_region(), "target_region": target_region()}
    )


def retention() -> Column:
    """Parse ``retention_days`` as an int; null unless it is one to four digits after trimming."""
    days = trim("retention_days")
    return when(days.rlike(r"\A[0-9]{1,4}\z"), days.try_cast("int"))


def cutoff(run_day: date) -> Column:
    """Return the earliest snapshot creation date to retain, or null without a valid retention."""
    return date_sub(lit(run_day), retention())


def check_policies(stacks: DataFrame, run_day: date) -> DataFrame:
    """Resolve each stack's effective policy for the run day and list its missing settings."""
    missing_settings = (
        when(col(setting).isNull(), setting) for setting in stacks.columns
    )
    return stacks.select(
        "instance_nm",
        live_region().alias("live_region"),
        target_region().alias("target_region"),
        (~col("source_region").eqNullSafe(live_region())).alias("region_defaulted"),
        snapshot_name(lit(run_day)).alias("snapshot_name"),
        retention().alias("retention"),
        cutoff(run_day).alias("cutoff"),
        concat_ws(",", *missing_settings).alias("missing_settings"),
    )
