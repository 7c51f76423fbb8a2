"""Constants and column expressions for snapshot and volume states."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, when

# Snapshot kinds.
DB = "db"
VOLUME_KIND = "volume"
SNAPSHOT_KINDS = (DB, VOLUME_KIND)

# Terminal states of snapshot and detach operations.
DB_READY = "available"
VOLUME_READY = "completed"
FAILED_STATES = ("failed", "error")
DETACHED = "available"

# State of a snapshot that is being deleted.
DELETING = "deleting"


def is_ready() -> Column:
    """Check whether a snapshot observation has a ready state (case-sensitive)."""
    kind, state = col("kind"), col("state")
    return ((kind == DB) & (state == DB_READY)) | (
        (kind == VOLUME_KIND) & (state == VOLUME_READY)
    )


def is_failed() -> Column:
    """Check whether a snapshot observation has a failed state (case-sensitive)."""
    return col("state").isin(*FAILED_STATES)


def is_detached() -> Column:
    """Check whether a volume is detached (case-insensitive). Returns false for a null state."""
    return lower("state").eqNullSafe(DETACHED)


def first_ready_at() -> Column:
    """Aggregate to the earliest time a snapshot was observed as ready, or null if it never was."""
    return F.min(when(is_ready(), col("seen_at")))
