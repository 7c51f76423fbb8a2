"""Search inventories for resources by tag or state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, bool_or, col, concat, lit

from stowline.functions.states import VOLUME_KIND, is_detached, is_ready
from stowline.functions.tags import NAME_TAG, first_tag_value, has_tag_key
from stowline.operators.filters import filter_by_tag_key_and_value, filter_by_tag_pair


def find_groups_by_tag(groups: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Return scaling groups where a single tag matches both ``key`` and one of ``values``.

    The result includes each group's first Name tag value as ``name_tag``.
    """
    name_tag = first_tag_value(col("tags"), NAME_TAG).alias("name_tag")
    matches = filter_by_tag_pair(groups, key, values)
    return matches.select(
        "group_name", "region", "desired_capacity", name_tag
    ).distinct()


def find_volume_snapshots_by_tag(
    snapshots: DataFrame, key: str, pattern: str
) -> DataFrame:
    """Find volume snapshots by tag key and wildcard value, matched independently.

    ``same_tag`` is false when the key and value only matched on different tags, which is usually
    an unintended match.
    """
    matched_tags = col("matched_tags")
    matches = filter_by_tag_key_and_value(
        snapshots.filter(col("kind") == VOLUME_KIND), key, pattern
    )
    return (
        matches.select(
            "snapshot_id",
            array_min(matched_tags["tag_value"]).alias("value"),
            has_tag_key(matched_tags, key).alias("same_tag"),
        )
        .groupBy("snapshot_id")
        .agg(
            F.min("value").alias("matched_value"), bool_or("same_tag").alias("same_tag")
        )
    )


def find_ready_resources(snapshots: DataFrame, volumes: DataFrame) -> DataFrame:
    """Return completed snapshots, with the time each was first seen ready, and detached volumes."""
    ready_snapshots = (
        snapshots.filter(is_ready())
        .groupBy(
            concat("kind", lit("_snapshot")).alias("resource_type"),
            "region",
            col("snapshot_id").alias("resource_id"),
        )
        .agg(F.min("seen_at").alias("ready_at"))
    )
    detached_volumes = volumes.filter(is_detached()).select(
        lit("volume").alias("resource_type"),
        "region",
        col("volume_id").alias("resource_id"),
    )
    return ready_snapshots.unionByName(
        detached_volumes.distinct(), allowMissingColumns=True
    )
