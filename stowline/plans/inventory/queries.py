"""Entry points for inventory searches and reports over the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stowline.functions.states import DB
from stowline.functions.tags import INSTANCE_GROUP_TAG, NAME_TAG
from stowline.operators.filters import filter_by_attributes
from stowline.plans.backup.policy import REGIONS
from stowline.plans.inventory import lineage, search, totals
from stowline.sources.tables import read_table, read_tables

# Inventory tables with tags, mapped to their resource key columns.
TAGGED_TABLES = {
    "snapshots": ["snapshot_id"],
    "disk_volumes": ["volume_id"],
    "scaling_groups": ["group_name", "region"],
    "servers": ["instance_id"],
}


def snapshot_attribute_filter(
    spark: SparkSession, data_dir: str, states: Sequence[str] = ("creating", "failed")
) -> DataFrame:
    """Return observations of manual database snapshots in managed regions, filtered by state."""
    return filter_by_attributes(
        read_table(spark, data_dir, "snapshots"),
        {"kind": DB, "snapshot_type": "manual", "region": REGIONS, "state": states},
        [
            "snapshot_id",
            "region",
            "instance_nm",
            "db_snapshot_name",
            "state",
            "seen_at",
        ],
    )


def group_tag_pair_filter(
    spark: SparkSession,
    data_dir: str,
    key: str = INSTANCE_GROUP_TAG,
    values: Sequence[str] = ("shared-services", "night-batch"),
) -> DataFrame:
    """Return scaling groups where a single tag matches both ``key`` and one of ``values``."""
    return search.find_groups_by_tag(
        read_table(spark, data_dir, "scaling_groups"), key, values
    )


def snapshot_tag_wildcard_filter(
    spark: SparkSession,
    data_dir: str,
    key: str = NAME_TAG,
    pattern: str = "*-save-202403*",
) -> DataFrame:
    """Find volume snapshots by tag key and wildcard value, matched independently."""
    return search.find_volume_snapshots_by_tag(
        read_table(spark, data_dir, "snapshots"), key, pattern
    )


def ready_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resources ready for further processing: completed snapshots and detached volumes."""
    return search.find_ready_resources(
        *read_tables(spark, data_dir, "snapshots", "disk_volumes")
    )


def snapshot_storage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate snapshot count and size by account, region and kind, with subtotals."""
    return totals.compute_storage_rollup(read_table(spark, data_dir, "snapshots"))


def approx_tag_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct resource and value counts per inventory and tag key."""
    return totals.estimate_tag_cardinality(
        {
            name: (read_table(spark, data_dir, name), keys)
            for name, keys in TAGGED_TABLES.items()
        }
    )


def snapshot_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each snapshot through copies and restores to its oldest existing ancestor."""
    return lineage.resolve_snapshot_lineage(
        *read_tables(spark, data_dir, "snapshots", "disk_volumes")
    )


def image_descendant_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count servers running each image or its descendants to show the impact of retiring it."""
    return lineage.summarise_image_descendants(
        *read_tables(spark, data_dir, "machine_images", "servers")
    )
