"""Server image drift detection. ``fleet`` is the output of ``extract_identity``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when, zeroifnull

from stowline.operators.changes import latest_per_key
from stowline.operators.joins import join_skewed_to_summary
from stowline.plans.rollout.manifests import Manifests, diff_manifest_versions

CURRENT = "current"
STALE = "stale"
UNKNOWN = "unknown"

_ACCOUNT_REGION_KEYS = ["account", "region"]


def _classify_drift(target_image_col: str) -> Column:
    """Classify drift by image ID rather than age, so a manifest can also roll a fleet back."""
    has_drifted = col(target_image_col) != col("image_id")
    return when(has_drifted, STALE).when(~has_drifted, CURRENT).otherwise(UNKNOWN)


def with_image_drift(fleet: DataFrame, manifests: Manifests) -> DataFrame:
    """Add the current manifest's ``latest_image_id`` and the server's ``drift`` from it."""
    latest = manifests.current().latest_images().drop("manifest_id")
    return fleet.join(latest, _ACCOUNT_REGION_KEYS, "left").withColumn(
        "drift", _classify_drift("latest_image_id")
    )


def find_stale_servers(fleet: DataFrame, manifests: Manifests) -> DataFrame:
    """Return the servers to replace, excluding those with no target image in the manifest."""
    return with_image_drift(fleet, manifests).filter(
        col("latest_image_id") != col("image_id")
    )


def with_image_name(
    df: DataFrame,
    images: DataFrame,
    id_col: str,
    output_col: str,
    owned_only: bool = False,
) -> DataFrame:
    """Add the image name. With ``owned_only``, match only images owned by the row's ``account``."""
    catalog = images.withColumnsRenamed(
        {"image_id": id_col, "image_name": output_col, "owner_account": "account"}
    )
    join_keys = [id_col, "account"] if owned_only else [id_col]
    return df.join(catalog.select(*join_keys, output_col), join_keys, "left")


def build_drift_report(
    fleet: DataFrame, manifests: Manifests, images: DataFrame
) -> DataFrame:
    """Return each server's drift status, account name, and current and latest image names."""
    accounts = manifests.current().account_names().drop("manifest_id")
    report = with_image_drift(fleet, manifests).join(accounts, "account", "left")
    report = with_image_name(
        report, images, "image_id", "current_image_name", owned_only=True
    )
    report = with_image_name(report, images, "latest_image_id", "latest_image_name")
    return report.select(
        "instance_id",
        *_ACCOUNT_REGION_KEYS,
        "account_name",
        "latest_image_id",
        "current_image_name",
        "latest_image_name",
        "drift",
    )


def compute_catalog_drift(fleet: DataFrame, images: DataFrame) -> DataFrame:
    """Compute each server's drift from the newest image its account owns in its region."""
    owned_images = images.select(
        col("owner_account").alias("account"),
        "region",
        "created_at",
        col("image_id").alias("newest_image_id"),
        col("image_name").alias("newest_image_name"),
    )
    newest_images = latest_per_key(
        owned_images, _ACCOUNT_REGION_KEYS, ["created_at", "newest_image_id"]
    )
    return join_skewed_to_summary(
        fleet, newest_images, _ACCOUNT_REGION_KEYS, "left"
    ).select(
        "instance_id",
        "newest_image_id",
        "newest_image_name",
        _classify_drift("newest_image_id").alias("drift"),
    )


def summarise_drift(fleet: DataFrame, manifests: Manifests) -> DataFrame:
    """Aggregate drift counts, stale share and oldest stale launch time by account and region."""
    drift = col("drift")
    image_stats = fleet.groupBy(*_ACCOUNT_REGION_KEYS, "image_id").agg(
        F.count("*").alias("servers"), F.min("launched_at").alias("launched_at")
    )
    counts = {
        label: F.sum(when(drift == label, col("servers")).otherwise(0))
        for label in (CURRENT, STALE, UNKNOWN)
    }
    by_account_region = with_image_drift(image_stats, manifests).groupBy(
        *_ACCOUNT_REGION_KEYS
    )
    return by_account_region.agg(
        *(count.alias(f"{label}_count") for label, count in counts.items()),
        try_divide(counts[STALE], counts[CURRENT] + counts[STALE]).alias("stale_share"),
        F.min(when(drift == STALE, col("launched_at"))).alias("oldest_stale_launch"),
    )


def compute_change_impact(fleet: DataFrame, manifests: Manifests) -> DataFrame:
    """Count the servers still running the old image for each change between manifest versions."""
    server_counts = fleet.groupBy(
        *_ACCOUNT_REGION_KEYS, col("image_id").alias("old_image_id")
    ).count()
    changes = diff_manifest_versions(manifests).join(
        server_counts, [*_ACCOUNT_REGION_KEYS, "old_image_id"], "left"
    )
    return changes.select(
        "manifest_id",
        *_ACCOUNT_REGION_KEYS,
        "old_image_id",
        "new_image_id",
        zeroifnull("count").alias("servers_on_old"),
    )
