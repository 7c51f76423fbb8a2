"""Image rollout jobs and reports that read their input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowline.plans.rollout import drift, release, replacement
from stowline.plans.rollout.manifests import Manifests, validate_manifests
from stowline.plans.rollout.servers import extract_identity, with_data_volume
from stowline.sources.tables import read_table, read_tables
from stowline.workspace import new_work_path


def _read_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_identity(read_table(spark, data_dir, "servers"))


def _read_manifests(spark: SparkSession, data_dir: str) -> Manifests:
    return Manifests.from_table(read_table(spark, data_dir, "image_manifests"))


def server_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's account and region from its identity document, and its scaling group."""
    fleet = _read_fleet(spark, data_dir)
    return fleet.select("instance_id", "readable", "account", "region", "group_name")


def volume_detach_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume to detach from each server and whether it is already detached."""
    volumes = read_table(spark, data_dir, "disk_volumes")
    server_volumes = with_data_volume(_read_fleet(spark, data_dir), volumes, "inner")
    return server_volumes.select("instance_id", "volume_id", "volume_count", "detached")


def manifest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable manifests, doubled entries, and missing or unknown images."""
    images = read_table(spark, data_dir, "machine_images")
    return validate_manifests(_read_manifests(spark, data_dir), images)


def manifest_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each manifest version's changes and how many servers still run the old image."""
    return drift.compute_change_impact(
        _read_fleet(spark, data_dir), _read_manifests(spark, data_dir)
    )


def server_image_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each server as current, stale or unknown against the manifest."""
    images = read_table(spark, data_dir, "machine_images")
    return drift.build_drift_report(
        _read_fleet(spark, data_dir), _read_manifests(spark, data_dir), images
    )


def image_drift_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each server's drift against the newest catalog image for its account and region."""
    images = read_table(spark, data_dir, "machine_images")
    return drift.compute_catalog_drift(_read_fleet(spark, data_dir), images)


def image_drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the fleet's image drift from the manifest by account and region."""
    return drift.summarise_drift(
        _read_fleet(spark, data_dir), _read_manifests(spark, data_dir)
    )


def _run_rollout(spark: SparkSession, data_dir: str) -> replacement.RolloutResult:
    return replacement.run_rollout(
        _read_fleet(spark, data_dir),
        _read_manifests(spark, data_dir),
        *read_tables(
            spark, data_dir, "machine_images", "scaling_groups", "disk_volumes"
        ),
        new_work_path(spark, "rollout"),
    )


def image_rollout_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rollout job and return its plan, one row per server to replace."""
    plan = _run_rollout(spark, data_dir).plan
    return plan.drop("detached", "launched_at", "launch_config", "group_exists")


def image_rollout_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rollout job and return its numbered steps, both published and blocked."""
    result = _run_rollout(spark, data_dir)
    return result.steps.unionByName(result.blocked_steps, allowMissingColumns=True)


def rollout_preconditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the steps that are safe, and return whether each stale server may be terminated."""
    stale_servers = drift.find_stale_servers(
        _read_fleet(spark, data_dir), _read_manifests(spark, data_dir)
    )
    inventory = read_tables(
        spark, data_dir, "machine_images", "scaling_groups", "disk_volumes"
    )
    return release.release_steps(
        stale_servers, *inventory, new_work_path(spark, "release")
    ).preconditions


def cluster_rollout_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stale servers to rollout waves, replacing one server per scaling group at a time."""
    return replacement.assign_rollout_waves(
        _read_fleet(spark, data_dir), _read_manifests(spark, data_dir)
    )


def launch_config_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a rollout's new launch configurations into the scaling groups table."""
    groups, images = read_tables(spark, data_dir, "scaling_groups", "machine_images")
    fleet = _read_fleet(spark, data_dir)
    manifests = _read_manifests(spark, data_dir)
    table_dir = new_work_path(spark, "scaling-groups")
    return replacement.merge_launch_configs(groups, fleet, manifests, images, table_dir)
