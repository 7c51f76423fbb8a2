"""Entry points for stop/start jobs and reports over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowline.plans.power import actions, history, reach
from stowline.sources.tables import read_table, read_tables
from stowline.workspace import new_work_path

POWER_TABLES = ("power_requests", "scaling_groups", "db_instances")


def stack_stop_start_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stop or start request into actions on matching scaling groups and databases."""
    tables = read_tables(spark, data_dir, *POWER_TABLES)
    return actions.run_power_requests(
        *tables, new_work_path(spark, "power")
    ).actions.drop("status")


def power_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all requests into the inventory and return each resource's desired state."""
    tables = read_tables(spark, data_dir, *POWER_TABLES)
    return actions.merge_power_state(*tables, new_work_path(spark, "power-state"))


def power_unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested names that silently fail to match, e.g. due to a space after a comma."""
    return reach.find_unmatched_names(*read_tables(spark, data_dir, *POWER_TABLES))


def stack_power_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stacks that are stopped or started together and can share a maintenance window."""
    return reach.find_power_clusters(
        *read_tables(spark, data_dir, "stacks", "power_requests")
    )


def power_stopped_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested downtime intervals for each listed stack."""
    return history.find_stopped_periods(read_table(spark, data_dir, "power_requests"))


def backup_runs_while_stopped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backup runs that began while their stack was stopped, to find schedule conflicts."""
    tables = read_tables(spark, data_dir, "run_log", "stacks", "power_requests")
    return history.find_runs_while_stopped(*tables)
