"""Entry points for the backup run log reports, reading tables from a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stowline.plans import RUN_DAY
from stowline.plans.runlog import runs, templates
from stowline.sources.tables import read_table


def backup_run_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's notification text: a header followed by its messages in order."""
    return runs.build_run_digest(read_table(spark, data_dir, "run_log"))


def backup_run_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stack's backup failure count, longest failure streak and last successful run."""
    return runs.build_failure_report(read_table(spark, data_dir, "run_log"))


def log_sequence_distance(
    spark: SparkSession,
    data_dir: str,
    first: str = runs.WARNING,
    second: str = runs.ERROR,
) -> DataFrame:
    """Return per-stack line distances between two log levels (WARNING and ERROR by default)."""
    return runs.compute_log_level_distances(
        read_table(spark, data_dir, "run_log"), first, second
    )


def run_message_templates(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the log message templates, flagging those that are new on the run day."""
    return templates.build_template_report(
        read_table(spark, data_dir, "run_log"), run_day
    )


def backup_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed runs by the template of their first error."""
    return templates.summarise_failure_causes(read_table(spark, data_dir, "run_log"))
