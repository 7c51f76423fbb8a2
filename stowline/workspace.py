"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import operator
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from stowline.sources.files import FileSystemClient

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_TEMPORARY_FOLDER: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stowline-"))
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder, grouped by application for easy cleanup."""
    app_id = spark.sparkContext.applicationId
    parent = _TEMPORARY_FOLDER.get() or f"{shared_folder(spark)}/stowline-{app_id}"
    return f"{parent}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Truncate lineage by writing the rows to the shared folder and reading them back.

    Unlike ``checkpoint()``, a Parquet table allows downstream column pruning and gives the planner
    its actual size instead of an estimate that multiplies with every join in a loop.
    """
    return _read_back(rows, new_work_path(rows.sparkSession, purpose))


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    folder = new_work_path(spark, purpose)
    with _temporary_workspace(spark, beside=folder):
        return _read_back(compute(), folder)


def materialize_with_counts(
    rows: DataFrame, purpose: str, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize the rows and, in the same pass, count those that meet each condition."""
    observation = Observation()
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    return materialize(rows.observe(observation, *counts), purpose), observation.get


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable], max_workers: int | None = None
) -> list:
    """Run independent steps in threads so their Spark jobs overlap, and return the results."""
    # Each wrapper has a copy of the caller's local properties, which threads must not share.
    thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(operator.call, thread_targets))


def _read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def _temporary_workspace(spark: SparkSession, beside: str) -> Iterator[None]:
    """Redirect this thread's work paths to a temporary folder that is deleted on exit."""
    with FileSystemClient(spark).staging_folder(beside) as temp_folder:
        token = _TEMPORARY_FOLDER.set(temp_folder)
        try:
            yield
        finally:
            _TEMPORARY_FOLDER.reset(token)
