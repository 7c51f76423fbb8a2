"""Parquet writers. Each reads back its output so that downstream steps avoid recomputing it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new directory; fail if it already exists."""
    df.write.mode("errorifexists").parquet(path)
    return _read_back(df, path)


def overwrite_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire directory, including any partially written output."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return _read_back(df, path)


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path)
