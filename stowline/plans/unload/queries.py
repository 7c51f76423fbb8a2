"""Entry points for jobs on landed data, reading tables from a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from stowline.sources.tables import read_table, table_path
from stowline.workspace import new_work_path

EXPORTED_COLUMNS = (
    "entry_id",
    "table_name",
    "tablespace_name",
    "num_rows",
    "size_mb",
    "changed_at",
    "remarks",
)
