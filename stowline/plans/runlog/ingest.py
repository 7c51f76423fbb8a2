"""Ingest raw backup run log files, including multiline messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    regexp_extract,
    replace,
    size,
    sort_array,
    split,
    struct,
    when,
)

from stowline.functions.evaluation import once
from stowline.operators.ordered import ROW, SLICE, NearestNonNull, OrderedGroups
from stowline.sources.delimited import lines_by_split
from stowline.sources.parquet import overwrite_parquet
from stowline.workspace import materialize

# A record is '<time> - <stack> - <level> - <message>', with a comma before the milliseconds.
SEPARATOR = " - "
_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}"


def load_log_files(spark: SparkSession, log_dir: str, target: str) -> DataFrame:
    """Overwrite the target with parsed log records, each with its ``line_count``, and return them.

    A record begins at each line that starts with a valid timestamp, and may span input splits.
    Lines before a file's first record are dropped.
    """
    position = struct(SLICE, ROW)
    record_start = when(_parse_leading_timestamp(col("line")).isNotNull(), position)
    lines = materialize(
        lines_by_split(spark, log_dir).withColumn("opening", record_start), "lines"
    )
    filled = (
        OrderedGroups(lines, ["file"])
        .scan(opened=NearestNonNull(col("opening")))
        .sliced
    )
    sorted_lines = sort_array(collect_list(position.withField("line", col("line"))))[
        "line"
    ]
    records = (
        filled.groupBy("file", coalesce("opening", "opened").alias("record"))
        .agg(sorted_lines.alias("lines"))
        .filter(col("record").isNotNull())
        .withColumn("fields", once(split(array_join("lines", "\n"), SEPARATOR, 4)))
    )
    parsed_records = records.select(
        _parse_leading_timestamp(get("lines", 0)).alias("logged_at"),
        get("fields", 1).alias("instance_nm"),
        get("fields", 2).alias("log_level"),
        get("fields", 3).alias("message"),
        size("lines").alias("line_count"),
    )
    return overwrite_parquet(parsed_records, target)


def _parse_leading_timestamp(line: Column) -> Column:
    text = regexp_extract(line, f"^({_TIMESTAMP_PATTERN}){SEPARATOR}", 1)
    return replace(text, lit(","), lit(".")).try_cast("timestamp_ntz")
