"""Inventory-wide aggregations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

# 2^14 HyperLogLog registers give a standard error of 0.8%; small counts are exact.
_SKETCH_BITS = 14


def compute_storage_rollup(snapshots: DataFrame) -> DataFrame:
    """Roll up snapshot count and GiB by account, region and kind; ``depth`` 0 is the grand total."""
    dimensions = ["account_id", "region", "kind"]
    base_totals = (
        snapshots.groupBy(*dimensions, "snapshot_id")
        .agg(F.max("size_gib").alias("gib"), F.min("created_at").alias("oldest"))
        # Pre-aggregate because rollup replicates its input once per grouping set.
        .groupBy(*dimensions)
        .agg(
            count("*").alias("count"),
            F.sum("gib").alias("gib"),
            F.min("oldest").alias("oldest"),
        )
    )
    # Rollup returns no rows for empty input, so add a placeholder to guarantee a grand total.
    placeholder_row = snapshots.sparkSession.range(0, 1, 1, 1).select()
    depth = len(dimensions) - bit_count(grouping_id())
    return (
        base_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*dimensions)
        .agg(
            depth.alias("depth"),
            zeroifnull(F.sum("count")).alias("snapshot_count"),
            zeroifnull(F.sum("gib")).alias("total_gib"),
            F.min("oldest").alias("oldest_created_at"),
        )
        .select(
            "depth", *dimensions, "snapshot_count", "total_gib", "oldest_created_at"
        )
        .filter((col("depth") == 0) | (col("snapshot_count") > 0))
    )


def estimate_tag_cardinality(
    inventories: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Count tags and estimate distinct resources and values per inventory and tag key.

    ``inventories`` maps each table name to its DataFrame and resource key columns. Tasks shuffle
    HyperLogLog sketches, so a key present on every resource costs no more than a rare one.
    """

    def hash_tags(name: str, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        # Hash the values because sketches ignore empty strings.
        value_hash = when(col("tag_value").isNotNull(), xxhash64("tag_value"))
        tags = df.select(xxhash64(*key_columns).alias("resource"), inline("tags"))
        return tags.select(
            lit(name).alias("source_table"),
            "tag_key",
            "resource",
            value_hash.alias("value"),
        )

    def estimate_distinct(column: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, _SKETCH_BITS))

    tags = reduce(
        DataFrame.union, (hash_tags(name, *spec) for name, spec in inventories.items())
    )
    return (
        tags.filter(col("tag_key").isNotNull())
        .groupBy("source_table", "tag_key")
        .agg(
            count("*").alias("tag_count"),
            estimate_distinct("resource").alias("approx_resources"),
            estimate_distinct("value").alias("approx_values"),
        )
    )
