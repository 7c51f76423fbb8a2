"""Snapshot lineage across copies and restores, and image lineage across builds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, zeroifnull

from stowline.operators.graph import sum_subtree_weights, find_roots
from stowline.operators.joins import left_join_salting_nulls


def resolve_snapshot_lineage(snapshots: DataFrame, volumes: DataFrame) -> DataFrame:
    """Return each snapshot's parent, root (oldest existing ancestor) and depth from that root.

    A copy's parent is its source snapshot. Any other snapshot's parent is the snapshot from which
    its volume was restored.
    """
    restores = volumes.select(
        "volume_id", col("source_snapshot_id").alias("restored_from")
    )
    nodes = snapshots.groupBy(col("snapshot_id").alias("node")).agg(
        F.min("source_snapshot_id").alias("original"),
        F.min("volume_id").alias("volume_id"),
    )
    origins = left_join_salting_nulls(
        nodes, restores.dropna().distinct(), "volume_id", spread_by="node"
    )
    edges = origins.withColumn("parent", coalesce("original", "restored_from"))
    return find_roots(edges).select(
        col("node").alias("snapshot_id"),
        col("parent").alias("parent_id"),
        col("root").alias("root_id"),
        col("depth").cast("int"),
    )


def summarise_image_descendants(images: DataFrame, servers: DataFrame) -> DataFrame:
    """Count each image's descendants, its direct servers and all servers in its subtree."""
    server_counts = servers.groupBy(col("image_id").alias("node")).agg(
        count_distinct("instance_id").alias("servers")
    )
    weighted_nodes = (
        images.select(
            col("image_id").alias("node"), col("parent_image_id").alias("parent")
        )
        .join(server_counts, "node", "left")
        .withColumns(
            {"servers": zeroifnull("servers"), "images": lit(1).cast("bigint")}
        )
    )
    return sum_subtree_weights(weighted_nodes, ["images", "servers"]).select(
        col("node").alias("image_id"),
        (col("family_images") - 1).alias("descendant_count"),
        col("servers").alias("direct_servers"),
        "family_servers",
    )
