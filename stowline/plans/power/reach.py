"""Find unmatched names in requests and cluster stacks that are requested together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, zeroifnull

from stowline.functions.text import split_names
from stowline.operators.graph import connected_components
from stowline.operators.joins import join_skewed_to_summary
from stowline.plans.power.requests import (
    DB_JOIN_KEYS,
    GROUP_JOIN_KEYS,
    START,
    STOP,
    extract_group_join_keys,
    explode_listed_names,
)


def find_unmatched_names(
    requests: DataFrame, groups: DataFrame, databases: DataFrame
) -> DataFrame:
    """Return names matching no group or database, with request count and latest request time."""
    database_keys = databases.select(
        "region", col("db_instance_id").alias("listed_name")
    )
    group_keys = extract_group_join_keys(groups).select(*GROUP_JOIN_KEYS)
    return (
        explode_listed_names(requests.distinct())
        .groupBy(*GROUP_JOIN_KEYS)
        .agg(count("*").alias("requests"), F.max("requested_at").alias("latest"))
        .join(group_keys.distinct(), GROUP_JOIN_KEYS, "left_anti")
        .groupBy(*DB_JOIN_KEYS)
        .agg(
            F.sum("requests").alias("missed_requests"),
            F.max("latest").alias("last_missed_at"),
        )
        .join(database_keys.distinct(), DB_JOIN_KEYS, "left_anti")
    )


def find_power_clusters(stacks: DataFrame, requests: DataFrame) -> DataFrame:
    """Cluster stacks into connected components, linking those listed in the same request.

    Recurring instance lists are deduplicated. Each stack is linked only to the minimum stack name
    in its list, which yields the same components as linking every pair.
    """
    nodes = stacks.select(col("instance_nm").alias("node"))
    members = (
        requests.filter(col("power_action").isin(STOP, START))
        .groupBy("instance_list")
        .agg(F.min("request_id").alias("list_id"))
        .select("list_id", explode(split_names(col("instance_list"))).alias("node"))
        .join(nodes, "node", "left_semi")
    )
    # Each window partition is bounded by the number of names in a single input row.
    edges = members.select(
        "node", F.min("node").over(Window.partitionBy("list_id")).alias("hub")
    )
    components = connected_components(edges)
    component_counts = components.groupBy("component").agg(count("*").alias("others"))
    clusters = nodes.join(components, "node", "left").select(
        col("node").alias("instance_nm"),
        coalesce("component", "node").alias("component"),
    )
    return join_skewed_to_summary(
        clusters, component_counts, ["component"], "left"
    ).select(
        "instance_nm",
        col("component").alias("cluster_id"),
        (zeroifnull("others") + 1).alias("cluster_size"),
    )
