"""Graph algorithms for chains, trees and components of any depth, in logarithmic iteration counts.

Each iteration is materialized to shared storage, so losing an executor costs only part of one
iteration. No step collects a node's neighbours: a high-degree node only causes a skewed join
partition, which adaptive query execution (AQE) splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    struct,
    when,
    zeroifnull,
)

from stowline.operators.joins import left_join_salting_nulls, join_skewed_to_summary
from stowline.workspace import materialize, materialize_with_counts

# Hops in one iteration reuse the shuffle of all nodes, which far outweighs that of unresolved ones.
_HOPS_PER_PASS = 3


def find_roots(edges: DataFrame) -> DataFrame:
    """Traverse ``(node, parent)`` edges, one per node, and add each node's ``root`` and ``depth``.

    A parent that is not itself a node is set to null. A node without a parent is its own root, at
    depth 0. Both ``root`` and ``depth`` are null if the path leads into a cycle.
    """
    edges = materialize(edges.select("node", "parent"), "links")
    # Most nodes are leaves, so exclude them from the loop and derive their result from the parent.
    parents = edges.select(col("parent").alias("node")).distinct()
    internal_edges = edges.join(parents, "node", "left_semi")
    parent_roots = _jump_to_roots(internal_edges).select(
        col("node").alias("parent"), col("node").alias("known_parent"), "root", "depth"
    )
    is_root = col("known_parent").isNull()
    return left_join_salting_nulls(
        edges, parent_roots, "parent", spread_by="node"
    ).select(
        "node",
        col("known_parent").alias("parent"),
        when(is_root, col("node")).otherwise(col("root")).alias("root"),
        when(is_root, 0).otherwise(col("depth") + 1).alias("depth"),
    )


def _jump_to_roots(edges: DataFrame) -> DataFrame:
    """Find roots by pointer jumping to each ancestor's ancestor. A root is its own ancestor."""
    nodes = edges.select(col("node").alias("parent"), col("node").alias("known_parent"))
    is_resolved = col("arrived")
    initial = left_join_salting_nulls(edges, nodes, "parent", spread_by="node").select(
        "node",
        coalesce("known_parent", "node").alias("ancestor"),
        col("known_parent").isNotNull().cast("bigint").alias("depth"),
        col("known_parent").isNull().alias("arrived"),
    )
    count_conditions = {"arrived": is_resolved, "under_way": ~is_resolved}
    current, counts = materialize_with_counts(initial, "jumps", **count_conditions)
    resolved = current.filter(is_resolved)
    # Depths are contiguous, so if an iteration resolves no nodes, the rest must lead into cycles.
    while counts["under_way"] and counts["arrived"]:
        unresolved = current.filter(~is_resolved)
        next_hops = resolved.unionByName(unresolved).select(
            col("node").alias("ancestor"),
            struct("ancestor", "depth", "arrived").alias("hop"),
        )
        for _ in range(_HOPS_PER_PASS):
            unresolved = unresolved.join(next_hops, "ancestor").select(
                "node",
                "hop.ancestor",
                (col("depth") + col("hop.depth")).alias("depth"),
                "hop.arrived",
            )
        current, counts = materialize_with_counts(
            unresolved, "jumps", **count_conditions
        )
        resolved = resolved.unionByName(current.filter(is_resolved))
    return resolved.select("node", col("ancestor").alias("root"), "depth").unionByName(
        current.filter(~is_resolved).select("node"), allowMissingColumns=True
    )


def sum_subtree_weights(edges: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Sum weights over each node's subtree: the node itself and all its descendants.

    ``edges`` has one row per ``node``, with its ``parent`` and the weight columns. Each sum is
    added as ``family_<weight>``. Each node is counted once per subtree, even in a cycle.
    """
    edges = materialize(edges.select("node", "parent", *weight_cols), "links")
    renames = {name: f"family_{name}" for name in weight_cols}
    return edges.join(
        _propagate_to_ancestors(edges, weight_cols).withColumnsRenamed(renames), "node"
    )


def _propagate_to_ancestors(edges: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Accumulate weights: iteration k adds the running totals of descendants at distance 2^k.

    This avoids enumerating ancestor-descendant pairs, which grow quadratically on a long chain.
    """
    totals = edges.withColumnRenamed("parent", "ancestor")
    prev_receiver_count = None
    while True:
        totals, counts = materialize_with_counts(
            _pointer_doubling_step(totals, weight_cols),
            "totals",
            under_way=col("ancestor").isNotNull(),
            receivers=col("received"),
        )
        if not counts["under_way"]:
            return totals.select("node", *weight_cols)
        # The set of receiving nodes shrinks in every iteration until only cycle nodes remain.
        if counts["receivers"] == prev_receiver_count:
            cycle_nodes = totals.filter("received").select("node")
            acyclic_totals = totals.filter(~col("received")).select(
                "node", *weight_cols
            )
            rootless_nodes = totals.filter(col("ancestor").isNotNull()).select("node")
            rootless_edges = edges.join(rootless_nodes, "node", "left_semi")
            return acyclic_totals.unionByName(
                _cycle_totals(rootless_edges, cycle_nodes, weight_cols)
            )
        prev_receiver_count = counts["receivers"]


def _pointer_doubling_step(totals: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    inflow = (
        totals.filter(col("ancestor").isNotNull())
        .groupBy(col("ancestor").alias("node"))
        .agg(struct(*(F.sum(name).alias(name) for name in weight_cols)).alias("inflow"))
    )
    next_hops = totals.select(
        col("node").alias("ancestor"), col("ancestor").alias("next")
    )
    with_inflow = totals.join(inflow, "node", "left")
    return left_join_salting_nulls(
        with_inflow, next_hops, "ancestor", spread_by="node"
    ).select(
        "node",
        col("next").alias("ancestor"),
        col("inflow").isNotNull().alias("received"),
        *(
            (col(name) + zeroifnull(col("inflow")[name])).alias(name)
            for name in weight_cols
        ),
    )


def _cycle_totals(
    edges: DataFrame, cycle_nodes: DataFrame, weight_cols: Sequence[str]
) -> DataFrame:
    """Assign each cycle node its component's totals, since every node in the component reaches it."""
    members = edges.join(
        connected_components(edges.select("node", "parent")), "node", "left"
    )
    members = members.withColumn("component", coalesce("component", "node"))
    totals = members.groupBy("component").agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    )
    cycle_members = members.join(cycle_nodes, "node", "left_semi").select(
        "node", "component"
    )
    return join_skewed_to_summary(cycle_members, totals, ["component"]).select(
        "node", *weight_cols
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for a two-column edge list, using the minimum node as the ID.

    The minimum node itself is omitted, as are nodes with only a self-loop. Implements the
    alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), in which the number of edges never grows.
    """
    edges = materialize(_canonicalise_edges(edges), "edges")
    node = col("node")
    neighbour = col("neighbour")
    lowest = col("lowest")
    while True:
        neighbourhoods = (
            edges.union(edges.select(neighbour, node))
            .groupBy("node")
            .agg(
                least(F.min(neighbour), node).alias("lowest"),
                count("*").alias("degree"),
            )
        )
        if neighbourhoods.filter((lowest < node) & (col("degree") > 1)).isEmpty():
            return edges.select("node", neighbour.alias("component"))
        min_by_neighbour = neighbourhoods.select(node.alias("neighbour"), lowest)
        large_star = join_skewed_to_summary(edges, min_by_neighbour, ["neighbour"])
        large_star = large_star.select(node, lowest.alias("neighbour"))
        min_by_node = large_star.groupBy("node").agg(F.min(neighbour).alias("lowest"))
        small_star = join_skewed_to_summary(large_star, min_by_node, ["node"]).select(
            when(neighbour == lowest, node).otherwise(neighbour).alias("node"), lowest
        )
        edges = materialize(_canonicalise_edges(small_star), "edges")


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from higher ``node`` to lower ``neighbour``; drop duplicates and self-loops."""
    src, dst = (col(name) for name in edges.columns)
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("neighbour")
    return edges.filter(src != dst).select(*endpoints).distinct()
