"""Compare graph operators with brute-force results on long chains, hubs, cycles and missing nodes."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from stowline.operators.graph import (
    connected_components,
    sum_subtree_weights,
    find_roots,
)
from tests.support import assert_rows


def chain(first, last):
    return {node: node + 1 for node in range(first, last)}


def generate_random_parents(seed):
    rng = random.Random(seed)
    return {
        node: rng.choice([None, *rng.sample(range(130), 30)]) for node in range(120)
    }


FORESTS = {
    "long chain": {**chain(0, 300), 300: None},
    "chain to a missing node": chain(0, 4),
    "hub": {0: None, **dict.fromkeys(range(1, 200), 0)},
    "cycles with tails": {
        **chain(0, 40),
        40: 35,
        50: 50,
        51: 50,
        60: 61,
        61: 60,
        70: None,
        71: 70,
    },
    "only a cycle": {**chain(0, 7), 7: 0},
    "random": generate_random_parents(1),
}


def get_ancestor_path(parents, node):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


@pytest.mark.parametrize("parents", FORESTS.values(), ids=FORESTS)
def test_roots_match_ancestor_traversal(spark, parents):
    expected = []
    for node, parent in parents.items():
        path = get_ancestor_path(parents, node)
        root_and_depth = (
            (None, None) if parents[path[-1]] in parents else (path[-1], len(path) - 1)
        )
        expected.append((node, parent if parent in parents else None, *root_and_depth))
    edges_df = spark.createDataFrame(list(parents.items()), "node int, parent int")
    assert_rows(find_roots(edges_df), expected)


@pytest.mark.parametrize("parents", FORESTS.values(), ids=FORESTS)
def test_subtree_weights_match_ancestor_traversal(spark, parents):
    expected = Counter()
    for node in parents:
        expected.update(dict.fromkeys(get_ancestor_path(parents, node), node + 1))
    rows = [(node, parent, node + 1) for node, parent in parents.items()]
    edges_df = spark.createDataFrame(rows, "node int, parent int, weight bigint")
    assert_rows(
        sum_subtree_weights(edges_df, ["weight"]).select("node", "family_weight"),
        expected.items(),
    )


def generate_shuffled_path_edges(length):
    nodes = random.Random(2).sample(range(length), length)
    return list(zip(nodes, nodes[1:]))


GRAPHS = {
    "long path": generate_shuffled_path_edges(300),
    "highest node as hub": [(500, node) for node in range(100)] * 2,
    "loops and nulls": [(1, 1), (2, None), (3, 4), (4, 3)],
    "random": list(generate_random_parents(4).items())[::2],
}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_connected_components_match_naive_union_find(spark, edges):
    components = {}
    for src, dst in edges:
        if dst is not None:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )
