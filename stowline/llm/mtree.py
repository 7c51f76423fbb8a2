"""Exact top-k inner products of integer vectors, by best-first search of M-trees.

The M-tree is that of Ciaccia, Patella and Zezula (1997). It needs a metric, so one more coordinate
lifts all vectors of a shard onto a sphere, while queries get a zero there. A query's Euclidean
distance to a vector then falls exactly as their inner product rises.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import inf, sqrt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, floor, lit, transform, when

from stowline.llm.neighbours import (
    Blocking,
    Vectors,
    best_of,
    is_finite,
    search_in_blocks,
)

PAGE_SIZE = 256

# Below this squared length, no inner product can overflow 64 bits.
_MAX_SQUARED_NORM = 2.0**62


def quantized(vector: Column | str, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component as a bigint; null for one that has no such value."""

    def floored(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, floored)


def exact_top_k(
    items: DataFrame,
    queries: DataFrame,
    k: int,
    blocking: Blocking = Blocking(),
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``embedding``; other columns are ignored. A query's
    candidates are the items of its own length, except the one with its id. Ties go to the lower id.
    Null ids take no part, nor do vectors that are null, hold a null, or are 2^31 or longer. Of rows
    that share an id, the lowest vector counts. Without items or queries there are no rows.
    """
    search = partial(_search_shard, k=k, page_size=page_size)
    return search_in_blocks(_usable(items), _usable(queries), search, k, blocking)


@dataclass(frozen=True, slots=True)
class _Page:
    """A node. Its entries are vectors, which in an inner node route to one child each."""

    rows: np.ndarray
    vectors: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: list[_Page]


class MTree:
    """A bulk-loaded M-tree over the rows of an integer matrix."""

    def __init__(self, vectors: np.ndarray, page_size: int = PAGE_SIZE) -> None:
        if page_size < 2:
            raise ValueError("a page must hold at least two entries")
        self._vectors = vectors
        self._page_size = page_size
        norms = np.square(vectors, dtype=float).sum(axis=1)
        self._squared_radius = norms.max()
        self._points = np.column_stack([vectors, np.sqrt(self._squared_radius - norms)])
        self._random = np.random.default_rng(0)
        self._root = self._load(np.arange(len(vectors)), parent=0)
        self.products_computed = 0

    def search(
        self, query: np.ndarray, k: int, skipped: int = -1
    ) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` rows but the skipped one, and their inner products with the query."""
        norms = float(np.square(query, dtype=float).sum() + self._squared_radius)
        # Distances only prune. With this margin their rounding never costs a row, not even a tie.
        margin = 1e-6 * sqrt(norms)

        def distance(products: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(norms - 2.0 * products, 0))

        rows = scores = np.empty(0, np.int64)
        reach, to_beat = inf, np.iinfo(np.int64).min
        queue = [(0.0, 0, float(distance(self._vectors[0] @ query)), self._root)]
        queued = 0
        while queue and queue[0][0] <= reach:
            *_, to_parent, page = heapq.heappop(queue)
            # By the triangle inequality, stored distances rule entries out without touching them.
            bounds = np.abs(page.parent_distances - to_parent) - page.radii
            entries = (bounds <= reach).nonzero()[0]
            products = page.vectors.take(entries, axis=0) @ query
            self.products_computed += len(entries)
            if page.children:
                distances = distance(products)
                nearest = distances - page.radii[entries]
                for entry, bound, to_entry in zip(
                    entries, nearest.tolist(), distances.tolist()
                ):
                    if bound <= reach:
                        queued += 1
                        heapq.heappush(
                            queue, (bound, queued, to_entry, page.children[entry])
                        )
            elif len(better := (products >= to_beat).nonzero()[0]):
                better = better[page.rows[entries[better]] != skipped]
                rows = np.concatenate([rows, page.rows[entries[better]]])
                rows, scores = best_of(
                    rows, np.concatenate([scores, products[better]]), k
                )
                if len(rows) == k:
                    reach = float(distance(scores[-1])) + margin
                    to_beat = scores[-1]
        return rows, scores

    def _load(self, rows: np.ndarray, parent: int) -> _Page:
        entries, radii, children = rows, np.zeros(len(rows)), []
        if len(rows) > self._page_size:
            groups = self._split(rows)
            entries = np.array([self._most_central(group) for group in groups])
            radii = np.array(
                [self._distances(*pair).max() for pair in zip(groups, entries)]
            )
            children = list(map(self._load, groups, entries))
        to_parent = self._distances(entries, parent)
        return _Page(entries, self._vectors[entries], to_parent, radii, children)

    def _split(self, rows: np.ndarray) -> list[np.ndarray]:
        """Groups around randomly drawn rows. One that takes nearly all, as copies do, is halved."""
        count = min(2 * len(rows) // self._page_size, self._page_size)
        centres = self._points[self._random.choice(rows, count, replace=False)]
        nearest = (self._points[rows] @ centres.T).argmax(axis=1)
        groups = [rows[nearest == centre] for centre in np.unique(nearest)]
        return [
            part
            for group in groups
            for part in np.array_split(group, 2 if len(group) > 0.75 * len(rows) else 1)
        ]

    def _most_central(self, rows: np.ndarray) -> int:
        points = self._points[rows]
        return rows[(points @ points.mean(axis=0)).argmax()]

    def _distances(self, rows: np.ndarray, row: int) -> np.ndarray:
        return np.linalg.norm(self._points[rows] - self._points[row], axis=1)


def _usable(vectors: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<bigint>")
    norm = aggregate(
        vector, lit(0.0), lambda total, component: total + F.pow(component, 2)
    )
    usable = vectors.filter(is_finite(vector) & (norm < _MAX_SQUARED_NORM))
    return usable.select(
        col("vec_id").cast("bigint").alias("id"), vector.alias("vector")
    )


def _search_shard(
    shard: Vectors, queries: Vectors, k: int, page_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    tree = MTree(shard.matrix, page_size)
    row_of = {item_id: row for row, item_id in enumerate(shard.ids.tolist())}
    for query_id, query in zip(queries.ids.tolist(), queries.matrix):
        yield tree.search(query, k, row_of.get(query_id, -1))
