"""Approximate top-k inner products by multi-probe hashing.

The hashes are the 2-stable ones of Datar et al. (2004): Gaussian projections cut into slots. A
query also visits the buckets across its nearest slot borders, the likeliest first, as in Lv et al.,
"Multi-Probe LSH" (2007). The candidates of all tables are merged and ranked by their exact score.
One more coordinate lifts the vectors onto a sphere, where nearest means largest inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists

from stowline.llm.arrays import ranges, run_offsets
from stowline.llm.neighbours import (
    Blocking,
    Vectors,
    best_of,
    is_finite,
    search_in_blocks,
)

_NARROWEST_SLOT = 0.5
_REFINEMENTS = 5


@dataclass(frozen=True)
class Hashing:
    """The shape of an index: its ``tables``, each of ``projections`` hashes and probed so often.

    Each shard fits the width of its slots: the narrowest at which ``tuning_rows`` of its own
    vectors, asked as queries, find ``target_recall`` of their true neighbours.
    """

    tables: int = 24
    projections: int = 12
    probes: int = 64
    target_recall: float = 0.95
    tuning_rows: int = 64
    seed: int = 0


def approximate_top_k(
    items: DataFrame,
    queries: DataFrame,
    k: int,
    hashing: Hashing = Hashing(),
    blocking: Blocking = Blocking(),
) -> DataFrame:
    """The ``k`` best found per query: ``query_id``, ``rank``, ``vec_id`` and the exact ``score``.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. A query's candidates
    are the items of its own length, except the one with its id, and it gets ``k`` rows if there are
    as many. Ties go to the lower id. Null ids take no part, nor do vectors that are null or zero or
    hold null or non-finite components. Of rows that share an id, the lowest vector counts. Without
    items or queries there are no rows.
    """
    search = partial(_search_shard, k=k, hashing=hashing)
    return search_in_blocks(_usable(items), _usable(queries), search, k, blocking)


class HashIndex:
    """Hash tables over all rows of a matrix."""

    def __init__(
        self, vectors: np.ndarray, k: int, hashing: Hashing = Hashing()
    ) -> None:
        self._vectors = vectors
        self._crossings = probe_sequence(hashing.projections, hashing.probes)
        random = np.random.default_rng(hashing.seed)
        shape = (hashing.tables, hashing.projections)
        self._directions = random.standard_normal((*shape, vectors.shape[1] + 1))
        self._shifts = random.random(shape)
        # A bucket's key is a random combination of its slots, which a probe changes by additions.
        self._factors = random.integers(-(2**63), 2**63, shape)

        scaled = vectors / np.abs(vectors).max()
        norms = np.square(scaled).sum(axis=1)
        lifted = np.column_stack([scaled, np.sqrt(norms.max() - norms)]) / np.sqrt(
            norms.max()
        )
        projected = np.tensordot(lifted, self._directions, (1, 2)).astype(np.float32)
        sample = random.permutation(len(vectors))[: hashing.tuning_rows]
        truths = [self._true_neighbours(row, k) for row in sample]

        def suffices(width: float) -> bool:
            self._fill(projected, width)
            hits = [
                self.candidates(vectors[row])[truth]
                for row, truth in zip(sample, truths)
            ]
            found = np.concatenate(hits)
            return found.sum() >= min(hashing.target_recall, 1) * len(found)

        width = _NARROWEST_SLOT
        while not suffices(width):
            width *= 2
        for halving in range(1, _REFINEMENTS + 1):
            if suffices(narrower := width / 2 ** (0.5**halving)):
                width = narrower
        self._fill(projected, width)

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """A mask of the rows in any of the buckets that the query probes."""
        direction = query / np.abs(query).max()
        projected = self._directions[..., :-1] @ (direction / np.linalg.norm(direction))
        slots, within = np.divmod(projected / self._width + self._shifts, 1)
        nearest_borders = np.argsort(np.hstack([within, 1 - within]), axis=1)
        moves = np.take_along_axis(
            np.hstack([-self._factors, self._factors]), nearest_borders, 1
        )
        probed = np.sort(
            self._keys_of(slots)[:, None] + moves @ self._crossings.T, axis=None
        )
        buckets = np.searchsorted(self._keys, probed).clip(max=len(self._keys) - 1)
        buckets = buckets[self._keys[buckets] == probed]
        starts = self._buckets[buckets]
        found = np.zeros(len(self._vectors), bool)
        found[self._rows[ranges(starts, self._buckets[buckets + 1] - starts)]] = True
        return found

    def _fill(self, projected: np.ndarray, width: float) -> None:
        keys = self._keys_of(
            np.floor(projected / width + self._shifts.astype(np.float32))
        )
        order = np.argsort(keys, axis=None)
        self._width, self._rows = width, order // keys.shape[1]
        self._buckets = run_offsets(keys.ravel()[order])
        self._keys = keys.ravel()[order[self._buckets[:-1]]]

    def _keys_of(self, slots: np.ndarray) -> np.ndarray:
        return np.einsum("...tp,tp->...t", slots.astype(np.int64), self._factors)

    def _true_neighbours(self, row: int, k: int) -> np.ndarray:
        others = np.delete(np.arange(len(self._vectors)), row)
        return best_of(others, (self._vectors @ self._vectors[row])[others], k)[0]


@cache
def probe_sequence(projections: int, probes: int) -> np.ndarray:
    """One row per probe, the likeliest to succeed first, marking the slot borders that it crosses.

    Borders are numbered by their distance from the query. A probe is the likelier, the lower the
    sum of the expected squared distances of its borders.
    """
    order = np.arange(1, projections + 1)
    total = 2 * projections
    near = order * (order + 1) / (4 * (projections + 1) * (projections + 2))
    costs = np.concatenate([near, (1 - order / (projections + 1) + near)[::-1]])
    sequence, queue = [()], [(costs[0], (0,))]
    while queue and len(sequence) < probes:
        _, borders = heapq.heappop(queue)
        # The nearest and the farthest border are the two sides of one slot, and so on inwards.
        if not any(total - 1 - border in borders for border in borders):
            sequence.append(borders)
        if (onward := borders[-1] + 1) < total:
            for successor in ((*borders[:-1], onward), (*borders, onward)):
                heapq.heappush(queue, (costs[list(successor)].sum(), successor))
    return np.array([np.isin(range(total), borders) for borders in sequence], np.int64)


def _usable(vectors: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    usable = vectors.filter(
        is_finite(vector) & exists(vector, lambda component: component != 0)
    )
    return usable.select(
        col("vec_id").cast("bigint").alias("id"), vector.alias("vector")
    )


def _search_shard(
    shard: Vectors, queries: Vectors, k: int, hashing: Hashing
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    index = HashIndex(shard.matrix, k, hashing)
    for query_id, query in zip(queries.ids, queries.matrix):
        others = shard.ids != query_id
        rows = np.flatnonzero(index.candidates(query) & others)
        if len(rows) < k:
            rows = np.flatnonzero(others)
        # Summed row by row, unlike in a matrix product, equal vectors get exactly equal scores.
        yield best_of(
            rows, np.einsum("ij,j->i", shard.matrix.take(rows, axis=0), query), k
        )
