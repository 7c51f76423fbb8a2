"""What the vector searches share: usable vectors, and blocks of queries against index shards."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from stowline.llm.tasks import Columns, map_group_pairs, store_counting
from stowline.operators.ordered import top_per_group


@dataclass(frozen=True)
class Blocking:
    """About how many vectors make an index shard, and how many queries visit it together."""

    shard_rows: int = 2**14
    block_rows: int = 2**14


@dataclass(frozen=True)
class Vectors:
    """Vectors of one length as the rows of a matrix, by ascending id."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Vectors:
        """From the columns ``id`` and ``vector``."""
        rows = rows.sort_by("id")
        values = rows["vector"].combine_chunks().flatten().to_numpy()
        return cls(
            rows["id"].to_numpy(), values.reshape(len(rows), len(values) // len(rows))
        )


# Takes a shard and a block of queries; gives each query's best rows of the shard, and their scores.
ShardSearch = Callable[[Vectors, Vectors], Iterable[tuple[np.ndarray, np.ndarray]]]


def is_finite(vector: Column) -> Column:
    """True for a vector without null, infinite or NaN components; never for a null vector."""
    return forall(
        vector, lambda component: F.abs(component.cast("double")) < float("inf")
    )


def best_of(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` rows with the highest scores, best first and ties to the lower row."""
    if len(rows) > k:
        contending = scores >= np.partition(scores, -k)[-k]
        rows = rows[contending]
        scores = scores[contending]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]


def search_in_blocks(
    items: DataFrame,
    queries: DataFrame,
    search: ShardSearch,
    k: int,
    blocking: Blocking,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the best ``k`` over all shards.

    Both inputs have ``id`` and ``vector``. They are dealt out by a hash of the id, so no cluster of
    vectors can make a task larger than another, and only the best ``k`` leave each task.
    """
    if k < 1:
        raise ValueError("k must be positive")
    score_type = items.schema["vector"].dataType.elementType.simpleString()
    items, shards = _dealt(items, "shard", blocking.shard_rows)
    queries, blocks = _dealt(queries, "block", blocking.block_rows)

    def visit(shard_rows: pa.Table, query_rows: pa.Table) -> Columns:
        shard = Vectors.of(shard_rows)
        block = Vectors.of(query_rows)
        rows, scores = zip(*search(shard, block))
        return {
            "query_id": np.repeat(block.ids, list(map(len, rows))),
            "vec_id": shard.ids[np.concatenate(rows)],
            "score": np.concatenate(scores),
        }

    # A visit is much work on few bytes, which adaptive execution would merge into few tasks.
    tile = ["dimension", "shard", "block"]
    tasks = min(2 * shards * blocks, 2**20)
    found = map_group_pairs(
        _replicated(items, "block", blocks).repartition(tasks, *tile),
        _replicated(queries, "shard", shards).repartition(tasks, *tile),
        tile,
        visit,
        f"query_id bigint, vec_id bigint, score {score_type}",
    )
    found = found.withColumn("loss", -col("score"))
    ranked = top_per_group(found, ["query_id"], ["loss", "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _dealt(vectors: DataFrame, part: str, part_rows: int) -> tuple[DataFrame, int]:
    """One vector per id, the lowest, with its part's number; and how many parts there are."""
    distinct = (
        vectors.filter(isnotnull("id"))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    stored, count = store_counting(distinct, "vectors", lit(True))
    parts = max(-(-count // part_rows), 1)
    number = pmod(xxhash64("id"), parts).cast("int")
    return stored.withColumns({part: number, "dimension": size("vector")}), parts


def _replicated(vectors: DataFrame, part: str, parts: int) -> DataFrame:
    return vectors.withColumn(part, explode(sequence(lit(0), lit(parts - 1))))
