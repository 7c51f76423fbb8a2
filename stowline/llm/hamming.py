"""Cluster 64-bit fingerprints by Hamming distance.

When split into ``radius + 1`` blocks, two fingerprints within the radius must match on at least
one block, so only those that share a block are compared. Large buckets are split recursively on
their remaining bits: with another shuffle if they are too large for a task, otherwise in memory.
Fingerprints in a bucket are distinct, so splitting always terminates, and no edge is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit

from stowline.functions.evaluation import once
from stowline.llm.arrays import (
    local_connected_components,
    lengths_to_offsets,
    offsets_to_row_indices,
    batch_slices,
    concat_ranges,
    run_offsets,
)
from stowline.llm.tasks import Columns, map_chunks, map_groups, store, store_counting
from stowline.operators.graph import connected_components

_BUCKET_KEY = ["mask", "bits"]
_EDGE_SCHEMA = "fingerprint bigint, linked bigint"
_ALL_LANES = np.uint64(2**64 - 1)
_COMPARISONS_PER_BATCH = 2**14
_BUCKET_SPLIT_THRESHOLD = 2**11


def hamming_clusters(
    fingerprints: DataFrame, radius: int, bucket_rows: int = 2**16
) -> DataFrame:
    """Return ``(fingerprint, cluster)`` for a materialized table of distinct ``fingerprint`` values.

    The cluster ID is its minimum fingerprint, which has no output row of its own. ``bucket_rows``
    limits the size of the buckets that a task receives and does not affect the result.
    """
    buckets = _bounded_buckets(fingerprints.select("fingerprint"), radius, bucket_rows)
    find_edges = partial(_spanning_edges, radius=radius)
    # Grouping by a single key enables radix sort. Each group has at most one bucket per mask.
    edges = map_groups(buckets, ["bits"], find_edges, _EDGE_SCHEMA, batch_rows=2**14)
    # Contract edges that share an endpoint so connected components needs fewer iterations.
    by_endpoint = edges.withColumn("end", explode(F.array(*edges.columns))).hint(
        "rebalance", "end"
    )
    sorted_edges = by_endpoint.sortWithinPartitions("end", *edges.columns).drop("end")
    contracted_edges = map_chunks(
        sorted_edges, _contract_edges, _EDGE_SCHEMA, batch_rows=2**20
    )
    return connected_components(contracted_edges).toDF("fingerprint", "cluster")


def hamming_cross_group_pairs(
    fingerprints: DataFrame, radius: int, bucket_rows: int = 2**16
) -> DataFrame:
    """Return the pairs ``fingerprint < linked`` that are within the radius and differ in ``group``.

    Takes the same arguments as ``hamming_clusters``, but also requires a numeric ``group`` column.
    """
    buckets = _bounded_buckets(
        fingerprints.select("fingerprint", "group"), radius, bucket_rows
    )
    find_edges = partial(_cross_group_edges, radius=radius)
    return map_groups(
        buckets, ["bits"], find_edges, _EDGE_SCHEMA, batch_rows=2**14
    ).distinct()


def _bounded_buckets(
    fingerprints: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Build buckets of at most ``bucket_rows`` rows so every pair within the radius shares one."""
    if not 0 <= radius < 64 or bucket_rows < 2**radius:
        raise ValueError(
            "radius must be from 0 to 63, and bucket_rows at least 2 ** radius"
        )
    # A plain literal would be constant-folded out of the join with the masks.
    pending = fingerprints.withColumn("mask", once(lit(0).cast("bigint")))
    masks, bounded_dfs = [0], []
    while True:
        buckets = _explode_blocks(pending, masks, radius)
        sizes = buckets.groupBy(*_BUCKET_KEY).count()
        oversized, oversized_count = store_counting(
            sizes.filter(col("count") > bucket_rows), "crowded-buckets", lit(True)
        )
        if not oversized_count:
            return reduce(DataFrame.unionByName, bounded_dfs, buckets)
        bounded_dfs.append(buckets.join(oversized, _BUCKET_KEY, "left_anti"))
        pending = buckets.join(oversized, _BUCKET_KEY, "left_semi").drop("bits")
        pending = store(pending.distinct(), "crowded-fingerprints")
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]


def close_pairs(
    fingerprints: np.ndarray, bucket_offsets: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield batches of index pairs ``i < j`` that share a bucket and are within ``radius`` bits.

    Fingerprints are transposed into 64 bit planes. Each word holds the same bit position for a
    block of 64 fingerprints, so every operation updates 64 Hamming distances in parallel.
    """
    planes = _bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    ends = bucket_offsets[1:][offsets_to_row_indices(bucket_offsets)]
    block_counts = np.where(starts < ends, (ends - 1) // 64 - starts // 64 + 1, 0)
    for batch_slice in batch_slices(block_counts, _COMPARISONS_PER_BATCH):
        probes = np.repeat(
            np.arange(batch_slice.start, batch_slice.stop), block_counts[batch_slice]
        )
        blocks = concat_ranges(starts[batch_slice] // 64, block_counts[batch_slice])
        skip_low = np.maximum(starts[probes] - 64 * blocks, 0).astype(np.uint64)
        skip_high = np.maximum(64 * (blocks + 1) - ends[probes], 0).astype(np.uint64)
        lanes = (_ALL_LANES << skip_low) & (_ALL_LANES >> skip_high)
        matches, lanes = _lanes_within_radius(
            planes, fingerprints[probes], blocks, lanes, radius
        )
        match_idx, lane_idx = np.divmod(np.flatnonzero(_unpack_bits(lanes)), 64)
        yield np.stack(
            [probes[matches[match_idx]], 64 * blocks[matches[match_idx]] + lane_idx]
        )


def bucket_pairs(
    fingerprints: np.ndarray, bucket_offsets: np.ndarray, masks: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield all ``close_pairs``, splitting large buckets when cheaper. May yield duplicates."""
    sizes = np.diff(bucket_offsets)
    is_unsplit = np.ones(len(sizes), bool)
    for bucket in np.flatnonzero(sizes > _BUCKET_SPLIT_THRESHOLD):
        start = bucket_offsets[bucket]
        members = fingerprints[start : bucket_offsets[bucket + 1]]
        extended_masks = _extend_mask(int(masks[start]), radius)
        order = np.concatenate([np.argsort(members & mask) for mask in extended_masks])
        sub_masks = np.repeat(extended_masks, len(members))
        sub_offsets = run_offsets(
            np.arange(len(order)) // len(members), members[order] & sub_masks
        )
        if 2 * np.square(np.diff(sub_offsets)).sum() < len(members) ** 2:
            is_unsplit[bucket] = False
            sub_pairs = bucket_pairs(members[order], sub_offsets, sub_masks, radius)
            yield from (start + order[pairs] for pairs in sub_pairs)
    unsplit_rows = np.flatnonzero(np.repeat(is_unsplit, sizes))
    pair_batches = close_pairs(
        fingerprints[unsplit_rows], lengths_to_offsets(sizes[is_unsplit]), radius
    )
    yield from (unsplit_rows[pairs] for pairs in pair_batches)


def _lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block and return the indices and lane masks of the matches.

    ``counters[k]`` holds bit k of all 64 distances. The counters are biased to overflow exactly
    when the radius is exceeded, and a block is pruned once all its lanes have overflowed.
    """
    counter_width = max(radius.bit_length(), 1)
    bias = 2**counter_width - 1 - radius
    counters = [lanes * np.uint64(bias >> bit & 1) for bit in range(counter_width)]
    pending = np.arange(len(lanes))
    for plane in range(0, 64, 2):
        # The arithmetic shift sign-extends the probe's bit across the whole word.
        diff_a, diff_b = (
            planes[bit].take(blocks) ^ (probes << (63 - bit) >> 63).view(np.uint64)
            for bit in (plane, plane + 1)
        )
        # Add both planes with a carry-save adder; only the carry propagates to higher bits.
        partial_sum = diff_a ^ diff_b
        counters[0], carry = counters[0] ^ partial_sum, (diff_a & diff_b) | (
            counters[0] & partial_sum
        )
        for bit in range(1, counter_width):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        lanes = lanes & ~carry
        # Compaction costs an extra pass, so defer it until half the blocks can be pruned.
        if 2 * np.count_nonzero(lanes) <= len(lanes):
            active = np.flatnonzero(lanes != 0)
            state = (pending, probes, blocks, lanes, *counters)
            pending, probes, blocks, lanes, *counters = (
                array[active] for array in state
            )
            if not len(active):
                break
    return pending[lanes != 0], lanes[lanes != 0]


def _bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose so bit ``j`` of ``planes[b][w]`` is bit ``b`` of fingerprint ``64 * w + j``."""
    by_plane = (
        _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64)))
        .reshape(-1, 64)
        .T
    )
    return np.packbits(np.ascontiguousarray(by_plane), axis=1, bitorder="little").view(
        np.uint64
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little")


def _compare_within_buckets(
    batch: pa.RecordBatch, radius: int
) -> tuple[pa.RecordBatch, Iterator[np.ndarray]]:
    """Return the batch sorted by bucket, along with its ``bucket_pairs``."""
    batch = batch.take(np.argsort(batch["mask"].to_numpy(), kind="stable"))
    fingerprints, masks, bits = (
        batch[name].to_numpy() for name in ("fingerprint", *_BUCKET_KEY)
    )
    return batch, bucket_pairs(fingerprints, run_offsets(masks, bits), masks, radius)


def _spanning_edges(batch: pa.RecordBatch, radius: int) -> Columns:
    """Reduce the close pairs to fewer edges than fingerprints while preserving connectivity."""
    batch, pair_batches = _compare_within_buckets(batch, radius)
    components = np.arange(len(batch))
    for pairs in pair_batches:
        components = local_connected_components(len(components), *components[pairs])[
            components
        ]
    return _star_edges(batch["fingerprint"].to_numpy(), components)


def _cross_group_edges(batch: pa.RecordBatch, radius: int) -> Columns:
    batch, pair_batches = _compare_within_buckets(batch, radius)
    groups = batch["group"].to_numpy()
    cross_pairs = (
        pairs[:, groups[pairs[0]] != groups[pairs[1]]] for pairs in pair_batches
    )
    endpoints = batch["fingerprint"].to_numpy()[
        np.hstack([np.empty((2, 0), np.int64), *cross_pairs])
    ]
    return {"fingerprint": endpoints.min(axis=0), "linked": endpoints.max(axis=0)}


def _contract_edges(links: pa.RecordBatch) -> Columns:
    fingerprints, endpoints = np.unique(
        [column.to_numpy() for column in links.columns], return_inverse=True
    )
    return _star_edges(
        fingerprints,
        local_connected_components(len(fingerprints), *endpoints.reshape(2, -1)),
    )


def _star_edges(fingerprints: np.ndarray, components: np.ndarray) -> Columns:
    """Return edges from each fingerprint to its component's minimum. Component labels are indices.

    The edges do not depend on input order, so a retried task produces the same ones.
    """
    component_min = fingerprints.copy()
    np.minimum.at(component_min, components, fingerprints)
    is_leaf = component_min[components] != fingerprints
    return {
        "fingerprint": fingerprints[is_leaf],
        "linked": component_min[components[is_leaf]],
    }


def _explode_blocks(df: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Emit each row once per block of bits outside its ``mask``, adding that block to the mask."""
    mask_rows = [
        {"mask": mask, "wider": extended}
        for mask in masks
        for extended in _extend_mask(mask, radius)
    ]
    # Safe to broadcast: the masks depend only on the radius and the split depth.
    mask_lookup = broadcast(
        df.sparkSession.createDataFrame(pa.Table.from_pylist(mask_rows))
    )
    return df.join(mask_lookup, "mask").select(
        col("wider").alias("mask"),
        col("fingerprint").bitwiseAND(col("wider")).alias("bits"),
        *df.drop("mask").columns,
    )


def _extend_mask(mask: int, radius: int) -> list[int]:
    signed_bits = [*(1 << bit for bit in range(63)), -(1 << 63)]
    unset_bits = [bit for bit in signed_bits if not mask & bit]
    return [mask | sum(unset_bits[block :: radius + 1]) for block in range(radius + 1)]
