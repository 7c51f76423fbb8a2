"""Near-duplicate line search using MinHash keys and SimHash fingerprints.

A key combines a few of a line's n-grams, each the minimum under a different hash (MinHash). An
edited line retains some of its many keys unless the edits change most of its n-grams. Lines that
share a key form a bucket, as do the lines of two close fingerprints. No match within a bucket is
missed.

In a large corpus most bucket members are chance collisions, and a growing share of each line's keys
collide. Members are therefore shuffled in bundles (one array row per destination), first to look up
their sketches and then back to their buckets, where a task prefilters them. Only the few remaining
candidates are joined, pooled and have their texts fetched. Near-duplicates share many buckets,
which are merged into pools so that each pair is compared once per pool. Buckets too large for one
task also go to the pools, which are split into tiles. Their members stay bundled until then, to
avoid exploding a near-duplicate into one row per key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from stowline.llm.arrays import (
    changes,
    code_points,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    local_connected_components,
    lengths_to_offsets,
    offsets_to_row_indices,
    batch_slices,
    concat_ranges,
    run_offsets,
)
from stowline.llm.edit_distance import are_similar
from stowline.llm.hamming import hamming_cross_group_pairs
from stowline.llm.hashing import rolling_hashes
from stowline.llm.outlines import SKETCH_TYPE, SketchBatch, compute_sketches
from stowline.llm.tasks import (
    Columns,
    map_chunks,
    map_groups,
    map_texts,
    store,
    store_counting,
    store_with_cleanup,
)
from stowline.operators.graph import connected_components
from stowline.operators.joins import join_skewed_to_summary


class _KeySampler(NamedTuple):
    """MinHash settings for pairs whose longer line has ``shortest`` to ``longest`` characters."""

    shortest: int
    longest: float
    gram_width: int
    grams_per_key: int
    keys: int


# Short lines need narrow n-grams to tolerate edits; long lines need wide ones to be selective.
_SAMPLINGS = [
    _KeySampler(1, 24, gram_width=2, grams_per_key=4, keys=256),
    _KeySampler(25, 48, gram_width=3, grams_per_key=5, keys=256),
    _KeySampler(49, 160, gram_width=5, grams_per_key=4, keys=128),
    _KeySampler(161, math.inf, gram_width=8, grams_per_key=3, keys=128),
]

# Shuffle the keys in this many passes, so that only one pass's keys are on disk at a time.
_PASSES = 4
_SHARD_LINES = 2**13
# A key's low bits hold the line length. Larger lengths are clamped, which never rejects a pair.
_LENGTH_BITS = 16
_LENGTH_MASK = 2**_LENGTH_BITS - 1
# Each key is shuffled with the low bits of its line id. The high bits (page) are stored per row.
_PAGE_BITS = 16
_LINK = "line bigint, linked bigint"
# Lines whose ids differ only in these low bits form a section, which is looked up by one task.
_SECTION_BITS = 14
_MEMBER = "bucket bigint, line bigint"
_SHARD_MEMBERS = 2**16
# Sketches are much smaller than texts, so one task can prefilter a bucket of this many blocks.
_SCREENED_BLOCKS = 16
# Prefilter members in passes, so that about this many sketches per line are on disk at a time.
_OUTLINES_AT_ONCE = 2
# Up to this many outliers are cheaper to compare with a component in every bucket than to pool.
_FEW_STRAYS = 4
_TALLY = "bucket bigint, home bigint, envoy bigint, size bigint, total bigint"
_HOMED_LINE = (
    "home bigint, line bigint, component bigint, "
    "own array<struct<pool bigint, size bigint, strays bigint>>"
)
_TILE = ["pool", "low", "high"]
_TILED_LINE = (
    "pool bigint, low bigint, high bigint, block bigint, "
    "line bigint, component bigint, buckets array<bigint>"
)
_PAIRS_AT_ONCE = 2**18


def cluster_similar_lines(
    texts: DataFrame,
    prints: DataFrame,
    min_similarity: float,
    max_distance: int,
    tile_rows: int,
) -> DataFrame:
    """Cluster similar lines and return ``(line, component)`` assignments.

    ``texts`` is a materialised table of distinct ``text`` values with non-negative ``line`` ids, and
    ``prints`` holds each line's ``fingerprint``. A component is identified by its minimum line id,
    which has no row in the result.
    """
    count = texts.count()
    search = partial(
        _prune_candidates, texts, prints, count, min_similarity, max_distance, tile_rows
    )
    # Delete the buckets and sketches from disk before the texts are shuffled again.
    pruned = store_with_cleanup(texts.sparkSession, search, "narrowed-lines")
    groups = pruned.filter(isnull("pool")).select("line", "component")
    return _merge_groups_by_tiles(
        groups, pruned.filter(isnotnull("pool")), texts, count, min_similarity
    )


def _prune_candidates(
    texts: DataFrame,
    prints: DataFrame,
    count: int,
    min_similarity: float,
    max_distance: int,
    tile_rows: int,
) -> DataFrame:
    """Return the tiled candidate lines, plus the components found so far with a null ``pool``."""
    build_buckets = partial(_buckets, texts, count, min_similarity, tile_rows)
    sections = reduce(DataFrame.union, map(build_buckets, range(_PASSES)))
    sketches = map_texts(
        texts, _compute_line_sketches, f"line bigint, outline {SKETCH_TYPE}"
    )
    sketches = store(sketches, "line-outlines")
    merge_groups = partial(
        _merge_groups_by_pairs, texts=texts, count=count, min_similarity=min_similarity
    )
    prefilter_pairs = partial(
        _plausible, outlines=sketches, min_similarity=min_similarity
    )

    # One comparison per member connects a bucket of similar lines, regardless of its size.
    hub_pairs = sections.select(inline("spokes"))
    groups = merge_groups(
        hub_pairs.toDF("line", "component").limit(0), prefilter_pairs(hub_pairs)
    )
    probes = _probe_pairs(
        _large_bucket_members(sections, 2 * tile_rows), groups, tile_rows
    )
    probes, probe_count = store_counting(probes, "line-probes", lit(True))
    if probe_count:
        groups = merge_groups(groups, prefilter_pairs(probes))

    prefiltered = _filter_by_sketch(sections, groups, sketches, count, min_similarity)
    oversized = _large_bucket_members(sections, _SCREENED_BLOCKS * tile_rows)
    simhash_members = _fingerprint_buckets(prints, groups, max_distance)
    build_pools = partial(
        _assign_pools, simhash_members, groups, tile_rows, prefiltered, oversized
    )
    pooled = store_with_cleanup(texts.sparkSession, build_pools, "line-pools")
    tiled = _assign_tiles(pooled.join(sketches.hint("merge"), "line"), tile_rows)
    prefilter_rows = partial(_filter_candidate_rows, min_similarity=min_similarity)
    candidates = map_groups(tiled, _TILE, prefilter_rows, _TILED_LINE, batch_rows=2**16)
    return candidates.unionByName(groups, allowMissingColumns=True)


def _buckets(
    texts: DataFrame, count: int, min_similarity: float, tile_rows: int, part: int
) -> DataFrame:
    """Bucket lines by one pass's keys, returning a ``_classify_section_members`` row per section."""
    shards = count // _SHARD_LINES + 1
    partition_keys = partial(
        _shard_keys, part=part, shards=shards, min_similarity=min_similarity
    )
    members = map_groups(
        map_texts(
            texts,
            partition_keys,
            "shard int, page bigint, keys binary, lines binary",
            2**22,
        ),
        ["shard"],
        partial(_members_by_section, min_similarity=min_similarity),
        _bundle_schema(f"{_MEMBER}, size int, hub bigint"),
        batch_rows=1,
    )
    array_fields = (
        f"crowded array<struct<{_MEMBER}, size int>>, spokes array<struct<{_LINK}>>"
    )
    schema = f"{_bundle_schema(f'{_MEMBER}, is_regular boolean')}, {array_fields}"
    classify = partial(_classify_section_members, tile_rows=tile_rows)
    return store(
        map_groups(members, ["slot"], classify, schema, batch_rows=1), "line-buckets"
    )


def _shard_keys(
    batch: pa.RecordBatch, part: int, shards: int, min_similarity: float
) -> Columns:
    lengths = pc.utf8_length(batch["text"]).to_numpy()
    line_ids = batch["line"].to_numpy()
    keys, key_rows = [], []
    for sampler in _SAMPLINGS:
        is_long_enough = _passes_length_filter(
            lengths, sampler.shortest, min_similarity
        )
        selected = np.flatnonzero(is_long_enough & (lengths <= sampler.longest))
        for rows in (
            selected[chunk] for chunk in batch_slices(lengths[selected], 2**16)
        ):
            chunk_keys = _keys(batch["text"].take(rows), sampler, part)
            keys.append(
                (
                    chunk_keys << _LENGTH_BITS | np.minimum(lengths[rows], _LENGTH_MASK)
                ).ravel()
            )
            key_rows.append(np.tile(rows, len(chunk_keys)))
    keys = np.concatenate(keys)
    rows = np.concatenate(key_rows)
    pages, page_indices = np.unique(line_ids >> _PAGE_BITS, return_inverse=True)
    slots = page_indices[rows] * shards + (keys >> _LENGTH_BITS) % shards
    order = np.argsort(
        slots.astype(np.min_scalar_type(len(pages) * shards)), kind="stable"
    )
    offsets = run_offsets(slots[order])
    page, shard = np.divmod(slots[order[offsets[:-1]]], shards)
    return {
        "shard": shard,
        "page": pages[page],
        "keys": to_binary_array(keys[order], offsets),
        "lines": to_binary_array(line_ids.astype(np.uint16)[rows[order]], offsets),
    }


def _keys(texts: pa.Array, sampler: _KeySampler, part: int) -> np.ndarray:
    """Compute the MinHash keys for one pass, with one column per text."""
    width = sampler.gram_width
    num_keys = sampler.keys // _PASSES
    padded = pc.utf8_rpad(pc.binary_join_element_wise("", texts, "", " "), width)
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    ngrams = _splitmix64_mix(rolling_hashes(code_points(padded), width)).astype("u4")
    starts = offsets[:-1]
    # Replace n-grams that cross a text boundary with the text's first, so they affect no minimum.
    ngrams[starts[1:, None] - np.arange(1, width)] = ngrams[starts[:-1, None]]
    seeds = (
        np.arange(sampler.grams_per_key * num_keys, dtype=np.uint64) * _PASSES
        + part
        + 1
    )
    minhashes = np.empty((len(seeds), len(texts)), np.uint32)
    products = np.empty_like(ngrams)
    for factor, row in zip(_splitmix64_mix(seeds).astype(np.uint32) | 1, minhashes):
        np.minimum.reduceat(np.multiply(ngrams, factor, out=products), starts, out=row)
    keys = np.zeros((num_keys, len(texts)), np.uint64)
    for samples in minhashes.reshape(-1, *keys.shape):
        keys = _splitmix64_mix(keys + samples)
    return keys.view(np.int64)


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = values ^ values >> 30
    for multiplier, shift in ((0xBF58476D1CE4E5B9, 27), (0x94D049BB133111EB, 31)):
        values *= multiplier
        values ^= values >> shift
    return values


def _find_bucket_members(batch: pa.RecordBatch, min_similarity: float) -> Columns:
    """Return the members of a shard's buckets. ``hub`` is the bucket's minimum line id.

    A two-line bucket has no row for its hub, and is dropped if it fails the length filter.
    """
    keys, (lines, offsets) = flatten_bytes(batch["keys"])[0].view(
        np.int64
    ), flatten_bytes(batch["lines"])
    pages = batch["page"].to_numpy().repeat(np.diff(offsets) // 2)
    lines = pages << _PAGE_BITS | lines.view(np.uint16)
    order = np.argsort(keys)
    sizes = np.diff(run_offsets(keys[order] >> _LENGTH_BITS))
    colliding = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    lines = lines[colliding]
    lengths = keys[colliding] & _LENGTH_MASK
    starts = lengths_to_offsets(sizes)[:-1]
    min_indices = np.flatnonzero(
        lines == np.minimum.reduceat(lines, starts).repeat(sizes)
    )
    hubs = min_indices[np.searchsorted(min_indices, starts)].repeat(sizes)
    length_ok = _passes_length_filter(
        *np.sort([lengths, lengths[hubs]], axis=0), min_similarity
    )
    # The bucket id is a hash of its members, so buckets with the same lines are deduplicated.
    bucket_ids = np.add.reduceat(
        _splitmix64_mix(lines.view(np.uint64) + 1), starts
    ).view(np.int64)
    members = {
        "bucket": bucket_ids.repeat(sizes),
        "line": lines,
        "size": sizes.repeat(sizes),
        "hub": lines[hubs],
    }
    keep_mask = (members["size"] > 2) | (length_ok & (members["hub"] != lines))
    return {name: values[keep_mask] for name, values in members.items()}


def _members_by_section(batch: pa.RecordBatch, min_similarity: float) -> Columns:
    """Bundle a shard's bucket members by section, including the hubs of two-line buckets."""
    shard_members = _find_bucket_members(batch, min_similarity)
    hubs = dict(shard_members, line=shard_members["hub"])
    is_pair = shard_members["size"] == 2
    members = {
        name: np.append(shard_members[name], hubs[name][is_pair])
        for name in shard_members
    }
    return _bundle_by_slot(members, members["line"] >> _SECTION_BITS)


def _classify_section_members(bundles: pa.RecordBatch, tile_rows: int) -> Columns:
    """Classify a section's bucket members by comparison strategy.

    Returns ``members`` to prefilter, large-bucket members to probe (``crowded``) and member-to-hub
    pairs to verify (``spokes``). A member ``is_regular`` if it collides with its hub on several
    keys, which rarely happens by chance. The flag only selects the cheapest strategy and never
    causes a missed match.
    """
    members = _flatten_bundles(bundles).sort_by(
        [(key, "ascending") for key in ("line", "hub", "bucket")]
    )
    buckets, lines, sizes, hubs = (column.to_numpy() for column in members.columns)
    runs = run_offsets(lines, hubs)
    collisions = np.diff(runs)[offsets_to_row_indices(runs)]
    is_new = changes(lines, buckets)
    is_regular = collisions > 1
    can_prefilter = sizes <= _SCREENED_BLOCKS * tile_rows
    is_large = ~can_prefilter | (is_regular & (sizes > 2 * tile_rows))
    # Pair a line once with each hub of its large buckets, otherwise only with its most frequent hub.
    top_hub_rows = np.lexsort([-collisions, lines])[changes(lines)]
    is_hub_pair = np.zeros_like(is_new)
    is_hub_pair[runs[:-1]] = np.logical_or.reduceat(is_large, runs[:-1])
    is_hub_pair[top_hub_rows] |= is_regular[top_hub_rows]
    member = {"bucket": buckets, "line": lines}
    array_columns = {
        "members": _to_struct_list(
            {**member, "is_regular": is_regular}, is_new & can_prefilter
        ),
        "crowded": _to_struct_list({**member, "size": sizes}, is_new & is_large),
        "spokes": _to_struct_list(
            {"line": lines, "linked": hubs}, is_hub_pair & (lines != hubs)
        ),
    }
    return {"slot": bundles["slot"][:1], **array_columns}


def _large_bucket_members(sections: DataFrame, size: int) -> DataFrame:
    """Return bundles of the ``crowded`` members whose buckets have more than ``size`` lines."""
    selected = F.filter("crowded", lambda member: member["size"] > size)
    members = transform(selected, lambda member: member.dropFields("size"))
    return sections.select("slot", members.alias("members"))


def _with_section(lines: DataFrame) -> DataFrame:
    return lines.withColumn("slot", shiftright("line", _SECTION_BITS))


def _bundle_schema(fields: str) -> str:
    return f"slot bigint, members array<struct<{fields}>>"


def _bundle_by_slot(members: Columns, slots: np.ndarray) -> Columns:
    """Group ``members`` into one array row per ``slot``."""
    order = np.argsort(slots, kind="stable")
    offsets = run_offsets(slots[order])
    rows = pa.record_batch(members).to_struct_array()
    return {
        "slot": slots[order[offsets[:-1]]],
        "members": to_list_array(rows.take(order), offsets),
    }


def _flatten_bundles(bundles: pa.RecordBatch) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(bundles["members"].flatten())


def _to_struct_list(
    columns: Columns, selection: np.ndarray | slice = slice(None)
) -> pa.Array:
    rows = pa.record_batch(
        {name: columns[name][selection] for name in columns}
    ).to_struct_array()
    return to_list_array(rows, np.array([0, len(rows)]))


def _passes_length_filter(
    shorter: np.ndarray, longer: np.ndarray | int, min_similarity: float
) -> np.ndarray:
    """Check whether lines of these lengths can reach ``min_similarity``."""
    return shorter + 1e-6 >= longer * min_similarity


def _compute_line_sketches(batch: pa.RecordBatch) -> Columns:
    return {"line": batch["line"], "outline": compute_sketches(batch["text"])}


def _filter_by_sketch(
    sections: DataFrame,
    groups: DataFrame,
    outlines: DataFrame,
    count: int,
    min_similarity: float,
) -> DataFrame:
    """Drop ``members`` whose sketches rule out a match with any other component in the bucket."""
    total = sections.agg(zeroifnull(F.sum(F.size("members")))).first()[0]
    num_parts = total // (_OUTLINES_AT_ONCE * max(count, 2**20)) + 1
    lookup = _with_section(outlines.unionByName(groups, allowMissingColumns=True))
    partition_sketches = partial(
        _shard_sketches, shards=total // (num_parts * _SHARD_MEMBERS) + 1
    )
    fields = f"{_MEMBER}, is_regular boolean, component bigint, outline {SKETCH_TYPE}"
    find_unresolved = partial(_unresolved_members, min_similarity=min_similarity)

    def prefilter_part(part: int) -> DataFrame:
        members = F.filter(
            "members", lambda member: pmod(F.hash(member.bucket), num_parts) == part
        )
        rows = sections.select("slot", members.alias("members"))
        rows = rows.unionByName(lookup, allowMissingColumns=True)
        sharded = map_groups(
            rows, ["slot"], partition_sketches, _bundle_schema(fields), batch_rows=1
        )
        unresolved = map_groups(
            sharded, ["slot"], find_unresolved, _bundle_schema(_MEMBER), batch_rows=1
        )
        return store(unresolved, "screened-lines")

    return reduce(DataFrame.union, map(prefilter_part, range(num_parts)))


def _shard_sketches(section: pa.RecordBatch, shards: int) -> Iterator[Columns]:
    """Deduplicate a section's members, attach components and sketches, and shard by bucket."""
    members = pa.table(_flatten_bundles(section)).group_by(
        ["bucket", "line"], use_threads=False
    )
    members = members.aggregate([("is_regular", "any")])
    members = members.rename_columns({"is_regular_any": "is_regular"})
    lookups = {
        name: section.select(["line", name]).drop_null()
        for name in ("component", "outline")
    }
    for start in range(0, len(members), _SHARD_MEMBERS):
        chunk = members.slice(start, _SHARD_MEMBERS)
        columns = {
            name: chunk[name].combine_chunks()
            for name in ("bucket", "line", "is_regular")
        }
        for name, lookup in lookups.items():
            columns[name] = lookup[name].take(
                pc.index_in(columns["line"], lookup["line"])
            )
        columns["component"] = pc.coalesce(columns["component"], columns["line"])
        yield _bundle_by_slot(columns, columns["bucket"].to_numpy() % shards)


def _unresolved_members(bundles: pa.RecordBatch, min_similarity: float) -> Columns:
    """Return the members of a shard's buckets whose sketches may match another component.

    If most of a bucket's members are ``is_regular`` or in one component, they collide in many
    buckets and are deferred to the pools. The output has one bundle per section.
    """
    members = _flatten_bundles(bundles)
    buckets, components = (members[name].to_numpy() for name in ("bucket", "component"))
    order = np.lexsort([components, buckets])
    offsets = run_offsets(buckets[order])
    component_offsets = run_offsets(buckets[order], components[order])
    sizes = np.diff(offsets)
    largest = np.maximum.reduceat(
        np.diff(component_offsets), np.searchsorted(component_offsets, offsets[:-1])
    )
    is_regular = members["is_regular"].to_numpy(zero_copy_only=False)[order]
    regular_counts = np.add.reduceat(is_regular, offsets[:-1], dtype=np.int64)
    is_pooled = (sizes - largest > _FEW_STRAYS) & (
        2 * np.maximum(largest, regular_counts) > sizes
    )
    sketches = SketchBatch(members["outline"])
    is_unresolved = np.zeros(len(members), bool)
    is_unresolved[order] = is_pooled.repeat(sizes)
    rows = order[(~is_pooled & (largest < sizes)).repeat(sizes)]
    lengths = members["outline"].field("length").to_numpy()
    for pair_indices in _length_compatible_pairs(
        buckets[rows], lengths[rows], min_similarity
    ):
        pairs = rows[pair_indices]
        is_cross_component = components[pairs[0]] != components[pairs[1]]
        pairs = pairs[:, is_cross_component & ~is_unresolved[pairs].all(axis=0)]
        is_unresolved[pairs[:, sketches.may_match(*pairs, min_similarity)]] = True
    unresolved = {
        name: members[name].to_numpy()[is_unresolved] for name in ("bucket", "line")
    }
    return _bundle_by_slot(unresolved, unresolved["line"] >> _SECTION_BITS)


def _length_compatible_pairs(
    buckets: np.ndarray, lengths: np.ndarray, min_similarity: float
) -> Iterator[np.ndarray]:
    """Yield batches of same-bucket row pairs whose lengths allow ``min_similarity``."""
    order = np.lexsort([lengths, buckets])
    bases = changes(buckets[order]).cumsum() << 32
    lengths = lengths[order]
    min_lengths = (lengths * min_similarity).astype(np.int64).clip(0, lengths)
    starts = np.searchsorted(bases + lengths, bases + min_lengths)
    counts = np.arange(len(order)) - starts
    # Comparison is fastest when pairs of similar length are batched together.
    by_length = np.argsort(lengths, kind="stable")
    for indices in (
        by_length[chunk] for chunk in batch_slices(counts[by_length], _PAIRS_AT_ONCE)
    ):
        yield order[
            np.stack(
                [
                    indices.repeat(counts[indices]),
                    concat_ranges(starts[indices], counts[indices]),
                ]
            )
        ]


def _with_component(lines: DataFrame, groups: DataFrame) -> DataFrame:
    joined = lines.join(groups.hint("merge"), "line", "left")
    return joined.withColumn("component", coalesce("component", "line"))


def _fingerprint_buckets(
    prints: DataFrame, groups: DataFrame, max_distance: int
) -> DataFrame:
    """Build a ``bucket`` per pair of equal or close fingerprints whose lines are not all connected.

    Bucketing whole fingerprint clusters would not work: in a large corpus, unrelated fingerprints
    become transitively connected.
    """
    min_component = F.min("component")
    max_component = F.max("component")
    group = (
        when(min_component == max_component, min_component)
        .otherwise(-1 - F.min("line"))
        .alias("group")
    )
    distinct = _with_component(prints, groups).groupBy("fingerprint").agg(group)
    distinct = store(distinct, "line-fingerprints")
    self_pairs = distinct.filter(col("group") < 0).select("fingerprint", "fingerprint")
    pairs = hamming_cross_group_pairs(distinct, max_distance).union(self_pairs)
    endpoints = explode(array_distinct(array(*pairs.columns))).alias("fingerprint")
    buckets = pairs.select(xxhash64(*pairs.columns).alias("bucket"), endpoints)
    members = buckets.join(prints.hint("merge"), "fingerprint").select("bucket", "line")
    return store(members, "fingerprint-buckets")


def _map_multi_component_buckets(
    bundles: DataFrame,
    groups: DataFrame,
    func: Callable[[Columns], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each section's members of buckets that have outliers (``strays``).

    Outliers are lines outside the bucket's dominant component (``home``), the one with the largest
    ``size`` summed over the sections it dominates. Its lines in other sections inflate the outlier
    count, which only affects the number of tiles. ``envoy`` is a representative line of the
    dominant component, chosen independently for each bucket.
    """
    rows = bundles.unionByName(_with_section(groups), allowMissingColumns=True)
    section_schema = f"{_bundle_schema(f'{_MEMBER}, component bigint')}, tallies array<struct<{_TALLY}>>"
    sections = store(
        map_groups(
            rows, ["slot"], _find_dominant_components, section_schema, batch_rows=1
        ),
        "bucket-members",
    )
    section_stats = sections.select("slot", inline("tallies"))
    sizes = section_stats.groupBy("bucket", "home").agg(
        F.sum("size").alias("size"),
        F.sum("total").alias("total"),
        min_by("envoy", xxhash64("bucket", "envoy")).alias("envoy"),
    )
    summaries = sizes.groupBy("bucket").agg(
        F.max(struct("size", "home", "envoy")).alias("largest"),
        (F.sum("total") - F.max("size")).alias("strays"),
    )
    summaries = summaries.filter(col("strays") > 0).select(
        "bucket", "largest.*", "strays"
    )
    section_summaries = join_skewed_to_summary(
        section_stats.select("slot", "bucket"), summaries.hint("merge"), ["bucket"]
    )
    rows = sections.drop("tallies").unionByName(
        section_summaries, allowMissingColumns=True
    )
    return map_groups(
        rows,
        ["slot"],
        lambda section: func(_join_bucket_summaries(section)),
        schema,
        batch_rows=1,
    )


def _find_dominant_components(section: pa.RecordBatch) -> Columns:
    """Return a section's distinct members, their components and each bucket's dominant one."""
    members, lookup = (
        _flatten_bundles(section),
        section.select(["line", "component"]).drop_null(),
    )
    components = lookup["component"].take(pc.index_in(members["line"], lookup["line"]))
    components = pc.coalesce(components, members["line"]).to_numpy()
    buckets, lines = (members[name].to_numpy() for name in ("bucket", "line"))
    order = np.lexsort(
        [_splitmix64_mix((buckets ^ lines).view(np.uint64)), components, buckets]
    )
    order = order[changes(buckets[order], lines[order])]
    buckets = buckets[order]
    lines = lines[order]
    components = components[order]
    component_offsets = run_offsets(buckets, components)
    starts = component_offsets[:-1]
    sizes = np.diff(component_offsets)
    dominant = np.lexsort([-sizes, buckets[starts]])[changes(buckets[starts])]
    bucket_stats = {
        "bucket": buckets[starts[dominant]],
        "home": components[starts[dominant]],
        "envoy": lines[starts[dominant]],
        "size": sizes[dominant],
        "total": np.diff(run_offsets(buckets)),
    }
    members = {"bucket": buckets, "line": lines, "component": components}
    return {
        "slot": section["slot"][:1],
        "members": _to_struct_list(members),
        "tallies": _to_struct_list(bucket_stats),
    }


def _join_bucket_summaries(section: pa.RecordBatch) -> Columns:
    """Inner join a section's members with its bucket summaries."""
    members = _flatten_bundles(section)
    summaries = section.drop_columns(["slot", "members"]).drop_null()
    indices = pc.index_in(members["bucket"], summaries["bucket"])
    sides = members.filter(indices.is_valid()), summaries.take(indices.drop_null())
    return {name: side[name].to_numpy() for side in sides for name in side.column_names}


def _probe_pairs(
    large_buckets: DataFrame, groups: DataFrame, tile_rows: int
) -> DataFrame:
    """Return pairs likely to connect near-duplicates that narrowly failed to match their hubs.

    Probing is limited to buckets where both the outliers and the dominant component span several
    blocks, since only those multiply the tile count.
    """
    return _map_multi_component_buckets(
        large_buckets,
        groups,
        partial(_representative_pairs, tile_rows=tile_rows),
        _LINK,
    )


def _representative_pairs(members: Columns, tile_rows: int) -> Columns:
    is_large = np.minimum(members["strays"], members["size"]) > tile_rows
    selected = is_large & (members["component"] != members["home"])
    return {"line": members["line"][selected], "linked": members["envoy"][selected]}


def _group_lines_by_dominant_component(members: Columns) -> Columns:
    """Return one row per line and dominant component (``home``), with its buckets in ``own``."""
    order = np.lexsort([members["line"], members["home"]])
    offsets = run_offsets(members["home"][order], members["line"][order])
    buckets = pa.StructArray.from_arrays(
        [members[name][order] for name in ("bucket", "size", "strays")],
        ["pool", "size", "strays"],
    )
    lines = {
        name: members[name][order[offsets[:-1]]]
        for name in ("home", "line", "component")
    }
    return {**lines, "own": to_list_array(buckets, offsets)}


def _assign_pools(
    members: DataFrame, groups: DataFrame, tile_rows: int, *others: DataFrame
) -> DataFrame:
    """Return a row per line and ``pool``, with its ``buckets``, the pool size and outlier count.

    ``members`` has one row per member, while ``others`` are bundled. Buckets with the same dominant
    component form a pool. If they overlap so little that pooling would need more tiles, each
    bucket becomes its own pool.
    """
    num_outliers = col("strays")
    buckets = col("own")
    singleton = array(struct("bucket", "line"))
    bundles = _with_section(members).select("slot", singleton.alias("members"))
    bundles = reduce(DataFrame.unionByName, others, bundles)
    lines = store(
        _map_multi_component_buckets(
            bundles, groups, _group_lines_by_dominant_component, _HOMED_LINE
        ),
        "pooled-lines",
    )
    lines = lines.withColumn("is_stray", col("component") != col("home"))
    num_tiles = aggregate(
        buckets.strays, lit(0.0), lambda total, n: total + ceil(n / tile_rows)
    )
    pool_stats = lines.groupBy("home").agg(
        count_if(~col("is_stray")).alias("size"),
        count_if("is_stray").alias("strays"),
        avg(num_tiles).alias("tiles_apart"),
    )
    merged_pool = struct(
        col("home").alias("pool"), "size", "strays", buckets.pool.alias("buckets")
    )
    separate_pools = transform(
        buckets, lambda bucket: bucket.withField("buckets", array(bucket.pool))
    )
    should_merge = ceil(num_outliers / tile_rows) <= col("tiles_apart")
    pools = inline(when(should_merge, array(merged_pool)).otherwise(separate_pools))
    lines = join_skewed_to_summary(lines, pool_stats.hint("merge"), ["home"])
    return lines.select("line", "component", "is_stray", pools)


def _assign_tiles(pooled: DataFrame, tile_rows: int) -> DataFrame:
    """Hash-partition each pool into blocks, and pair each block that has outliers with every block.

    Any edge that could still merge two components has an outlier as one endpoint.
    """
    block = col("block")
    other = col("other")
    num_outliers = col("strays")
    outlier_blocks = ceil(num_outliers / tile_rows)
    total_blocks = ceil((num_outliers + col("size")) / tile_rows)
    eligible_blocks = when(col("is_stray"), outlier_blocks).otherwise(total_blocks)
    paired_blocks = when(block < outlier_blocks, total_blocks).otherwise(outlier_blocks)
    return (
        pooled.withColumn("block", pmod(xxhash64("line"), eligible_blocks))
        .withColumn("other", explode(sequence(lit(0), paired_blocks - 1)))
        .withColumns({"low": least(block, other), "high": greatest(block, other)})
        .select(*_TILE, "block", "line", "component", "buckets", "outline")
    )


def _iter_candidate_pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield distinct row pairs that share a tile and a bucket but are in different components.

    Pairs are yielded in random order and in growing batches, so that the first few batches resolve
    most near-duplicates.
    """
    pool, low, high, block, components = (
        batch[name].to_numpy() for name in (*_TILE, "block", "component")
    )
    rows = offsets_to_row_indices(
        lengths_to_offsets(pc.list_value_length(batch["buckets"]).to_numpy())
    )
    tile_ids = offsets_to_row_indices(run_offsets(pool, low, high))[rows]
    buckets = batch["buckets"].flatten()
    keys = np.stack(
        [tile_ids, buckets.to_numpy(), np.where(low == high, components, block)[rows]]
    )
    order = np.lexsort(keys[::-1])
    # Pair each line with all later subgroups of its bucket (components on diagonal tiles, else blocks).
    rows, (tile_offsets, bucket_offsets, subgroup_offsets) = rows[order], (
        run_offsets(*keys[:n, order]) for n in (1, 2, 3)
    )
    starts = subgroup_offsets[1:][offsets_to_row_indices(subgroup_offsets)]
    counts = bucket_offsets[1:][offsets_to_row_indices(bucket_offsets)] - starts
    for tile_slice in batch_slices(
        np.add.reduceat(counts, tile_offsets[:-1]), _PAIRS_AT_ONCE
    ):
        positions, pair_ids = np.arange(
            tile_offsets[tile_slice.start], tile_offsets[tile_slice.stop]
        ), np.empty(0, np.int64)
        for indices in (
            positions[chunk]
            for chunk in batch_slices(counts[positions], _PAIRS_AT_ONCE)
        ):
            left = rows[indices].repeat(counts[indices])
            right = rows[concat_ranges(starts[indices], counts[indices])]
            new_pair_ids = (left * len(batch) + right)[
                components[left] != components[right]
            ]
            pair_ids = np.sort(np.append(pair_ids, new_pair_ids))
            pair_ids = pair_ids[changes(pair_ids)]
        pair_ids = np.random.default_rng(0).permutation(pair_ids)
        size = len(batch)
        while len(pair_ids):
            yield np.stack(np.divmod(pair_ids[:size], len(batch)))
            pair_ids, size = pair_ids[size:], 4 * size


def _filter_candidate_rows(batch: pa.RecordBatch, min_similarity: float) -> Columns:
    """Keep rows with at least one candidate pair in their tile that passes the sketch prefilter."""
    sketches = SketchBatch(batch["outline"])
    is_candidate = np.zeros(len(batch), bool)
    for pairs in _iter_candidate_pairs(batch):
        pairs = pairs[:, ~is_candidate[pairs].all(axis=0)]
        is_candidate[pairs[:, sketches.may_match(*pairs, min_similarity)]] = True
    return dict(zip(batch.column_names, batch.filter(is_candidate).columns))


def _tile_spanning_edges(batch: pa.RecordBatch, min_similarity: float) -> Columns:
    """Return the edges of a spanning forest over the components connected by similar pairs."""
    component_ids, labels = np.unique(
        batch["component"].to_numpy(), return_inverse=True
    )
    sketches = SketchBatch(compute_sketches(batch["text"]))
    roots = np.arange(len(component_ids))
    texts = batch["text"].to_numpy(zero_copy_only=False)
    for pairs in _iter_candidate_pairs(batch):
        pairs = pairs[:, labels[pairs[0]] != labels[pairs[1]]]
        pairs = pairs[:, sketches.may_match(*pairs, min_similarity)]
        pairs = pairs[:, are_similar(*texts[pairs], min_similarity)]
        merged = local_connected_components(len(component_ids), *labels[pairs])
        labels, roots = merged[labels], merged[roots]
    is_merged = component_ids[roots] != component_ids
    return {"line": component_ids[is_merged], "linked": component_ids[roots[is_merged]]}


def _merge_groups_by_tiles(
    groups: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    count: int,
    min_similarity: float,
) -> DataFrame:
    """Merge groups using the matches within each tile, fetching texts once per line and tile."""
    candidates, total = store_counting(candidates, "line-suspects", lit(True))
    if not total:
        return groups
    verify = partial(_tile_spanning_edges, min_similarity=min_similarity)
    edges = []
    for chunk in _split_by_keys(candidates, _TILE, total, count):
        tiled = chunk.join(texts.hint("merge"), "line")
        edges.append(
            store(
                map_groups(tiled, _TILE, verify, _LINK, batch_rows=2**12), "tile-links"
            )
        )
    return _line_components(reduce(DataFrame.union, edges, groups))


def _split_by_keys(
    df: DataFrame, keys: list[str], total: int, count: int
) -> list[DataFrame]:
    """Split ``total`` rows by the hash of ``keys`` into DataFrames of about ``count`` rows."""
    num_parts = total // max(count, 2**20) + 1
    return [
        df.filter(pmod(xxhash64(*keys), lit(num_parts)) == part)
        for part in range(num_parts)
    ]


def _plausible(
    pairs: DataFrame, outlines: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the distinct pairs that pass the sketch prefilter."""
    with_sketches = _join_pair_values(pairs.toDF("line", "linked").distinct(), outlines)
    prefilter = partial(_prefilter_pairs, min_similarity=min_similarity)
    return map_chunks(with_sketches, prefilter, _LINK, batch_rows=2**14)


def _prefilter_pairs(batch: pa.RecordBatch, min_similarity: float) -> Columns:
    sketches = SketchBatch(pa.concat_arrays([batch["outline"], batch["other"]]))
    is_candidate = sketches.may_match(
        *np.arange(2 * len(batch)).reshape(2, -1), min_similarity
    )
    return {name: batch[name].filter(is_candidate) for name in ("line", "linked")}


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join ``values`` on both ``line`` and ``linked``, naming the latter's value ``other``."""
    pairs = pairs.join(values.hint("merge"), "line")
    return pairs.join(values.toDF("linked", "other").hint("merge"), "linked")


def _merge_groups_by_pairs(
    groups: DataFrame,
    pairs: DataFrame,
    texts: DataFrame,
    count: int,
    min_similarity: float,
) -> DataFrame:
    """Merge groups connected by similar pairs, fetching texts in chunks of about ``count`` pairs."""
    pairs, total = store_counting(pairs, "line-pairs", lit(True))
    if not total:
        return groups
    endpoints = pairs.select(explode(array("line", "linked")).alias("line")).distinct()
    texts = store(
        texts.join(endpoints.hint("merge"), "line", "left_semi"), "paired-lines"
    )
    verify = partial(_filter_similar_pairs, min_similarity=min_similarity)
    edges = []
    for chunk in _split_by_keys(pairs, pairs.columns, total, count):
        similar = map_texts(
            _join_pair_values(chunk, texts), verify, _LINK, batch_bytes=2**22
        )
        edges.append(store(similar, "similar-pairs"))
    return _line_components(reduce(DataFrame.union, edges, groups))


def _filter_similar_pairs(batch: pa.RecordBatch, min_similarity: float) -> Columns:
    is_similar = are_similar(
        batch["text"].to_pylist(), batch["other"].to_pylist(), min_similarity
    )
    return {name: batch[name].filter(is_similar) for name in ("line", "linked")}


def _line_components(links: DataFrame) -> DataFrame:
    # Merge edges locally in each task first, so connected components needs fewer iterations.
    stars = map_chunks(links.hint("rebalance"), _star_edges, _LINK, batch_rows=2**20)
    return connected_components(store(stars, "line-stars")).toDF("line", "component")


def _star_edges(links: pa.RecordBatch) -> Columns:
    lines, endpoints = np.unique(
        [column.to_numpy() for column in links.columns], return_inverse=True
    )
    return {
        "line": lines,
        "linked": lines[
            local_connected_components(len(lines), *endpoints.reshape(2, -1))
        ],
    }
