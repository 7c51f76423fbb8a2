"""Exact substring deduplication: remove long repeated passages from a corpus using suffix arrays.

The suffix array of a corpus does not fit on one machine, so suffixes are partitioned into
independent blocks. Each window of the minimum length has an anchor (minimizer): its substring with
the lowest hash. Identical windows have the same anchor and therefore land in the same block.
Adjacent windows usually share an anchor and are shuffled together as one segment. Segments with a
unique anchor are filtered out, and identical ones deduplicated, before their text is shuffled.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from stowline.llm.arrays import (
    changes,
    is_utf8_continuation,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from stowline.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    fetch_excerpts,
    flatten_annotations,
    to_keyed_texts,
    take_doc_keys,
    map_annotated_texts,
)
from stowline.llm.hashing import (
    DIGEST_COLUMNS,
    DIGEST_SCHEMA,
    compute_digests,
    rolling_hashes,
    iter_strips,
)
from stowline.llm.suffix_sort import SuffixSorter
from stowline.llm.tasks import Columns, map_groups, map_texts, store, store_counting
from stowline.operators.joins import join_skewed_to_summary

MIN_LENGTH = 400

_RESULT_TYPE = "struct<spans array<struct<start bigint, length bigint>>, kept binary>"
_BLOCK_BYTES = 2**21
_NARROWING_FACTOR = 8


def remove_repeats(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    whole_characters: bool = False,
    anchor_bytes: int = 2**18,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once.

    Texts are treated as UTF-8 bytes, and null as empty. A match may be in the same text and overlap
    itself, but never spans texts. All occurrences are removed, so no tie-breaking is needed, and
    duplicate rows count as repeats of each other.

    Every row is returned, including rows with a null id. ``text`` is replaced by two columns, which
    overwrite any of the same name: ``spans``, the maximal removed ranges, and ``kept``, the
    remaining bytes. ``whole_characters`` widens spans to character boundaries, so that ``kept`` is
    valid UTF-8.

    ``anchor_bytes`` limits the amount of text sorted per anchor and does not affect the result.
    """
    if not 0 < min_length <= 2**12:
        raise ValueError("min_length must be from 1 to 4096")
    texts = to_keyed_texts(documents)
    with_copies = texts.select(*DOC_KEY, "text", lit(1).cast("bigint").alias("copies"))
    spans = _find_repeated_spans(
        with_copies, min_length, (min_length + 2) // 3, anchor_bytes
    )
    deduplicated = map_annotated_texts(
        texts,
        spans,
        partial(_remove_spans, whole_characters=whole_characters),
        _RESULT_TYPE,
    )
    row = col("rest").withField("spans", col("result.spans"))
    return deduplicated.select(
        row.withField("kept", col("result.kept")).alias("row")
    ).select("row.*")


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor: int, anchor_bytes: int
) -> DataFrame:
    """Return ``DOC_KEY``, ``start`` and ``end`` of repeats, counting each text ``copies`` times."""
    segments = map_texts(
        texts,
        partial(_split_into_segments, window=window, anchor=anchor),
        f"{DOC_KEY_SCHEMA}, start int, length int, anchor bigint, {DIGEST_SCHEMA}, "
        "copies bigint, hits bigint",
    )
    segments = store(segments, "segments")
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum("hits").alias("hits"))
        .filter(col("hits") > 1)
    )
    candidates = store(
        join_skewed_to_summary(segments, shared_anchors, ["anchor"], "left_semi"),
        "shared-segments",
    )

    deduplicated = candidates.groupBy("anchor", "length", *DIGEST_COLUMNS).agg(
        F.sum("copies").alias("copies"), F.min(struct(*DOC_KEY, "start")).alias("first")
    )
    is_skewed = (F.sum("length") > anchor_bytes) & lit(anchor < window)
    anchor_skew = deduplicated.groupBy("anchor").agg(is_skewed.alias("crowded"))
    to_fetch = (
        join_skewed_to_summary(deduplicated, anchor_skew, ["anchor"])
        .select("*", "first.*")
        .drop("first")
    )
    segment_texts, skewed_count = store_counting(
        fetch_excerpts(texts, to_fetch).select(
            "anchor", *DIGEST_COLUMNS, "copies", "crowded", "text"
        ),
        "segment-texts",
        col("crowded"),
    )

    repeats = map_groups(
        segment_texts.filter(~col("crowded")),
        ["anchor"],
        partial(_find_block_repeats, window=window),
        f"{DIGEST_SCHEMA}, start int, end int",
        batch_rows=max(_BLOCK_BYTES // (2 * window), 1),
    )
    if skewed_count:
        # Too many distinct segments share an anchor, so recurse on them with a longer one. This
        # terminates because anchors as long as the window separate all distinct windows.
        longer_anchor = window - (window - anchor) // _NARROWING_FACTOR
        skewed_texts = segment_texts.filter("crowded").select(
            *DIGEST_COLUMNS, "text", "copies"
        )
        skewed_texts = skewed_texts.withColumnsRenamed(
            dict(zip(DIGEST_COLUMNS, DOC_KEY))
        )
        repeats = repeats.union(
            _merge_segment_spans(
                _find_repeated_spans(skewed_texts, window, longer_anchor, anchor_bytes)
            )
        )
    repeats = store(repeats, "segment-repeats")
    occurrences = candidates.select(
        *DOC_KEY, *DIGEST_COLUMNS, col("start").alias("base")
    ).join(repeats, DIGEST_COLUMNS)
    return occurrences.select(
        *DOC_KEY, *((col("base") + col(name)).alias(name) for name in ("start", "end"))
    )


def _merge_segment_spans(spans: DataFrame) -> DataFrame:
    """Merge each segment's overlapping spans to limit fan-out when joining to its occurrences."""
    start = col("start")
    window_spec = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_starts = spans.withColumn(
        "opening", when(prev_max_end.isNull() | (start > prev_max_end), start)
    )
    runs = with_run_starts.withColumn("start", F.max("opening").over(window_spec))
    return runs.groupBy(*DOC_KEY, "start").agg(F.max("end").alias("end"))


def _split_into_segments(batch: pa.RecordBatch, window: int, anchor: int) -> Columns:
    """Split texts into segments: runs of consecutive windows that share an anchor.

    ``hits`` counts the positions at which that anchor was selected, across all copies.
    """
    data, offsets = flatten_bytes(batch["text"])
    run_starts, run_anchors = _anchor_runs(data, window, anchor)
    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.unique(np.concatenate([run_starts, offsets, start_limits]))
    rows = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] < start_limits[rows]
    starts = boundaries[:-1][in_bounds]
    stops = boundaries[1:][in_bounds]
    rows = rows[in_bounds]
    anchors = run_anchors[np.searchsorted(run_starts, starts, side="right") - 1]
    # Periodic text selects the same anchor every few bytes. Merge those runs, up to a bounded size.
    group_offsets = run_offsets(rows, anchors, (starts - offsets[rows]) // window)
    starts = starts[group_offsets[:-1]]
    rows = rows[group_offsets[:-1]]
    anchors = anchors[group_offsets[:-1]]
    ends = stops[group_offsets[1:] - 1] + window - 1
    copies = batch["copies"].to_numpy()[rows]
    return {
        **take_doc_keys(batch, rows),
        **compute_digests(data, starts, ends),
        "start": starts - offsets[rows],
        "length": ends - starts,
        "anchor": anchors,
        "copies": copies,
        "hits": copies * np.diff(group_offsets),
    }


def _anchor_runs(
    data: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the leftmost minimum hash changes position, and that hash."""
    runs = [np.empty((3, 0), np.int64)]
    hashes_per_window = window - anchor + 1
    for base, strip in iter_strips(data, window):
        hashes = rolling_hashes(strip, anchor)
        position_mask = np.uint64(2**16 - 1)
        rolling_min = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < hashes_per_window:
            step = min(width, hashes_per_window - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        starts = np.flatnonzero(changes(rolling_min))
        positions = (rolling_min[starts] & position_mask).view(np.int64)
        runs.append(
            np.stack(
                [base + starts, base + positions, hashes[positions].view(np.int64)]
            )
        )
    starts, positions, anchors = np.concatenate(runs, axis=1)
    return starts[changes(positions)], anchors[changes(positions)]


def _find_block_repeats(segments: pa.RecordBatch, window: int) -> Columns:
    """Return the spans of each segment that are covered by repeated windows."""
    text, offsets = flatten_bytes(segments["text"])
    window_counts = np.diff(offsets) - window + 1
    suffixes = concat_ranges(offsets[:-1], window_counts)
    is_repeated = SuffixSorter(text).repeated(suffixes, window)[suffixes]
    # Segments are deduplicated, so every window of one with multiple copies is also a repeat.
    starts = suffixes[
        is_repeated | np.repeat(segments["copies"].to_numpy() > 1, window_counts)
    ]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    rows, starts, ends = _merge_sorted_spans(rows, starts, starts + window)
    digests = {name: segments[name].take(rows) for name in DIGEST_COLUMNS}
    return {**digests, "start": starts - offsets[rows], "end": ends - offsets[rows]}


def _merge_sorted_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge the sorted spans of a flat buffer that overlap or are adjacent within a row."""
    max_ends = np.maximum.accumulate(ends)
    is_run_start = changes(rows)
    is_run_start[1:] |= starts[1:] > max_ends[:-1]
    runs = run_offsets(np.cumsum(is_run_start))
    return rows[runs[:-1]], starts[runs[:-1]], max_ends[runs[1:] - 1]


def _remove_spans(texts: pa.Array, notes: pa.Array, whole_characters: bool) -> pa.Array:
    (data, offsets), (spans, span_offsets) = flatten_bytes(texts), flatten_annotations(
        notes
    )
    rows = offsets_to_row_indices(span_offsets)
    starts, ends = (
        offsets[rows] + spans.field(name).to_numpy() for name in ("start", "end")
    )
    if whole_characters:
        is_continuation = np.append(is_utf8_continuation(data), False)
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    rows, starts, ends = _merge_sorted_spans(rows, starts, ends)
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    remaining = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    remaining = to_binary_array(
        remaining, offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - starts], ["start", "length"]
    )
    return pa.StructArray.from_arrays(
        [to_list_array(spans, span_offsets), remaining], ["spans", "kept"]
    )
