"""Corpus-wide removal of exact and near-duplicate lines.

Exact duplicates are reduced to one variant. ``line_search`` then clusters similar variants,
comparing those that have close SimHash fingerprints or share a MinHash key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from stowline.llm.arrays import (
    changes,
    to_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    batch_slices,
    sliding_int_view,
)
from stowline.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    slice_byte_ranges,
    to_keyed_texts,
    take_doc_keys,
    normalise_texts,
    fetch_excerpts_native,
    join_annotations,
)
from stowline.llm.hashing import (
    DIGEST_COLUMNS,
    DIGEST_SCHEMA,
    compute_digests,
    simhash_from_hashes,
)
from stowline.llm.line_search import cluster_similar_lines
from stowline.llm.tasks import Columns, map_texts, store, store_with_cleanup
from stowline.operators.joins import join_skewed_to_summary

# A variant is identified by its first occurrence, so each group keeps its minimum location.
_LOCATION_COLUMNS = [*DOC_KEY, "start", "length"]
_LOCATION_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, length int"
_LINE_SCHEMA = f"{_LOCATION_SCHEMA}, {DIGEST_SCHEMA}, fingerprint bigint"

_TRIGRAM_BYTES = 512
_NGRAM_MASKS = np.array([2**24 - 1, 2**64 - 1], np.uint64)

# The multipliers and shifts of the SplitMix64 generator.
_HASH_MIX_STEPS = np.array(
    [(0x9E3779B97F4A7C15, 30), (0xBF58476D1CE4E5B9, 27), (0x94D049BB133111EB, 31)],
    np.uint64,
)


@dataclass(frozen=True)
class LineMatchConfig:
    """Thresholds for treating two lines as duplicates, ignoring case, punctuation and whitespace.

    Their edit similarity must reach ``min_similarity``. Lines are compared if their fingerprints
    differ in at most ``max_distance`` of 64 bits, or if they share a MinHash key in ``line_search``.
    Both methods can miss a pair whose edits are dense enough to change most n-grams. Lines with
    only whitespace and punctuation never match. ``tile_rows`` bounds how many lines are compared
    together and does not affect the result.
    """

    max_distance: int = 4
    min_similarity: float = 0.8
    tile_rows: int = 256


def drop_duplicate_lines(
    documents: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Keep the first line, by ``doc_id`` and position, of each connected group of matching lines.

    Returns every row with duplicate lines removed from ``text`` and counted in ``lines_removed``,
    which overwrites any column of that name. Lines end at line feeds and may have any length. A
    null text stays null, and a text with all its lines removed becomes empty. Null ids sort last,
    and texts that share an id are ordered by their hash. Rows with the same id and text are treated
    as one document and get the same result.
    """
    search = partial(_find_duplicate_lines, documents, matching)
    return _remove_lines(
        documents, store_with_cleanup(documents.sparkSession, search, "surplus-lines")
    )


def _find_duplicate_lines(documents: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return the locations of all lines except the first in each duplicate group."""
    texts = to_keyed_texts(documents.select("doc_id", "text"))
    lines = store(
        map_texts(texts.drop("rest"), _fingerprint_lines, _LINE_SCHEMA), "lines"
    )
    lines = lines.withColumn("place", struct(*_LOCATION_COLUMNS))
    first_occurrences = lines.groupBy(*DIGEST_COLUMNS, "fingerprint").agg(
        F.min("place").alias("node"), count("*").alias("uses")
    )
    first_occurrences = fetch_excerpts_native(
        texts, first_occurrences.select("*", "node.*").drop("node")
    )
    variants = map_texts(
        first_occurrences, _normalise_lines, f"{_LINE_SCHEMA}, uses bigint, text string"
    )
    # Ids assigned in storage order take the least space when shuffled with the MinHash keys.
    variants = store(
        variants.withColumn("line", monotonically_increasing_id()), "line-variants"
    )
    groups = cluster_similar_lines(
        variants.select("line", "text"),
        variants.select("line", "fingerprint"),
        matching.min_similarity,
        matching.max_distance,
        matching.tile_rows,
    )
    canonical_lines = _select_canonical_lines(variants, groups)
    duplicates = join_skewed_to_summary(lines, canonical_lines, DIGEST_COLUMNS).filter(
        col("place") != col("keeper")
    )
    return duplicates.select(*_LOCATION_COLUMNS)


def _fingerprint_lines(batch: pa.RecordBatch) -> Columns:
    split = pc.split_pattern(batch["text"], b"\n")
    lines = split.flatten()
    doc_offsets = split.offsets.to_numpy()
    rows = offsets_to_row_indices(doc_offsets)
    lengths = pc.binary_length(lines).to_numpy()
    positions = lengths_to_offsets(lengths + 1)
    data, offsets = normalise_texts(lines)
    non_empty = np.flatnonzero(np.diff(offsets))
    return {
        **take_doc_keys(batch, rows[non_empty]),
        **compute_digests(data, offsets[non_empty], offsets[non_empty + 1]),
        "start": positions[non_empty] - positions[doc_offsets[rows[non_empty]]],
        "length": lengths[non_empty],
        "fingerprint": line_simhash(data, offsets)[non_empty],
    }


def _normalise_lines(batch: pa.RecordBatch) -> Columns:
    normalised = to_binary_array(*normalise_texts(batch["text"]))
    return dict(
        zip(batch.column_names, batch.columns), text=pc.binary_slice(normalised, 0, -1)
    )


def _select_canonical_lines(variants: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``DIGEST_COLUMNS`` and the canonical location (``keeper``) for duplicated variants.

    Covers variants with either exact or near-duplicates.
    """
    roots = groups.select(col("component").alias("line"), "component").distinct()
    members = variants.join(groups.union(roots), "line", "left")
    members = members.filter(isnotnull("component") | (col("uses") > 1))
    members = members.withColumn("component", coalesce("component", "line"))
    first_locations = members.groupBy("component").agg(
        F.min(struct(*_LOCATION_COLUMNS)).alias("keeper")
    )
    return join_skewed_to_summary(members, first_locations, ["component"]).select(
        *DIGEST_COLUMNS, "keeper"
    )


def line_simhash(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each row's SimHash over its distinct byte n-grams.

    Uses trigrams for the first ``_TRIGRAM_BYTES`` bytes and 8-grams after that. An edit changes few
    trigrams, but very long lines in the same language all have nearly the same trigram set.
    """
    chunk_offsets = (
        offsets[chunk.start : chunk.stop + 1]
        for chunk in batch_slices(np.diff(offsets), 2**16)
    )
    return np.concatenate(
        [
            _simhash_batch(data[bounds[0] : bounds[-1]], bounds - bounds[0])
            for bounds in chunk_offsets
        ]
    )


def _simhash_batch(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    lengths = np.diff(offsets)
    ngrams = _repeat_head_tail_values(
        _NGRAM_MASKS, np.minimum(lengths, _TRIGRAM_BYTES), lengths
    )
    ngrams &= sliding_int_view(np.append(data, np.zeros(7, np.uint8)), "<u8")
    ngrams *= _HASH_MIX_STEPS[0][0]
    ngrams = ngrams.view("<u4")[1::2].copy()
    # Only a row's leading n-grams lie fully within it. Sorting row by row is cache-friendly.
    ngram_counts = np.maximum(np.clip(lengths - 2, 0, _TRIGRAM_BYTES), lengths - 7)
    starts = offsets[:-1][ngram_counts > 0]
    for start, end in zip(
        starts.tolist(), (starts + ngram_counts[ngram_counts > 0]).tolist()
    ):
        ngrams[start:end].sort()
    is_new = changes(ngrams)
    is_new[starts] = True
    features = np.flatnonzero(
        is_new
        & _repeat_head_tail_values(np.array([True, False]), ngram_counts, lengths)
    )
    hashes = ngrams.take(features).astype(np.uint64)
    for multiplier, shift in _HASH_MIX_STEPS:
        hashes *= multiplier
        hashes ^= hashes >> shift
    return simhash_from_hashes(hashes, np.searchsorted(features, offsets))


def _repeat_head_tail_values(
    values: np.ndarray, head_lengths: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Build flattened rows of ``lengths``, with ``values[0]`` in the head and ``values[1]`` after."""
    return np.tile(values, len(lengths)).repeat(
        np.column_stack([head_lengths, lengths - head_lengths]).ravel()
    )


def _remove_lines(documents: DataFrame, duplicates: DataFrame) -> DataFrame:
    texts = to_keyed_texts(documents.select("doc_id", "text", struct("*").alias("row")))
    annotated = join_annotations(texts.select(*DOC_KEY, "rest.row"), duplicates, "left")
    text = col("row.text")
    # Prepend a line feed so that every line can be removed together with the line feed before it.
    retained_segments = slice_byte_ranges(
        concat(lit("\n"), text).cast("binary"),
        array_prepend(
            transform("notes", lambda line: line["start"] + line["length"] + 1), 0
        ),
        array_append("notes.start", octet_length(text) + 1),
    )
    deduplicated_text = substr(
        array_join(retained_segments.cast("array<string>"), ""), lit(2)
    )
    row = col("row").withField(
        "text", when(isnull("notes"), text).otherwise(deduplicated_text)
    )
    row = row.withField("lines_removed", zeroifnull(array_size("notes")).cast("bigint"))
    return annotated.select(row.alias("row")).select("row.*")
