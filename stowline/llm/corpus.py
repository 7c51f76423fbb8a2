"""Helpers for converting documents to keyed bytes and joining annotations back to them.

Operators work on narrow rows that reference positions in the texts. The texts themselves are only
shuffled to fetch an excerpt or apply a result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from stowline.llm.arrays import (
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from stowline.llm.tasks import BATCH_BYTES, map_values

# The key is derived from both id and text, so null and duplicate ids need no special handling.
DOC_KEY = ["doc_no", "doc_tag"]
DOC_KEY_SCHEMA = "doc_no bigint, doc_tag bigint"

_MAX_DOC_ID = 2**63 - 1

# Translation table that keeps ASCII alphanumerics and non-ASCII bytes and maps the rest to spaces.
_WORD_BYTES = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)


def to_keyed_texts(documents: DataFrame) -> DataFrame:
    """Return ``DOC_KEY``, ``text`` as binary, and all other columns in a ``rest`` struct.

    Null text becomes empty. Keys sort by ``doc_id``, with nulls last.
    """
    return documents.select(
        coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID)).alias("doc_no"),
        xxhash64("doc_id", "text").alias("doc_tag"),
        coalesce("text", lit("")).cast("binary").alias("text"),
        struct("*").dropFields("text").alias("rest"),
    )


def take_doc_keys(
    batch: pa.RecordBatch, row_indices: np.ndarray
) -> dict[str, pa.Array]:
    """Return the batch's ``DOC_KEY`` columns at the given row indices."""
    return {name: batch[name].take(row_indices) for name in DOC_KEY}


def map_annotated_texts(
    texts: DataFrame,
    notes: DataFrame,
    func: Callable[[pa.Array, pa.Array], pa.Array | list],
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace ``text`` with a ``result`` column computed by ``func(texts, annotations)``.

    A text's annotations are a sorted list of its distinct rows in ``notes``, or null if none match.
    """
    annotated = join_annotations(
        texts.withColumn("text", compress_text("text")), notes, "left"
    )
    result = _map_decompressed(func, result_type, batch_bytes)
    return annotated.withColumn("result", result).drop("text", "notes")


def fetch_excerpts(
    texts: DataFrame,
    spans: DataFrame,
    convert: Callable[[pa.Array], pa.Array] | None = None,
) -> DataFrame:
    """Add a ``text`` column with the bytes of each (``DOC_KEY``, ``start``, ``length``) span.

    ``convert`` is an optional binary-to-binary transform applied to the excerpts.
    """
    excerpts = _map_decompressed(
        partial(_slice_excerpts, convert=convert), "array<binary>", BATCH_BYTES
    )
    return _join_excerpts(
        texts.withColumn("text", compress_text("text")), spans, excerpts
    )


def fetch_excerpts_native(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """JVM-only variant of ``fetch_excerpts`` that uses less CPU but shuffles more data."""
    ends = transform("notes", lambda span: span["start"] + span["length"])
    return _join_excerpts(
        texts, spans, slice_byte_ranges(col("text"), col("notes.start"), ends)
    )


def join_annotations(texts: DataFrame, notes: DataFrame, how: str) -> DataFrame:
    """Join each document's distinct annotations on ``DOC_KEY`` as a sorted ``notes`` array."""
    annotation = struct(*(name for name in notes.columns if name not in DOC_KEY))
    annotations_by_doc = notes.groupBy(*DOC_KEY).agg(
        sort_array(collect_set(annotation)).alias("notes")
    )
    # Force a sort-merge join: annotations grow with the corpus, and Spark greatly underestimates
    # their size from the compressed tables.
    return texts.join(annotations_by_doc.hint("merge"), DOC_KEY, how)


def slice_byte_ranges(text: Column, starts: Column, ends: Column) -> Column:
    """Slice a binary column into zero-based ``[start, end)`` byte ranges."""

    def slice_value(value: Column) -> Column:
        return zip_with(
            starts, ends, lambda start, end: value.substr(start + 1, end - start)
        )

    # Binding the value to a lambda argument copies it out of the row once, not once per slice.
    return transform(array(text), slice_value)[0]


def flatten_annotations(notes: pa.Array) -> tuple[pa.StructArray, np.ndarray]:
    """Flatten a batch of annotation lists into a single array and its row offsets."""
    return notes.flatten(), lengths_to_offsets(
        pc.list_value_length(notes).fill_null(0).to_numpy()
    )


def compress_text(text: Column | str) -> Column:
    """Compress a binary column with Zstandard, which reduces shuffle size by about a third."""

    def compress_batch(texts: pa.Array) -> list[bytes]:
        return list(map(zstandard.ZstdCompressor(level=1).compress, texts.to_pylist()))

    return map_values(compress_batch, "binary", text)


def decompress_texts(frames: pa.Array) -> pa.Array:
    """Decompress an array of Zstandard frames produced by ``compress_text``."""
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array(list(map(decompress, frames.to_pylist())), pa.large_binary())


def normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalise texts to lowercase words, each followed by one space, and return bytes and offsets.

    Words are split on ASCII whitespace and punctuation.
    """
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    data, offsets = flatten_bytes(pc.binary_join_element_wise(lowercased, "", " "))
    data = np.frombuffer(data.tobytes().translate(_WORD_BYTES), np.uint8)
    is_extra_space = data == 32
    is_extra_space[1:] &= data[:-1] == 32
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _join_excerpts(texts: DataFrame, spans: DataFrame, excerpts: Column) -> DataFrame:
    annotated = join_annotations(
        texts.select(*DOC_KEY, "text"), spans, "inner"
    ).dropDuplicates(DOC_KEY)
    sliced = annotated.withColumn("text", excerpts)
    return sliced.select(*DOC_KEY, inline(arrays_zip("notes", "text"))).select(
        *DOC_KEY, "notes.*", "text"
    )


def _map_decompressed(func: Callable, result_type: str, batch_bytes: int) -> Column:
    def decompress_and_apply(frames: pa.Array, notes: pa.Array):
        return func(decompress_texts(frames), notes)

    return map_values(
        decompress_and_apply, result_type, "text", "notes", batch_bytes=batch_bytes // 2
    )


def _slice_excerpts(
    texts: pa.Array, notes: pa.Array, convert: Callable | None
) -> pa.Array:
    (data, offsets), (spans, span_offsets) = flatten_bytes(texts), flatten_annotations(
        notes
    )
    starts = (
        offsets[offsets_to_row_indices(span_offsets)] + spans.field("start").to_numpy()
    )
    ends = starts + spans.field("length").to_numpy()
    text = data.tobytes()
    excerpts = pa.array(
        [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )
    return to_list_array(convert(excerpts) if convert else excerpts, span_offsets)
