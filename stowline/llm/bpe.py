"""BPE encoding and decoding, with text shared between documents encoded only once.

Texts are split by content-defined chunking with a rolling hash. Boundaries depend only on nearby
bytes, so a shared passage yields the same chunks at any offset. Chunks are encoded independently
and their token ids are concatenated. A boundary may split a token, so the text around each one is
re-encoded in a window that expands until the new ids match the existing ones at both ends.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from stowline.llm.arrays import (
    is_utf8_continuation,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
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
from stowline.llm.tasks import Columns, map_texts, map_values, store
from stowline.llm.vocabularies import ByteLevelBpe

_HASHED_BYTES = 32


def encode_documents(
    documents: DataFrame,
    tokenizer: ByteLevelBpe,
    chunk_bytes: int = 512,
    round_trip: bool = False,
) -> DataFrame:
    """Replace ``text`` with token ``ids`` that exactly match the tokenizer library's output.

    Special tokens are not added, but any that appear in the text are encoded as their ids. All rows
    are preserved, including duplicates and rows with a null id. An existing ``ids`` column is
    overwritten, and null text yields an empty array. ``chunk_bytes`` is the mean chunk size and
    does not affect the result. If ``round_trip`` is set, the same pass adds a ``decoded`` column
    equivalent to applying ``decode_ids``.
    """
    if chunk_bytes < 2 * _HASHED_BYTES:
        raise ValueError(f"chunk_bytes must be at least {2 * _HASHED_BYTES}")
    texts = to_keyed_texts(documents)
    shared_chunks = encode_shared_chunks(texts, tokenizer, chunk_bytes)

    def encode_batch(batch: pa.Array, annotations: pa.Array) -> pa.Array:
        ids = _assemble_token_ids(batch, annotations, tokenizer)
        decoded = tokenizer.decode(*ids) if round_trip else [None] * len(batch)
        return pa.StructArray.from_arrays(
            [to_list_array(*ids), decoded], ["ids", "decoded"]
        )

    encoded = map_annotated_texts(
        texts, shared_chunks, encode_batch, "struct<ids array<int>, decoded string>"
    )
    row = col("rest").withField("ids", col("result.ids"))
    if round_trip:
        row = row.withField("decoded", col("result.decoded"))
    return encoded.select(row.alias("row")).select("row.*")


def encode_shared_chunks(
    texts: DataFrame, tokenizer: ByteLevelBpe, chunk_bytes: int
) -> DataFrame:
    """Return ``DOC_KEY``, ``start``, ``length`` and packed ``ids`` per repeated chunk occurrence."""
    chunks = map_texts(
        texts.select(*DOC_KEY, "text"),
        partial(_split_into_chunks, chunk_bytes=chunk_bytes),
        f"{DOC_KEY_SCHEMA}, start int, length int, {DIGEST_SCHEMA}",
    )
    chunks = store(chunks, "chunks")
    chunk_counts = chunks.groupBy(*DIGEST_COLUMNS).agg(
        count("*").alias("uses"),
        F.min(struct(*DOC_KEY, "start", "length")).alias("first"),
    )
    shared_chunks = chunk_counts.filter(col("uses") > 1).select(
        *DIGEST_COLUMNS, "first.*"
    )

    def encode_chunks(chunk_texts: pa.Array) -> pa.Array:
        ids, offsets = tokenizer.encode(chunk_texts)
        return to_binary_array(ids.astype(_token_id_dtype(tokenizer)), offsets)

    encoded = fetch_excerpts(texts, shared_chunks, encode_chunks).select(
        *DIGEST_COLUMNS, col("text").alias("ids")
    )
    return chunks.join(store(encoded, "chunk-ids"), DIGEST_COLUMNS).select(
        *DOC_KEY, "start", "length", "ids"
    )


def decode_ids(ids: Column | str, tokenizer: ByteLevelBpe) -> Column:
    """Decode an array of token ids, including special tokens. Null and unknown ids are skipped."""

    def decode_batch(id_lists: pa.Array) -> list[str]:
        flat_ids, offsets = flatten_annotations(id_lists)
        return tokenizer.decode(flat_ids.fill_null(-1).to_numpy(), offsets)

    return map_values(decode_batch, "string", ids, batch_bytes=2**19)


def _token_id_dtype(tokenizer: ByteLevelBpe) -> np.dtype:
    return np.min_scalar_type(len(tokenizer.token_lengths) - 1)


def _split_into_chunks(batch: pa.RecordBatch, chunk_bytes: int) -> Columns:
    data, offsets = flatten_bytes(batch["text"])
    threshold = np.uint64(2**64 // chunk_bytes)
    candidates = [
        base + np.flatnonzero(rolling_hashes(strip, _HASHED_BYTES) < threshold)
        for base, strip in iter_strips(data, _HASHED_BYTES)
    ]
    cuts = np.concatenate([offsets[:0], *candidates])
    # Enforce a minimum chunk size: in periodic text, every window may hash below the threshold.
    cuts = cuts[
        (np.diff(cuts, prepend=0) >= _HASHED_BYTES) & ~is_utf8_continuation(data[cuts])
    ]
    rows = np.searchsorted(offsets, cuts, side="right") - 1
    is_interior = (
        np.minimum(cuts - offsets[rows], offsets[rows + 1] - cuts) >= _HASHED_BYTES
    )
    cuts = np.union1d(cuts[is_interior], offsets)
    rows = np.searchsorted(offsets, cuts[:-1], side="right") - 1
    return {
        **take_doc_keys(batch, rows),
        **compute_digests(data, cuts[:-1], cuts[1:]),
        "start": cuts[:-1] - offsets[rows],
        "length": np.diff(cuts),
    }


def _assemble_token_ids(
    texts: pa.Array, chunk_lists: pa.Array, tokenizer: ByteLevelBpe
) -> tuple[np.ndarray, ...]:
    """Merge shared chunk ids with ids for the remaining text, then re-encode the boundaries."""
    (data, offsets), (shared_chunks, shared_offsets) = flatten_bytes(
        texts
    ), flatten_annotations(chunk_lists)
    starts = (
        offsets[offsets_to_row_indices(shared_offsets)]
        + shared_chunks.field("start").to_numpy()
    )
    boundaries = np.union1d(starts, starts + shared_chunks.field("length").to_numpy())
    segment_offsets = np.union1d(boundaries, offsets)
    is_shared = np.isin(segment_offsets[:-1], starts)

    packed_ids, packed_offsets = flatten_bytes(shared_chunks.field("ids"))
    id_dtype = _token_id_dtype(tokenizer)
    shared_ids = (
        packed_ids.view(id_dtype).astype(np.int32),
        packed_offsets // id_dtype.itemsize,
    )
    unshared_ids = tokenizer.encode(
        to_binary_array(data, segment_offsets).filter(~is_shared)
    )
    ids = _reencode_boundaries(
        _interleave(is_shared, shared_ids, unshared_ids),
        boundaries,
        data,
        offsets,
        tokenizer,
    )
    return ids, np.searchsorted(
        lengths_to_offsets(tokenizer.token_lengths[ids]), offsets
    )


def _reencode_boundaries(
    ids: np.ndarray,
    boundaries: np.ndarray,
    data: np.ndarray,
    offsets: np.ndarray,
    tokenizer: ByteLevelBpe,
) -> np.ndarray:
    """Re-encode a growing window at each boundary until its first and last tokens are unchanged.

    Windows end at safe cut points, so a match at a window's edge also holds beyond it.
    """
    cuts = tokenizer.safe_cuts(data, offsets)
    radius = 1
    boundaries = np.setdiff1d(boundaries, offsets)
    while len(boundaries):
        rows = np.searchsorted(offsets, boundaries) - 1
        left = cuts.take(
            np.searchsorted(cuts, boundaries, side="right") - 1 - radius, mode="clip"
        )
        right = cuts.take(np.searchsorted(cuts, boundaries) + radius, mode="clip")
        left = np.maximum(left, offsets[rows])
        right = np.minimum(right, offsets[rows + 1])
        is_window_start = np.append(True, left[1:] >= right[:-1])
        starts = left[is_window_start]
        ends = right[np.roll(is_window_start, -1)]

        windows = to_binary_array(
            data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )
        window_ids, window_offsets = tokenizer.encode(windows)
        token_starts, token_ends = np.searchsorted(
            lengths_to_offsets(tokenizer.token_lengths[ids]), [starts, ends]
        )
        converged = window_ids[window_offsets[:-1]] == ids[token_starts]
        converged &= window_ids[window_offsets[1:] - 1] == ids[token_ends - 1]

        gap_offsets = lengths_to_offsets(
            np.append(token_starts, len(ids)) - np.append(0, token_ends)
        )
        unchanged = (
            np.delete(ids, concat_ranges(token_starts, token_ends - token_starts)),
            gap_offsets,
        )
        is_window = np.arange(2 * len(starts) + 1) % 2 == 1
        ids = _interleave(is_window, (window_ids, window_offsets), unchanged)
        boundaries = boundaries[~converged[np.cumsum(is_window_start) - 1]]
        radius = 2 * radius
    return ids


def _interleave(
    from_first: np.ndarray,
    first: tuple[np.ndarray, ...],
    second: tuple[np.ndarray, ...],
) -> np.ndarray:
    """Interleave two ragged id arrays, using the ``from_first`` mask to pick each row's source."""
    lengths = np.empty(len(from_first), np.int64)
    lengths[from_first], lengths[~from_first] = np.diff(first[1]), np.diff(second[1])
    token_mask = np.repeat(from_first, lengths)
    ids = np.empty(len(token_mask), np.int32)
    ids[token_mask], ids[~token_mask] = first[0], second[0]
    return ids
