"""Text sketches of two bits per character, used to prune most dissimilar pairs without the texts.

Equal characters map to equal bits, so the edit distance between two sketches is a lower bound on
the edit distance between their texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stowline.llm.arrays import (
    code_points,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
    sliding_int_view,
)

SKETCH_TYPE = "struct<length int, low binary, high binary>"

# To limit row size, longer texts get an empty sketch, which prunes nothing.
_MAX_SKETCH_LENGTH = 2**13
# This many bits can be read as a single word from any bit offset.
_SEGMENT_LENGTH = 56
_SEGMENTS_PER_BATCH = 2**13
# Any mapping gives correct results. This one spreads common Latin letters evenly over the symbols.
_SYMBOLS = np.arange(256, dtype=np.uint8) % 4
for _symbol, _letters in enumerate([b" lcmp", b"ehdug", b"tnsfb", b"aoirw"]):
    _SYMBOLS[list(_letters)] = _symbol


def compute_sketches(texts: pa.Array) -> pa.StructArray:
    """Return each text's length and the low and high bit planes of its characters' symbols."""
    lengths = pc.utf8_length(texts).to_numpy()
    sketch_lengths = np.where(lengths <= _MAX_SKETCH_LENGTH, lengths, 0)
    offsets = lengths_to_offsets((sketch_lengths + 7) // 8)
    characters = code_points(texts.filter(lengths <= _MAX_SKETCH_LENGTH)).astype(
        np.uint8
    )
    symbols = np.zeros(8 * offsets[-1], np.uint8)
    symbols[concat_ranges(8 * offsets[:-1], sketch_lengths)] = _SYMBOLS.take(characters)
    planes = (
        to_binary_array(np.packbits(symbols & bit, bitorder="little"), offsets)
        for bit in (1, 2)
    )
    return pa.StructArray.from_arrays([lengths, *planes], ["length", "low", "high"])


class SketchBatch:
    """A batch of sketches that supports pairwise comparison of its rows."""

    def __init__(self, outlines: pa.StructArray) -> None:
        (low, offsets), (high, _) = (
            flatten_bytes(outlines.field(name)) for name in ("low", "high")
        )
        self._lengths = outlines.field("length").to_numpy().astype(np.int64)
        self._starts = 8 * offsets[:-1]
        self._planes = [
            sliding_int_view(np.pad(bits, (0, _MAX_SKETCH_LENGTH)), "<i8")
            for bits in (low, high)
        ]

    def may_match(
        self, left: np.ndarray, right: np.ndarray, min_similarity: float
    ) -> np.ndarray:
        """Return a mask that is false only for row pairs that cannot reach this edit similarity.

        The longer text is split into segments. Each needs at least as many edits as its best match
        within the range of the other text that the allowed edits could shift it to.
        """
        needs_swap = self._lengths[left] < self._lengths[right]
        left, right = np.where(needs_swap, right, left), np.where(
            needs_swap, left, right
        )
        lengths = self._lengths[left]
        max_edits = ((1 - min_similarity) * lengths + 1e-9).astype(np.int64)
        is_candidate = lengths - self._lengths[right] <= max_edits
        length_buckets = np.ceil(2 * np.log2(lengths + 1))
        edits = np.zeros(len(left), np.int64)
        # Use two passes, since the first half of the segments is enough to prune most pairs.
        midpoint = -(-lengths // (2 * _SEGMENT_LENGTH))
        num_segments = -(-lengths // _SEGMENT_LENGTH)
        for first, counts in (
            (np.zeros_like(midpoint), midpoint),
            (midpoint, num_segments - midpoint),
        ):
            pending = np.flatnonzero(
                is_candidate & (counts > 0) & (lengths <= _MAX_SKETCH_LENGTH)
            )
            for bucket in np.unique(length_buckets[pending]):
                bucket_rows = pending[length_buckets[pending] == bucket]
                for rows in (
                    bucket_rows[batch]
                    for batch in batch_slices(counts[bucket_rows], _SEGMENTS_PER_BATCH)
                ):
                    pairs = rows.repeat(counts[rows])
                    starts = _SEGMENT_LENGTH * concat_ranges(first[rows], counts[rows])
                    min_edits = self._least_edits(
                        left[pairs], right[pairs], starts, max_edits[pairs]
                    )
                    edits[rows] += np.add.reduceat(
                        min_edits, lengths_to_offsets(counts[rows])[:-1]
                    )
            is_candidate &= edits <= max_edits
        return is_candidate

    def _least_edits(
        self,
        left: np.ndarray,
        right: np.ndarray,
        segment_starts: np.ndarray,
        max_edits: np.ndarray,
    ) -> np.ndarray:
        """Return each segment's minimum edit distance, using Myers' bit-vector algorithm (1999).

        Searching too far is safe because it can only lower the distance.
        """
        sizes = np.minimum(self._lengths[left] - segment_starts, _SEGMENT_LENGTH)
        earliest = (
            segment_starts
            - (max_edits + self._lengths[left] - self._lengths[right]) // 2
        )
        search_starts = np.maximum(earliest, 0)
        width = (
            np.minimum(earliest + sizes + max_edits, self._lengths[right])
            - search_starts
        ).max()
        low, high = self._read(left, segment_starts)
        match_masks = np.column_stack(
            [~(low | high), low & ~high, high & ~low, low & high]
        ).ravel()
        # Align each segment to the word's top bit. The padding below matches anything at no cost.
        padding = 64 - sizes
        match_masks = ~(~match_masks << padding.repeat(4))
        vert_pos = -1 << padding
        vert_neg = np.zeros_like(sizes)
        mask_offsets = 4 * np.arange(len(left))
        distance = sizes.astype(np.int8)
        min_distance = sizes.astype(np.int8)
        for column in range(width):
            if not column % _SEGMENT_LENGTH:
                low, high = (
                    _unpack_bits(words)
                    for words in self._read(right, search_starts + column)
                )
                symbols = low + high + high
            matches = match_masks.take(
                mask_offsets + symbols[column % _SEGMENT_LENGTH], mode="wrap"
            )
            diag_zero = matches & vert_pos
            diag_zero += vert_pos
            diag_zero ^= vert_pos
            diag_zero |= matches
            diag_zero |= vert_neg
            horiz_pos = vert_neg | ~(diag_zero | vert_pos)
            horiz_neg = diag_zero & vert_pos
            distance += (horiz_pos < 0).view(np.int8)
            distance -= (horiz_neg < 0).view(np.int8)
            np.minimum(min_distance, distance, out=min_distance)
            horiz_pos += horiz_pos
            horiz_neg += horiz_neg
            vert_pos = horiz_neg | ~(diag_zero | horiz_pos)
            vert_neg = diag_zero & horiz_pos
        return min_distance.astype(np.int64)

    def _read(self, rows: np.ndarray, positions: np.ndarray) -> list[np.ndarray]:
        bit_offsets = self._starts[rows] + positions
        return [plane[bit_offsets >> 3] >> (bit_offsets & 7) for plane in self._planes]


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack 64-bit words into a matrix with one row per bit position."""
    octets = np.ascontiguousarray(words.view(np.uint8).reshape(-1, 8).T)
    return (octets[:, None] >> np.arange(8, dtype=np.uint8)[:, None] & 1).reshape(
        64, -1
    )
