"""Minimum pairwise word distances, vectorised over a batch of sequences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_remove,
    arrow_udf,
    octet_length,
    shiftleft,
    transform,
    when,
)


def pair_distances(
    words: Column, vocabulary: Column, max_word_bytes: Column | int = 2**31
) -> Column:
    """Compute the minimum distance between each pair of vocabulary words found in ``words``.

    Returns ``array<struct<first, second, distance>>``, where ``first < second`` are indices into
    ``vocabulary``, a small array of distinct words.

    Only matches are sent to Python. The UDF makes one pass over the matches per vocabulary word,
    whereas the built-in expressions would scan all words once per pair. If known, pass the byte
    length of the longest vocabulary word as ``max_word_bytes`` to skip longer words cheaply.
    """

    def encode_match(word: Column, position: Column) -> Column:
        """Pack a match's position and 1-based vocabulary index into a bigint; 0 if no match."""
        is_match = (octet_length(word) <= max_word_bytes) & array_contains(
            vocabulary, word
        )
        encoded = shiftleft(position.cast("bigint"), 32) + array_position(
            vocabulary, word
        )
        return when(is_match, encoded).otherwise(0)

    # Nested functions are pickled by value, so executors do not need this package installed.
    def decode_matches(encoded: pa.Array) -> tuple[np.ndarray, ...]:
        """Return each match's row, position (increasing across rows) and vocabulary index."""
        row = np.repeat(
            np.arange(len(encoded)),
            pc.list_value_length(encoded).fill_null(0).to_numpy(),
        )
        position, vocab_position = np.divmod(encoded.flatten().to_numpy(), 2**32)
        return row, (row << 32) + position, vocab_position - 1

    def compute_min_gaps(
        num_rows: int, row: np.ndarray, position: np.ndarray, vocab_index: np.ndarray
    ):
        """Return the minimum gap from word a to a later word b at ``[row, a, b]``, or infinity."""
        vocab_size = vocab_index.max(initial=0) + 1
        gaps = np.full((vocab_size, num_rows * vocab_size), np.inf)
        first_match_pos = position[np.searchsorted(row, row)]
        flat_index = row * vocab_size + vocab_index
        for from_index in range(vocab_size):
            last_seen_pos = np.maximum.accumulate(
                np.where(vocab_index == from_index, position, -1)
            )
            distances = np.where(
                last_seen_pos >= first_match_pos, position - last_seen_pos, np.inf
            )
            np.minimum.at(gaps[from_index], flat_index, distances)
        return gaps.reshape(vocab_size, num_rows, vocab_size).swapaxes(0, 1)

    @arrow_udf("array<struct<first:int,second:int,distance:int>>")
    def pair_distances_udf(sequences: pa.Array) -> pa.Array:
        gaps = compute_min_gaps(len(sequences), *decode_matches(sequences))
        distances = np.minimum(gaps, gaps.swapaxes(1, 2))
        row, first, second = np.nonzero(np.triu(np.isfinite(distances), 1))
        fields = {
            "first": first,
            "second": second,
            "distance": distances[row, first, second],
        }
        arrays = [values.astype(np.int32) for values in fields.values()]
        offsets = np.searchsorted(row, np.arange(len(sequences) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(arrays, list(fields))
        )

    return pair_distances_udf(array_remove(transform(words, encode_match), 0))
