"""Levenshtein distance, optimised for near-duplicate texts of any length."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from stowline.llm.arrays import batch_slices

_ANCHOR_LENGTH = 24
_DIGIT_BITS = 6
# The top bit of each 64-bit word is reserved for the carry.
_WORD_BITS = 63
_MIN_BATCH_PAIRS = 8
# Above this length, anchor alignment confirms near-duplicates faster than batched comparison.
_LONG_TEXT_THRESHOLD = 2**10
_CHARACTERS_PER_BATCH = 2**22


def is_similar(left: str, right: str, min_similarity: float) -> bool:
    """Return whether ``1 - edit distance / longer length`` is at least ``min_similarity``."""
    max_edits = (1 - min_similarity) * max(len(left), len(right)) + 1e-9
    if abs(len(left) - len(right)) > max_edits:
        return False
    return (
        _distance_upper_bound(left, right) <= max_edits
        or edit_distance(left, right) <= max_edits
    )


def are_similar(
    left_texts: Sequence[str], right_texts: Sequence[str], min_similarity: float
) -> np.ndarray:
    """Evaluate ``is_similar`` for many pairs, vectorising across pairs of similar length."""
    lengths = np.maximum(list(map(len, left_texts)), list(map(len, right_texts)))
    max_edits = ((1 - min_similarity) * lengths + 1e-9).astype(np.int64)
    length_diffs = lengths - np.minimum(
        list(map(len, left_texts)), list(map(len, right_texts))
    )
    similar = length_diffs <= max_edits
    length_buckets = np.ceil(2 * np.log2(lengths + 1))
    for bucket in np.unique(length_buckets[similar]):
        candidates = np.flatnonzero(similar & (length_buckets == bucket))
        max_length = lengths[candidates].max()
        if max_length > _LONG_TEXT_THRESHOLD:
            candidates = candidates[
                max_edits[candidates]
                < [
                    _distance_upper_bound(left_texts[row], right_texts[row])
                    for row in candidates
                ]
            ]
        for batch_slice in batch_slices(
            lengths[candidates].clip(min=_LONG_TEXT_THRESHOLD), _CHARACTERS_PER_BATCH
        ):
            rows = candidates[batch_slice]
            pairs = [
                sorted((left_texts[row], right_texts[row]), key=len)
                for row in rows.tolist()
            ]
            if len(rows) >= max(_MIN_BATCH_PAIRS, 2 * max_length / _WORD_BITS):
                similar[rows] = (
                    _bounded_distances(*zip(*pairs), max_edits[rows]) <= max_edits[rows]
                )
            else:
                similar[rows] = [is_similar(*pair, min_similarity) for pair in pairs]
    return similar


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance using Myers' bit-vector algorithm (1999)."""
    text, pattern = sorted(_strip_common_affixes(left, right), key=len)
    char_masks: dict[str, int] = defaultdict(int)
    for position, char in enumerate(pattern):
        char_masks[char] |= 1 << position
    # Vertical deltas: bit i is set if the distance increases (v_pos) or decreases (v_neg) from
    # row i to row i + 1 of the current column.
    all_ones = v_pos = (1 << len(pattern)) - 1
    v_neg = 0
    for char in text:
        match_mask = char_masks[char] | v_neg
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (diag_zero & v_pos) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & all_ones
        v_neg = diag_zero & h_pos & all_ones
    return len(text) + v_pos.bit_count() - v_neg.bit_count()


def _bounded_distances(
    shorter: Sequence[str], longer: Sequence[str], max_edits: np.ndarray
) -> np.ndarray:
    """Return each pair's edit distance if at most ``max_edits``, otherwise a value above the limit.

    This is a banded version of ``edit_distance``, vectorised across pairs. It processes rows in
    word-sized blocks and visits only the columns reachable within ``max_edits``.
    """
    widths, heights = (np.array(list(map(len, side))) for side in (shorter, longer))
    band_left, band_right = (
        (max_edits + length_diffs).max() // 2
        for length_diffs in (heights - widths, widths - heights)
    )
    texts, patterns = _encode_rank_digits(shorter, longer)
    # Positive and negative horizontal deltas at the last row computed for each column.
    h_pos_carry = np.ones((len(texts), len(shorter)), np.uint64)
    h_neg_carry = np.zeros_like(h_pos_carry)
    one = np.ones((), np.uint64)
    for block_start in range(0, len(patterns), _WORD_BITS):
        digit_masks = np.zeros(texts[0].size << _DIGIT_BITS, np.uint64)
        for bit, row in enumerate(patterns[block_start : block_start + _WORD_BITS]):
            digit_masks[row] |= 1 << bit
        last_bit = np.clip(heights - block_start, 0, _WORD_BITS).astype(np.uint64)
        v_pos = ~np.zeros_like(last_bit)
        v_neg = np.zeros_like(last_bit)
        band = slice(
            max(block_start - band_left, 0), block_start + _WORD_BITS + band_right
        )
        matches = np.bitwise_and.reduce(digit_masks.take(texts[band]), axis=1)
        for match_mask, h_pos, h_neg in zip(
            matches | h_neg_carry[band], h_pos_carry[band], h_neg_carry[band]
        ):
            diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
            h_pos |= (v_neg | ~(diag_zero | v_pos)) << one
            h_neg |= (diag_zero & v_pos) << one
            v_pos = h_neg | ~(diag_zero | h_pos)
            v_neg = diag_zero & h_pos
        h_pos_carry[band], h_neg_carry[band] = (
            h_pos_carry[band] >> last_bit & one,
            h_neg_carry[band] >> last_bit & one,
        )
    deltas = (h_pos_carry - h_neg_carry).view(np.int64)
    return heights + deltas.sum(axis=0, where=np.arange(len(texts))[:, None] < widths)


def _encode_rank_digits(*sides: Sequence[str]) -> list[np.ndarray]:
    """Encode each character's dense rank as digits, indexed by (position, digit, pair).

    Each (digit, pair) combination is offset into its own value range to avoid collisions.
    """
    code_points = [
        np.array(side).view(np.int32).reshape(len(side), -1).T for side in sides
    ]
    is_present = np.zeros(max(side.max() for side in code_points) + 1, bool)
    for side in code_points:
        is_present[side] = True
    ranks = is_present.cumsum(dtype=np.int32)
    shifts = np.arange(0, int(ranks[-1]).bit_length(), _DIGIT_BITS, dtype=np.int32)[
        :, None
    ]
    range_ids = np.arange(len(shifts) * len(sides[0]), dtype=np.int32).reshape(
        len(shifts), -1
    )
    shifted_ranks = (
        np.ascontiguousarray(ranks[side])[:, None] >> shifts for side in code_points
    )
    return [
        shifted & (2**_DIGIT_BITS - 1) | range_ids << _DIGIT_BITS
        for shifted in shifted_ranks
    ]


def _distance_upper_bound(left: str, right: str) -> int:
    """Bound the edit distance by aligning on shared anchor substrings and replacing the gaps."""
    left, right = _strip_common_affixes(left, right)
    for left_pos in (len(left) // 2, len(left) // 3, 2 * len(left) // 3):
        anchor = left[left_pos : left_pos + _ANCHOR_LENGTH]
        if len(anchor) == _ANCHOR_LENGTH and (right_pos := right.find(anchor)) >= 0:
            return _distance_upper_bound(
                left[:left_pos], right[:right_pos]
            ) + _distance_upper_bound(left[left_pos:], right[right_pos:])
    return max(len(left), len(right))


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    for _ in range(2):
        prefix_length = _common_prefix_length(left, right)
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return left, right


def _common_prefix_length(left: str, right: str) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left[low:middle] == right[low:middle]
            else (low, middle - 1)
        )
    return low
