"""Vectorised byte-level BPE merges for batches of short words."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

from stowline.llm.arrays import lengths_to_offsets

_NO_MERGE = np.iinfo(np.int32).max


class MergeRules:
    """BPE rules that repeatedly merge a word's leftmost lowest-rank pair until no rule applies."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[str | list[str]],
        byte_ids: np.ndarray,
    ) -> None:
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        rules = [
            (vocabulary[a] << 32 | vocabulary[b], vocabulary[a + b]) for a, b in pairs
        ]
        # Append a sentinel rule that matches no pair and sorts before all other keys.
        keys, self._merged = np.array([*rules, (-(2**63), 0)], np.int64).T
        self._ranks = np.argsort(keys, kind="stable").astype(np.int32)
        self._keys = keys[self._ranks]
        self._byte_ids = byte_ids.astype(np.int32)
        self._byte_ranks = self._rank(byte_ids[:, None], byte_ids)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the int32 token ids of all words and their offsets. Quadratic in word length.

        Words with the same symbol count form the rows of one matrix. Each iteration applies one
        merge per row, then stacks the shortened rows with the words that are one byte shorter.
        """
        lengths = np.diff(offsets)
        ids = np.full(len(data), -1, np.int32)
        byte_symbols = self._byte_ids[data]
        byte_ranks = self._byte_ranks[data, np.roll(data, -1)]
        starts = offsets[:0]
        symbols = byte_symbols[:0]
        ranks = byte_ranks[:0]
        for width in range(lengths.max(initial=0), 0, -1):
            columns = np.arange(width)
            new_starts = offsets[:-1][lengths == width, None]
            starts = np.append(starts, new_starts)
            symbols = np.append(symbols, byte_symbols[new_starts + columns]).reshape(
                -1, width
            )
            ranks = np.append(ranks, byte_ranks[new_starts + columns]).reshape(
                -1, width
            )
            ranks[:, -1] = _NO_MERGE
            best_columns = ranks.argmin(axis=1)
            best_ranks = ranks[np.arange(len(ranks)), best_columns]
            can_merge = best_ranks != _NO_MERGE
            ids[starts[~can_merge, None] + columns] = symbols[~can_merge]

            keep_mask = can_merge[:, None] & (columns != best_columns[:, None] + 1)
            starts = starts[can_merge]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            merge_indices = best_columns[can_merge] + np.arange(len(starts)) * (
                width - 1
            )
            symbols[merge_indices] = self._merged[best_ranks[can_merge]]
            for left in (merge_indices - 1, merge_indices):
                ranks[left] = self._rank(
                    symbols[left], symbols.take(left + 1, mode="clip")
                )
        return ids[ids >= 0], lengths_to_offsets(ids >= 0)[offsets]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._keys, keys, side="right") - 1
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_MERGE)
