"""Blockwise suffix sorting with a difference cover, for the text within a single task.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007).
Only a sample of the suffixes is fully ranked. The rest are sorted one bucket at a time, comparing
at most one period of bytes. Remaining ties are broken by advancing both suffixes by the same offset
to sampled positions and comparing their ranks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from stowline.llm.arrays import (
    changes,
    offsets_to_row_indices,
    run_offsets,
    sliding_int_view,
)

PERIOD = 64
# Minimum difference cover: every residue modulo the period is a difference of two of these values.
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_KEY_BYTES = 5
_KEY_BITS = np.uint64(8 * _KEY_BYTES)
_MAX_TEXT_BYTES = 2**25

# _STEPS[i, j] is the smallest offset that moves both residues into the cover.
_COVERED = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_STEPS = (_COVERED[:, None] & _COVERED[None, :]).argmax(axis=2)


class SuffixSorter:
    """Sorts any subset of the suffixes of a byte array."""

    def __init__(self, text: np.ndarray) -> None:
        if len(text) > _MAX_TEXT_BYTES:
            raise ValueError(
                f"a block of text may have at most {_MAX_TEXT_BYTES} bytes"
            )
        self._size = len(text)
        self._words = sliding_int_view(np.pad(text, (0, PERIOD + 8)), ">u8")
        self._rank_sample()

    def buckets(
        self, starts: np.ndarray, bucket_size: int = 2**16
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the suffixes at ``starts`` in consecutive buckets."""
        prefixes = self._words[starts].astype(np.uint64)
        stride = max(bucket_size // 64, 1)
        samples_per_bucket = bucket_size // stride
        splitters = np.unique(
            np.sort(prefixes[::stride])[samples_per_bucket::samples_per_bucket]
        )
        bucket_ids = np.searchsorted(splitters, prefixes, side="right")
        for bucket_id in range(len(splitters) + 1):
            if len(suffixes := starts[bucket_ids == bucket_id]):
                yield self._sorted(suffixes)

    def repeated(
        self, starts: np.ndarray, length: int, bucket_size: int = 2**16
    ) -> np.ndarray:
        """Return a mask over the text marking ``starts`` that share a ``length``-byte prefix."""
        is_repeated = np.zeros(self._size, bool)
        last_suffix = starts[:0]
        for bucket in self.buckets(starts, bucket_size):
            suffixes = np.concatenate([last_suffix, bucket])
            last_suffix = bucket[-1:]
            left, right = suffixes[:-1], suffixes[1:]
            for depth in range(0, length, 8):
                excess_bits = np.uint64(8 * max(depth + 8 - length, 0))
                equal = (
                    self._words[left + depth] ^ self._words[right + depth]
                ) >> excess_bits == 0
                left, right = left[equal], right[equal]
            is_repeated[left] = is_repeated[right] = True
        return is_repeated

    def _rank_sample(self) -> None:
        """Rank the sampled suffixes by prefix doubling.

        This works because a sampled position plus a multiple of the period is also sampled.
        """
        positions = np.add.outer(
            np.arange(0, self._size + 2 * PERIOD, PERIOD), DIFFERENCE_COVER
        ).ravel()
        sample = positions[positions < self._size]
        # Ranks decrease past the end of the text, so a suffix sorts before those it is a prefix of.
        self._ranks = np.arange(len(positions))[::-1].copy()
        ordering = self._by_first_period(sample)
        prefix_length = PERIOD
        while True:
            ranks = np.cumsum(ordering.differs) + len(positions) - len(sample)
            self._ranks[self._sample_index(ordering.suffixes)] = ranks
            if not len(ordering.tied):
                return
            next_indices = np.minimum(
                self._sample_index(ordering.undecided + prefix_length),
                len(positions) - 1,
            )
            ordering.refine(self._ranks[next_indices])
            prefix_length *= 2

    def _sorted(self, starts: np.ndarray) -> np.ndarray:
        """Sort suffixes by their first period, then quicksort all tied runs at once by sample rank."""
        ordering = self._by_first_period(starts)
        rng = np.random.default_rng(0)
        while len(ordering.tied):
            suffixes = ordering.undecided
            runs = run_offsets(np.cumsum(ordering.differs[ordering.tied]))
            pivots = suffixes[rng.integers(runs[:-1], runs[1:])][
                offsets_to_row_indices(runs)
            ]
            steps = _STEPS[suffixes % PERIOD, pivots % PERIOD]
            ranks, pivot_ranks = (
                self._ranks[self._sample_index(pos + steps)]
                for pos in (suffixes, pivots)
            )
            ordering.refine(np.sign(ranks - pivot_ranks) + 1)
        return ordering.suffixes

    def _by_first_period(self, starts: np.ndarray) -> _PartialSuffixOrder:
        ordering = _PartialSuffixOrder(starts)
        for depth in range(0, PERIOD, _KEY_BYTES):
            ordering.refine(
                self._words[ordering.undecided + depth] >> (np.uint64(64) - _KEY_BITS)
            )
        return ordering

    @staticmethod
    def _sample_index(positions: np.ndarray) -> np.ndarray:
        return positions // PERIOD * len(DIFFERENCE_COVER) + np.searchsorted(
            DIFFERENCE_COVER, positions % PERIOD
        )


class _PartialSuffixOrder:
    """Partially sorted suffixes, whose order is final except within runs of ties."""

    def __init__(self, starts: np.ndarray) -> None:
        self.suffixes = starts.copy()
        self.differs = np.arange(len(starts)) == 0
        self.tied = np.arange(len(starts))

    @property
    def undecided(self) -> np.ndarray:
        """The suffixes that are still tied."""
        return self.suffixes[self.tied]

    def refine(self, keys: np.ndarray) -> None:
        """Sort each tied run by ``keys`` and split it where the keys differ."""
        run_ids = np.cumsum(self.differs[self.tied], dtype=np.uint64) - np.uint64(1)
        keys = run_ids << _KEY_BITS | keys.astype(np.uint64)
        order = np.argsort(keys)
        self.suffixes[self.tied] = self.undecided[order]
        self.differs[self.tied] = is_run_start = changes(keys[order])
        self.tied = self.tied[~(is_run_start & np.append(is_run_start[1:], True))]
