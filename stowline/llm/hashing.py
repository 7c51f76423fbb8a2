"""Text fingerprinting: rolling window hashes, substring digests, and SimHash."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import xxhash

# Substrings are identified by a 128-bit digest: the collision probability is 10^-15 for 10^12 inputs.
DIGEST_COLUMNS = ["digest_high", "digest_low"]
DIGEST_SCHEMA = "digest_high bigint, digest_low bigint"

_BASE = 0x9E3779B97F4A7C15
_STRIP_BYTES = 2**15
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def compute_digests(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict[str, np.ndarray]:
    """Hash the given ranges of a byte array and return the ``DIGEST_COLUMNS``."""
    view = memoryview(data)
    hash_fn = xxhash.xxh3_128_digest
    digests = b"".join(
        [hash_fn(view[start:end]) for start, end in zip(starts.tolist(), ends.tolist())]
    )
    return dict(zip(DIGEST_COLUMNS, np.frombuffer(digests, np.int64).reshape(-1, 2).T))


def iter_strips(data: np.ndarray, window_size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield overlapping CPU-cache-sized strips with their offsets; each window is in exactly one."""
    for start in range(0, len(data) - window_size + 1, _STRIP_BYTES):
        yield start, data[start : start + _STRIP_BYTES + window_size - 1]


def rolling_hashes(strip: np.ndarray, window_size: int) -> np.ndarray:
    """Return the Karp-Rabin hash mod 2^64 of each ``window_size``-byte window. High bits mix best."""
    powers, inverse_powers = _base_powers(1 << len(strip).bit_length())
    prefix_sums = np.zeros(len(strip) + 1, np.uint64)
    np.cumsum(powers[: len(strip)] * strip, out=prefix_sums[1:])
    hashes = prefix_sums[window_size:] - prefix_sums[:-window_size]
    hashes *= inverse_powers[: len(hashes)]
    return hashes


def simhash_from_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each row's int64 SimHash: the bits set in over half of its 64-bit feature hashes."""
    sizes = np.diff(offsets)
    bit_counts = np.zeros((len(sizes), 64), np.int64)
    if len(hashes):
        # Each addition updates eight packed one-byte counters, which can each count up to 255.
        row_starts = offsets[:-1][sizes > 0]
        chunk_starts = np.sort(
            np.append(row_starts[row_starts % 255 > 0], range(0, len(hashes), 255))
        )
        chunk_counts = np.empty((len(chunk_starts), 8, 8), np.uint8)
        lanes = np.empty_like(hashes)
        for shift in range(8):
            np.right_shift(hashes, np.uint64(shift), out=lanes)
            lanes &= _LOW_BIT_OF_EACH_BYTE
            chunk_counts[:, :, shift] = (
                np.add.reduceat(lanes, chunk_starts).view(np.uint8).reshape(-1, 8)
            )
        first_chunks = np.searchsorted(chunk_starts, row_starts)
        bit_counts[sizes > 0] = np.add.reduceat(
            chunk_counts.reshape(-1, 64), first_chunks, dtype=np.int64
        )
    return (
        np.packbits(2 * bit_counts > sizes[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


@lru_cache(maxsize=32)
def _base_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return powers of the base modulo 2^64 for exponents 1, 2, ... and for exponents 0, -1, ..."""
    powers = np.full(count, _BASE, np.uint64).cumprod()
    return powers, np.full(
        count, pow(_BASE, -1, 2**64), np.uint64
    ).cumprod() * np.uint64(_BASE)
