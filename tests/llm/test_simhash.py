"""Check SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import re
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from stowline.llm.hamming import bucket_pairs, close_pairs, hamming_clusters
from stowline.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    hamming_distance,
    documents,
    frame,
    brute_force_components,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, collect_sorted_rows


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def generate_similar_fingerprints(count, seed):
    """Generate fingerprints by flipping a few bits of earlier ones, giving many close pairs."""
    rng = np.random.default_rng(seed)
    fingerprints = [np.int64(0), np.int64(-1)]
    while len(fingerprints) < count:
        flip_masks = np.int64(1) << rng.integers(64, size=rng.integers(1, 5))
        fingerprints.append(rng.choice(fingerprints) ^ np.bitwise_or.reduce(flip_masks))
    return rng.permutation(np.unique(fingerprints))


@pytest.fixture(scope="module")
def corpus():
    long_text = generate_text("long", 6000)
    rows = [
        (doc_id, f"{long_text} {generate_text(doc_id, 4 * doc_id)}")
        for doc_id in range(12)
    ]
    rows += [
        (doc_id, generate_text(doc_id % 5, 50).upper()) for doc_id in range(20, 40)
    ]
    rows += make_edge_case_rows(100)
    fingerprints = [reference_simhash(text) for _, text in rows]
    return (
        rows,
        fingerprints,
        brute_force_components(fingerprints, lambda a, b: hamming_distance(a, b) <= 2),
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_comparison_matches_brute_force(radius):
    fingerprints = np.tile(generate_similar_fingerprints(200, radius)[:150], 2)
    bucket_offsets = [0, 1, 64, 70, 300]
    pairs = (
        pair
        for bounds in pairwise(bucket_offsets)
        for pair in combinations(range(*bounds), 2)
    )
    expected = [
        (i, j)
        for i, j in pairs
        if hamming_distance(fingerprints[i], fingerprints[j]) <= radius
    ]
    actual = np.hstack(
        list(close_pairs(fingerprints, np.array(bucket_offsets), radius))
    )
    assert sorted(zip(*actual)) == expected != []


@pytest.mark.parametrize("varying_bits", [13, 64])
def test_splitting_large_bucket_in_memory_preserves_all_pairs(varying_bits):
    random_values = np.random.default_rng(0).integers(
        2**varying_bits, size=3000, dtype=np.uint64
    )
    fingerprints = np.append(
        [5, 7],
        np.union1d(random_values.view(np.int64), generate_similar_fingerprints(99, 0)),
    )
    is_close = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64)) <= 2
    )
    is_close[:2, 2:] = False
    bucket_offsets = np.array([0, 2, len(fingerprints)])
    masks = np.zeros_like(fingerprints)
    actual = np.sort(
        np.hstack(list(bucket_pairs(fingerprints, bucket_offsets, masks, 2))), axis=0
    )
    assert set(zip(*actual)) == set(zip(*np.nonzero(np.triu(is_close, 1))))


def test_splitting_oversized_buckets_preserves_clusters(spark):
    fingerprints = sorted(generate_similar_fingerprints(300, seed=1).tolist())
    groups = brute_force_components(
        fingerprints, lambda a, b: hamming_distance(a, b) <= 2
    )
    result_df = hamming_clusters(
        frame(spark, zip(fingerprints), fingerprint=pa.int64()), 2, bucket_rows=8
    )
    clusters = [
        (fingerprint, fingerprints[root_index])
        for fingerprint, root_index in zip(fingerprints, groups)
    ]
    assert_rows(
        result_df,
        [(fingerprint, root) for fingerprint, root in clusters if root != fingerprint],
    )


def test_groups_match_brute_force(spark, corpus):
    rows, fingerprints, groups = corpus
    assert len(set(groups)) < len(set(fingerprints))

    def get_min_doc_id(group):
        ids = [
            row[0]
            for row, row_group in zip(rows, groups)
            if row_group == group and row[0] is not None
        ]
        return min(ids, default=None)

    expected = [
        (row[0], fingerprint, get_min_doc_id(group))
        for row, fingerprint, group in zip(rows, fingerprints, groups)
    ]
    assert_rows(near_duplicate_groups(documents(spark, rows, "component_id")), expected)


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    rows, _, groups = corpus
    rows_by_id_desc = sorted(
        zip(rows, groups),
        key=lambda pair: (pair[0][0] is None, pair[0][0]),
        reverse=True,
    )
    first_row_by_group = {
        group: (*row, *["extra"] * len(CONFLICTING_COLUMN_NAMES))
        for row, group in rows_by_id_desc
    }
    assert_rows(
        drop_near_duplicates(documents(spark, rows)), first_row_by_group.values()
    )


def test_empty_input(spark):
    assert collect_sorted_rows(near_duplicate_groups(documents(spark, []))) == []
