"""Check exact and approximate vector search against brute-force scoring."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from stowline.llm import queries, sql
from stowline.llm.mtree import MTree, exact_top_k, quantize_vector
from stowline.llm.multiprobe import LshIndex, approximate_top_k, probe_sequence
from stowline.llm.neighbours import BlockingConfig
from tests.llm.samples import embeddings, make_invalid_vectors
from tests.support import assert_matches_sql, assert_rows, collect_sorted_rows


def generate_clustered_vectors(count, dimension, cluster_std):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((30, dimension))
    assigned_centres = centres[rng.integers(30, size=count)]
    return assigned_centres + cluster_std * rng.standard_normal((count, dimension))


def reference_top_k(vectors, query_index, k):
    scores = (vectors * vectors[query_index]).sum(axis=1)
    top_indices = [
        i for i in np.argsort(-scores, kind="stable").tolist() if i != query_index
    ][:k]
    return top_indices, scores[top_indices].tolist()


@pytest.mark.parametrize("page_size", [2, 16, 256])
@pytest.mark.parametrize("scale", [0, 1, 100, 10**8])
def test_mtree_matches_brute_force_with_ties(page_size, scale):
    vectors = np.floor(scale * generate_clustered_vectors(600, 4, 0.3)).astype(np.int64)
    vectors[::3] = vectors[0]
    tree = MTree(vectors, page_size)
    for row in range(12):
        indices, scores = tree.search(vectors[row], 5, skipped=row)
        assert (indices.tolist(), scores.tolist()) == reference_top_k(vectors, row, 5)


def test_mtree_prunes_most_dot_products_on_clustered_vectors():
    vectors = np.floor(256 * generate_clustered_vectors(5000, 16, 0.05)).astype(
        np.int64
    )
    tree = MTree(vectors, 32)
    for row in range(20):
        tree.search(vectors[row], 5)
    assert tree.products_computed < 0.25 * 20 * len(vectors)


def test_exact_search_over_shards_and_blocks(spark):
    vectors = generate_clustered_vectors(300, 8, 0.5)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    edge_cases = [(2000, [1e300] * 8), (2001, [1.0]), (2002, []), (7, [99.0] * 8)]
    edge_cases += make_invalid_vectors(1000, 8)
    embeddings_df = embeddings(spark, rows + rows[:5] + edge_cases).withColumn(
        "embedding", quantize_vector("embedding")
    )
    quantized = np.floor(256 * vectors).astype(np.int64)
    expected = [
        (row, rank, *hit)
        for row in range(300)
        for rank, hit in enumerate(zip(*reference_top_k(quantized, row, 3)), 1)
    ]
    assert_rows(
        exact_top_k(
            embeddings_df, embeddings_df, 3, BlockingConfig(100, 200), page_size=8
        ),
        expected,
    )


def test_exact_neighbours_match_reference_sql(spark, sample_dir):
    result_df = queries.exact_neighbours(spark, sample_dir)
    assert assert_matches_sql(result_df, sample_dir, sql.EXACT_NEIGHBOURS)


def test_probe_sequence_starts_at_nearest_boundaries_and_covers_all_adjacent_buckets():
    probes = probe_sequence(3, 1000)
    assert [np.flatnonzero(probe).tolist() for probe in probes[:4]] == [
        [],
        [0],
        [1],
        [0, 1],
    ]
    assert len(np.unique(probes, axis=0)) == len(probes) == 3**3


def test_lsh_selects_few_candidates_on_clustered_vectors():
    vectors = generate_clustered_vectors(4000, 32, 0.1)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = LshIndex(vectors, 10)
    assert np.mean([index.candidates(query) for query in vectors[:50]]) < 0.1


def test_approximate_search_has_high_recall_and_exact_scores(spark):
    vectors = generate_clustered_vectors(1500, 24, 3) * np.random.default_rng(
        1
    ).uniform(0.3, 2, (1500, 1))
    vectors[:30] = vectors[0]
    rows = [
        *enumerate(vectors.tolist()),
        *make_invalid_vectors(2000, 24),
        (3000, [0.0] * 24),
    ]
    embeddings_df = embeddings(spark, rows + rows[:5])
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    result_df = approximate_top_k(
        embeddings_df, queries_df, 10, blocking=BlockingConfig(800, 80)
    )
    hits = sorted(collect_sorted_rows(result_df))
    assert [hit[:2] for hit in hits] == list(product(range(0, 1500, 10), range(1, 11)))
    assert all(
        score == pytest.approx(vectors[q] @ vectors[row]) for q, _, row, score in hits
    )
    assert all((a[0], -a[3], a[2]) < (b[0], -b[3], b[2]) for a, b in pairwise(hits))
    ground_truth = {
        (q, row)
        for q in range(0, 1500, 10)
        for row in reference_top_k(vectors, q, 10)[0]
    }
    assert np.mean([(q, row) in ground_truth for q, _, row, _ in hits]) >= 0.9


def test_returns_all_candidates_when_fewer_than_k(spark):
    embeddings_df = embeddings(
        spark, [(1, [1.0, 0.0]), (2, [-2.0, 0.0]), (3, [5.0]), (4, [])]
    )
    assert_rows(
        approximate_top_k(embeddings_df, embeddings_df, 20),
        [(1, 1, 2, -2.0), (2, 1, 1, -2.0)],
    )


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
def test_empty_input(spark, search):
    assert (
        collect_sorted_rows(
            search(embeddings(spark, []), embeddings(spark, [(1, [1.0])]), 5)
        )
        == []
    )
