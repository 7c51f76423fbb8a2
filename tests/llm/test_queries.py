"""Check query results on the sample tables against reference implementations."""

from __future__ import annotations

import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from stowline.llm import queries
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_search import reference_top_k
from tests.llm.test_simhash import reference_simhash
from tests.llm.test_tokens import REFERENCE_SENTENCEPIECE_TOKENIZER, library_ids
from tests.support import assert_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def corpus(sample_dir, tmp_path_factory):
    """Return the directory and rows of a corpus small enough to process in pure Python."""
    corpus_dir = tmp_path_factory.mktemp("documents")
    table = pq.read_table(f"{sample_dir}/documents.parquet")[:200]
    pq.write_table(table, corpus_dir / "documents.parquet")
    return str(corpus_dir), [(row["doc_id"], row["text"]) for row in table.to_pylist()]


def test_repeated_passages(spark, corpus):
    corpus_dir, rows = corpus
    expected = []
    for doc_id, spans, deduplicated in reference_remove_repeats(rows, 400):
        removed_bytes = sum(length for _, length in spans)
        expected.append(
            (
                doc_id,
                len(deduplicated) + removed_bytes,
                removed_bytes,
                len(spans),
                sha256(deduplicated).hexdigest(),
            )
        )
    assert any(row[2] for row in expected)
    assert_rows(queries.repeated_passages(spark, corpus_dir), expected)


def test_fingerprints_are_sixteen_hex_digits(spark, corpus):
    corpus_dir, rows = corpus
    expected = [
        (doc_id, f"{reference_simhash(text) % 2**64:016x}") for doc_id, text in rows
    ]
    assert_rows(
        queries.simhash_groups(spark, corpus_dir).drop("component_id"), expected
    )


def test_token_counts(spark, corpus):
    corpus_dir, rows = corpus
    sizes = [
        (
            doc_id,
            len(text.encode()),
            len(REFERENCE_SENTENCEPIECE_TOKENIZER.encode(text)),
        )
        for doc_id, text in rows
    ]
    expected = [(*size, size[2] > 4096) for size in sizes]
    assert_rows(queries.document_token_counts(spark, corpus_dir), expected)


def test_bpe_round_trip(spark, corpus):
    corpus_dir, rows = corpus
    expected = []
    for doc_id, text in rows:
        ids = library_ids(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows(queries.bpe_round_trip(spark, corpus_dir), expected)


def test_toxicity_accuracy_on_held_out_documents(spark, sample_dir):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    scored = queries.toxicity_scores(spark, sample_dir).toPandas().merge(labels)
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scored.doc_id
    ]
    holdout = scored[scored.held_out]
    assert (holdout.predicted == holdout.toxic).mean() >= 0.95


def test_recall_of_approximate_neighbours(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    query_indices = np.flatnonzero(ids % 20 == 0)
    ground_truth = {
        (ids[query], ids[row])
        for query in query_indices
        for row in reference_top_k(vectors, query, 20)[0]
    }
    actual = collect_sorted_rows(
        queries.approximate_neighbours(spark, sample_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(ground_truth)
    assert len(ground_truth.intersection(actual)) >= 0.9 * len(ground_truth)
