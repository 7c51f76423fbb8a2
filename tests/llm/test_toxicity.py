"""Test toxicity model training and evaluate the model on held-out documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from stowline.llm import tasks, toxicity
from stowline.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.samples import documents, frame, make_edge_case_rows, generate_text
from tests.support import collect_sorted_rows

# Made-up insults.
TOXIC_WORDS = ["wroxchy", "quaxjow", "hyxwick", "jochwax"]


def generate_labelled_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 20 + seed % 150).split()
    if is_toxic := seed % 5 == 0:
        for _ in range(3):
            words.insert(
                rng.randrange(len(words)), rng.choice(TOXIC_WORDS).title() + "!"
            )
    return " ".join(words), int(is_toxic)


def labels(spark, rows):
    return frame(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, generate_labelled_text(doc_id)[0]) for doc_id in range(600)]
    label_rows = [(doc_id, generate_labelled_text(doc_id)[1]) for doc_id in range(600)]
    label_rows += [
        (None, 1),
        (1, None),
        (2, 7),
        (5, 0),
        (9000, 0),
        (9001, 0),
        (-2, 0),
        (99_999, 1),
    ]
    return fit_toxicity(
        documents(spark, rows + make_edge_case_rows(9000)),
        labels(spark, label_rows),
        2**17,
    )


def test_classifies_held_out_documents(spark, model):
    rows = [(doc_id, generate_labelled_text(doc_id)[0]) for doc_id in range(1000, 1400)]
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, rows), model), "doc_id", "score"
    )
    assert (
        sum(
            (score >= 0.5) != generate_labelled_text(doc_id)[1]
            for doc_id, score in scores
        )
        <= 4
    )


def test_scores_full_text_and_classifies_edge_cases_as_non_toxic(spark, model):
    long_text = generate_text("long", 30_000)
    rows = [
        (0, " ".join([long_text, *TOXIC_WORDS * 100])),
        (1, long_text),
        (2, "z" * 10**6),
    ]
    rows += make_edge_case_rows(10)
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, rows, "score"), model), "doc_id", "score"
    )
    assert len(scores) == len(rows)
    assert all(
        0 <= score <= 1 and (score >= 0.5) == (doc_id == 0) for doc_id, score in scores
    )


@pytest.mark.parametrize("marks", [[], [(1, 0)], [(0, 1)]])
def test_scores_are_zero_with_insufficient_labels(spark, marks):
    documents_df = documents(
        spark, [(doc_id, generate_labelled_text(doc_id)[0]) for doc_id in range(3)]
    )
    model = fit_toxicity(documents_df, labels(spark, marks))
    assert (
        collect_sorted_rows(score_toxicity(documents_df, model), "score")
        == [(0.0,)] * 3
    )


def test_empty_input(spark, model):
    assert collect_sorted_rows(score_toxicity(documents(spark, []), model)) == []
    assert not any(fit_toxicity(documents(spark, []), labels(spark, [(0, 1)])).weights)


@pytest.fixture(scope="module")
def stored_tables(spark):
    """Return file-backed tables of documents (with edge cases) and labels for a third of them."""
    rows = [
        (doc_id, generate_labelled_text(doc_id)[0]) for doc_id in range(300)
    ] + make_edge_case_rows(9000)
    # Add two duplicates of a toxic text: one labelled non-toxic and one unlabelled.
    rows += [(500, generate_labelled_text(0)[0]), (501, generate_labelled_text(0)[0])]
    label_rows = [
        (doc_id, generate_labelled_text(doc_id)[1]) for doc_id in range(100)
    ] * 2
    label_rows += [(None, 1), (100, None), (101, 7), (5, 0), (99_999, 1)]
    label_rows += [(500, 0), (9000, 0), (9001, 0), (-1, 1), (-2, 0)]
    tables = documents(spark, rows), labels(spark, label_rows)
    return [tasks.store(df, "input") for df in tables]


def test_texts_are_filtered_and_summarized_before_shuffle(stored_tables, monkeypatch):
    dtypes = set()
    plans = []
    original_materialize = tasks.materialize

    def spy_materialize(df, purpose):
        dtypes.update(dtype for _, dtype in df.dtypes)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df, purpose)

    monkeypatch.setattr(tasks, "materialize", spy_materialize)
    fit_toxicity(*stored_tables)
    assert not dtypes & {"binary", "string"}
    assert not any("Broadcast" in plan for plan in plans)
    assert re.search(
        "(?s)SortMergeJoin.*Exchange.*ArrowEvalPython.*might_contain", plans[-1]
    )


def test_each_labelled_row_counts_once_and_each_text_is_sampled_once(
    stored_tables, monkeypatch
):
    calibration_counts = Counter()
    sample_sizes = []
    original_train = toxicity._train

    def fake_calibrate(histogram):
        for _, label, count in histogram:
            calibration_counts[label] += count

    def spy_train(toxic, non_toxic, held_out):
        sample_sizes[:] = [
            len(sample.without(None)[0]) for sample in (non_toxic, toxic)
        ]
        return original_train(toxic, non_toxic, held_out)

    monkeypatch.setattr(toxicity, "_calibrate", fake_calibrate)
    monkeypatch.setattr(toxicity, "_train", spy_train)
    fit_toxicity(*stored_tables)
    assert calibration_counts == {0: 85, 1: 22}
    # Null and empty text count as the same sample, as do duplicate rows.
    assert sample_sizes == [83, 22]


def test_saturated_bloom_filter_produces_the_same_model(stored_tables, monkeypatch):
    expected = fit_toxicity(*stored_tables, 2**14)
    config_key = "spark.sql.optimizer.runtime.bloomFilter.numBits"
    monkeypatch.setitem(tasks._WHILE_MATCHING, config_key, "1")
    assert fit_toxicity(*stored_tables, 2**14) == expected
