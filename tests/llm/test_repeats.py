"""Check suffix sorting and substring deduplication against brute-force implementations."""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stowline.llm.repeats import remove_repeats
from stowline.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.samples import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows, collect_sorted_rows

# A small alphabet and many repeats give common prefixes far longer than the difference cover period.
BYTE_PATTERNS = st.lists(st.sampled_from(b"\0a\xff"), min_size=1, max_size=7)
PERIODIC_RUNS = st.tuples(BYTE_PATTERNS, st.integers(1, 90))
TEXTS = st.lists(PERIODIC_RUNS, min_size=1, max_size=4).map(
    lambda runs: b"".join(bytes(pattern) * repeats for pattern, repeats in runs)
)


def reference_remove_repeats(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    windows = (
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    counts = Counter(windows)
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - min_length + 1):
            duplicate_mask[start : start + min_length] |= (
                counts[text[start : start + min_length]] > 1
            )
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        deduplicated = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, tuple((run[0], len(run)) for run in runs), deduplicated


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=60)
@given(TEXTS, st.sampled_from([16, 2**16]), st.sampled_from([1, 7, 64, 150]))
def test_buckets_form_the_suffix_array(text, bucket_size, length):
    sorter, starts = SuffixSorter(np.frombuffer(text, np.uint8)), np.arange(len(text))
    suffix_array = np.concatenate(list(sorter.buckets(starts, bucket_size)))
    assert suffix_array.tolist() == sorted(starts, key=lambda start: text[start:])

    starts = starts[starts + length <= len(text)]
    counts = Counter(text[start : start + length] for start in starts)
    expected = [start for start in starts if counts[text[start : start + length]] > 1]
    assert (
        np.flatnonzero(sorter.repeated(starts, length, bucket_size)).tolist()
        == expected
    )


def test_remove_repeats_matches_brute_force(spark):
    passage = generate_text("passage", 400).encode("ascii", "ignore").decode()
    texts = [
        f"<{passage[:400]}>",
        f"({passage[:400]})",
        f"<{passage[500:899]}>",
        f"({passage[500:899]})",
        passage[1000:1500],
        passage[1000:1250],
        passage[1250:1500],
        "a" * 400,
        "b" * 401,
        "xyz" * 3000,
        f"{generate_text('twice', 90)} and {generate_text('twice', 90)}",
        generate_text("long", 15_000)
        + generate_text("shared", 200)
        + generate_text("tail", 5000),
        generate_text("shared", 200),
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(100),
        *[(200, generate_text("copy", 100))] * 3,
    ]
    result_df = remove_repeats(documents(spark, rows, "spans"))
    assert_rows(
        result_df.select("doc_id", "spans", "kept"), reference_remove_repeats(rows, 400)
    )


@pytest.mark.parametrize("anchor_bytes", [100, 2**18])
def test_removes_passage_repeated_in_different_contexts(spark, anchor_bytes):
    texts = (
        f"{generate_text(n, 6)} {generate_text('common', 3 + n % 9)} {generate_text(n + 99, 6)}"
        for n in range(80)
    )
    rows = list(enumerate(texts))
    rows += make_edge_case_rows(100)
    result_df = remove_repeats(documents(spark, rows), 30, anchor_bytes=anchor_bytes)
    assert_rows(
        result_df.select("doc_id", "spans", "kept"), reference_remove_repeats(rows, 30)
    )


def test_spans_can_expand_to_character_boundaries(spark):
    # The characters before the passage share their last UTF-8 byte; those after share their first.
    rows = [(1, "1é shared passage é1"), (2, "2ĩ shared passage è2")]
    result_df = remove_repeats(documents(spark, rows), 10, whole_characters=True)
    assert_rows(result_df.select("kept", "rest"), [(b"11", "extra"), (b"22", "extra")])


def test_empty_input(spark):
    assert collect_sorted_rows(remove_repeats(documents(spark, []))) == []
