"""Tests that packing places every token exactly once in a near-minimal number of sequences."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stowline.llm.cutting_stock import solve_cutting_stock
from stowline.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from tests.llm.samples import documents, frame, make_edge_case_rows, generate_text
from tests.llm.test_tokens import BYTES, library_ids
from tests.support import assert_rows, collect_sorted_rows


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**11)))
def test_every_item_is_placed_once(demand):
    placed_counts = Counter()
    for pattern, count in solve_cutting_stock(demand, 60).items():
        assert 0 < sum(pattern) <= 60 and count > 0
        for length in pattern:
            placed_counts[length] += count
    assert placed_counts == demand


def test_column_generation_improves_on_greedy_solution():
    # The classic worst case for first-fit decreasing: 11 bins where 9 suffice.
    demand = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert sum(solve_cutting_stock(demand, 100, max_rounds=0).values()) == 1100
    assert solve_cutting_stock(demand, 100) == {
        (51, 26, 23): 600,
        (27, 27, 23, 23): 300,
    }


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(i, generate_text(i, i * 7 % 90)) for i in range(150)]
    rows += [(150, generate_text(1, 20_000)), *make_edge_case_rows(200)]
    pieces_df = split_into_pieces(documents(spark, rows, "length"), BYTES, 128)
    assigned_df = assign_pieces_to_sequences(
        pieces_df.selectExpr("*", "'extra' AS offset", "'extra' AS piece"), 128
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(assigned_df, 128).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    actual, seq_lengths = Counter(), Counter()
    for piece in assigned_df.orderBy("offset").collect():
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        indexed_tokens = enumerate(ids, piece.start)
        actual.update(
            (piece.doc_id, piece.doc_tokens, *entry) for entry in indexed_tokens
        )
    encoded = [(doc_id, [*library_ids(text), 0]) for doc_id, text in rows]
    expected = (
        (doc_id, len(ids), *entry)
        for doc_id, ids in encoded
        for entry in enumerate(ids)
    )
    assert actual == Counter(expected)
    assert max(seq_lengths.values()) == 128 and seq_lengths.total() > 0.99 * 128 * len(
        sequences
    )


def test_duplicate_documents_that_pack_poorly_are_split_further(spark):
    rows = [(doc_id, "word" + " word" * 69) for doc_id in range(300)]
    assigned_df = assign_pieces_to_sequences(
        split_into_pieces(documents(spark, rows), BYTES, 128), 128
    )
    seq_lengths = [
        total
        for _, total in collect_sorted_rows(
            assigned_df.groupBy("sequence_id").sum("length")
        )
    ]
    assert sum(seq_lengths) == 300 * 71 > 0.98 * 128 * len(seq_lengths)


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    ids = np.arange(1, 5, dtype="<u4").tobytes()
    column_types = dict.fromkeys(["sequence_id", "offset", "length"], pa.int64())
    assigned_df = frame(
        spark, [(0, 0, 4, ids), (1, 0, 3, ids[:12])], **column_types, ids=pa.binary()
    )
    padded_ids = np.array([1, 2, 3, 9, 9, 9, 9, 9], "<u4").tobytes()
    assert_rows(
        assemble_sequences(assigned_df, 8, pad_id=9),
        [(0, ids, 4, (0,)), (1, padded_ids, 3, (0,))],
    )


def test_empty_input(spark):
    assert (
        collect_sorted_rows(
            assign_pieces_to_sequences(split_into_pieces(documents(spark, []), BYTES))
        )
        == []
    )
