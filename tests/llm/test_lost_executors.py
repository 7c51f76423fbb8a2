"""Tests that the corpus operators return the same results after executor loss."""

from __future__ import annotations

import pytest

from stowline.llm.packing import split_into_pieces, assign_pieces_to_sequences
from stowline.llm.repeats import remove_repeats
from tests.llm.samples import documents, generate_text
from tests.llm.test_tokens import BYTES
from tests.test_lost_executors import remove_shuffle_outputs


def packed(docs):
    return assign_pieces_to_sequences(split_into_pieces(docs, BYTES, 128), 128)


@pytest.mark.parametrize("operator", [packed, remove_repeats])
def test_recomputed_shuffles_produce_the_same_rows(spark, many_partitions, operator):
    result = operator(
        documents(
            spark,
            [(n, generate_text(n % 7, 80) + generate_text(n, n)) for n in range(60)],
        )
    )
    expected = result.collect()
    row_iterator = result.toLocalIterator()
    first_row = next(row_iterator)
    remove_shuffle_outputs(spark)
    assert sorted([first_row, *row_iterator], key=repr) == sorted(expected, key=repr)
