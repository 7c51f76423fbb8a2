"""Check encoding, decoding and token counts against the reference tokenizer libraries."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stowline.llm.arrays import to_list_array
from stowline.llm.bpe import decode_ids, encode_documents, encode_shared_chunks
from stowline.llm.corpus import to_keyed_texts
from stowline.llm.queries import BYTE_BPE, PIECE_BPE
from stowline.llm.token_counts import count_tokens
from stowline.llm.vocabularies import load_tokenizer, resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, collect_sorted_rows

REFERENCE_BYTE_TOKENIZER = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_BPE)))
REFERENCE_SENTENCEPIECE_TOKENIZER = SentencePieceProcessor(
    model_file=str(resolve_tokenizer_path(PIECE_BPE))
)
BYTES, PIECES = (
    load_tokenizer(resolve_tokenizer_path(name)) for name in (BYTE_BPE, PIECE_BPE)
)

COMBINED_EDGE_CASE_TEXT = "".join(EDGE_CASE_TEXTS[1:])
EDGE_CASE_FRAGMENTS = [
    *COMBINED_EDGE_CASE_TEXT,
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "the",
]
FRAGMENTS = st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)
BATCHES = st.lists(
    st.none() | st.lists(FRAGMENTS, max_size=30).map("".join), min_size=1
)


def library_ids(text):
    return REFERENCE_BYTE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def rows():
    edge_case_text = "".join(
        generate_text(n, 2)
        + COMBINED_EDGE_CASE_TEXT[n:]
        + " " * n
        + "<|endoftext|>" * n
        for n in range(25)
    )
    passages = [
        generate_text("shared", 900),
        edge_case_text,
        generate_text("unbroken", 900).replace(" ", ""),
        "ab" * 2000,
    ]
    texts = [
        generate_text(n, n) + passages[n % 4][n:] + generate_text(-n, n % 3)
        for n in range(12)
    ]
    return [
        *enumerate([*texts, generate_text("long", 50_000)]),
        *make_edge_case_rows(100),
    ]


@settings(deadline=None, max_examples=300)
@given(BATCHES)
def test_pre_tokens_are_context_independent(texts):
    batch = pa.array(texts, pa.string())
    assert to_list_array(*BYTES.encode(batch)).to_pylist() == list(
        map(library_ids, texts)
    )
    pre_tokens, offsets = PIECES.pre_tokens(batch)
    counts = to_list_array(pa.array(PIECES.count(pre_tokens)), offsets).to_pylist()
    assert list(map(sum, counts)) == [
        len(REFERENCE_SENTENCEPIECE_TOKENIZER.encode(text or "")) for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.text("aaabehilnorstéßЖλ", max_size=45)))
def test_bpe_merge_order_matches_reference(words):
    text = " ".join(words)
    assert BYTES.encode(pa.array([text]))[0].tolist() == library_ids(text)


def test_tokenization_of_alphabetic_scripts_matches_reference():
    text = "".join(
        f" th{chr(code_point)}e{chr(code_point) * 3}" for code_point in range(0x600)
    )
    assert BYTES.encode(pa.array([text]))[0].tolist() == library_ids(text)


@pytest.mark.parametrize("chunk_bytes", [64, 512])
def test_encoding_with_chunk_reuse_matches_reference_and_round_trips(
    spark, rows, chunk_bytes
):
    encoded_df = encode_documents(
        documents(spark, rows, "ids"), BYTES, chunk_bytes, round_trip=True
    )
    assert_rows(
        encoded_df.select("doc_id", "ids", "decoded", "rest"),
        [
            (doc_id, tuple(library_ids(text)), text or "", "extra")
            for doc_id, text in rows
        ],
    )


def test_shifted_passage_reuses_the_same_chunks(spark):
    passage = generate_text("shifted", 2000)
    rows = [(1, passage), (2, f"Moved: {passage}"), (3, generate_text(3, 999))]
    texts_df = to_keyed_texts(documents(spark, rows))
    reused_df = (
        encode_shared_chunks(texts_df, BYTES, 128)
        .groupBy("doc_no")
        .agg(F.sum("length"))
    )
    (first_doc, first_reused_bytes), (second_doc, second_reused_bytes) = (
        collect_sorted_rows(reused_df)
    )
    assert (first_doc, second_doc) == (1, 2)
    assert first_reused_bytes == second_reused_bytes > 0.9 * len(passage.encode())


def test_decodes_null_empty_and_invalid_id_sequences(spark):
    truncated_ids = library_ids("🙂 日本")[1:-1]
    id_lists = [None, [], truncated_ids, [64, None, -1, 10**6, 65]]
    ids_df = frame(spark, zip(id_lists), ids=pa.list_(pa.int32()))
    expected = [
        "",
        "",
        REFERENCE_BYTE_TOKENIZER.decode(truncated_ids, skip_special_tokens=False),
        "ab",
    ]
    assert_rows(ids_df.select(decode_ids("ids", BYTES)), zip(expected))


@pytest.mark.parametrize(
    ("tokenizer", "encode", "broadcast_rows"),
    [
        (PIECES, REFERENCE_SENTENCEPIECE_TOKENIZER.encode, 0),
        (PIECES, REFERENCE_SENTENCEPIECE_TOKENIZER.encode, 200),
        (BYTES, library_ids, 2**18),
    ],
)
def test_token_counts_match_reference(spark, rows, tokenizer, encode, broadcast_rows):
    counts_df = count_tokens(
        documents(spark, rows, "n_tokens", "count"), tokenizer, broadcast_rows
    )
    texts = ((doc_id, text or "") for doc_id, text in set(rows))
    expected = [
        (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts
    ]
    assert_rows(counts_df, expected)


def test_empty_input(spark):
    assert collect_sorted_rows(encode_documents(documents(spark, []), BYTES)) == []
    assert collect_sorted_rows(count_tokens(documents(spark, []), PIECES)) == []


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError, match="leaves text unchanged"):
        load_tokenizer(resolve_tokenizer_path("word_bpe_49k.json"))
