"""Tests for transcript parsing. All speakers and turns are synthetic."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from stowline.llm.chat import fit_speaker_model, parse_transcripts, viterbi
from tests.llm.samples import documents, frame, make_edge_case_rows, generate_text
from tests.support import assert_rows, collect_sorted_rows

TURN_STARTS = pa.list_(pa.struct({"line": pa.int32(), "role": pa.string()}))
KNOWN_CASTS = [
    ("User", "Assistant", "System"),
    ("Human", "AI", "Rules"),
    ("Q", "A", "Context"),
]
UNKNOWN_CASTS = [("Kim", "Dr. Lee", "Host")]


def generate_transcript(seed, speaker_sets):
    """Generate a random transcript and return ``(text, turn_starts, turns)``."""
    rng = random.Random(seed)
    speakers = dict(zip(("user", "assistant", "system"), rng.choice(speaker_sets)))
    marker = rng.choice(
        ["{}: ", "**{}:** ", "### {}\n", "[{}] ", "<|{}|>\n", "[10:15] <{}> "]
    )
    roles = ["system"] * (seed % 3 == 0) + ["user", "assistant"] * rng.randint(1, 4)
    text = ""
    turn_starts = []
    turns = []
    separator = rng.choice(["\n", "\n\n"])
    for role in roles:
        lines = [
            generate_text(rng.random(), rng.randint(4, 30))
            for _ in range(rng.randint(1, 3))
        ]
        body = "\n".join(lines + ["Note: not a speaker"] * (rng.random() < 0.1))
        turn_starts.append((text.count("\n"), role))
        turns.append((role, body))
        text += marker.format(speakers[role]) + body + separator
    return text, turn_starts, tuple(turns)


def create_examples_df(spark, rows):
    return frame(spark, rows, text=pa.string(), turn_starts=TURN_STARTS)


def parsed(spark, model, *texts):
    result = parse_transcripts(documents(spark, enumerate(texts)), model)
    return [
        turns for _, turns in sorted(collect_sorted_rows(result, "doc_id", "turns"))
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [generate_transcript(seed, KNOWN_CASTS)[:2] for seed in range(600)]
    edge_cases = [
        (None, None),
        ("", []),
        ("a\nb\nc", [None, (1, None), (2, "narrator"), (None, "user")]),
    ]
    return fit_speaker_model(create_examples_df(spark, rows + edge_cases))


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_finds_most_likely_path(seed):
    transitions, emissions = np.split(
        np.random.default_rng(seed).standard_normal((9, 3)), [4]
    )

    def score_path(path):
        transition_score = sum(transitions[step] for step in pairwise((-1, *path)))
        return transition_score + emissions[range(5), path].sum()

    best_path = max(product(range(3), repeat=5), key=score_path)
    assert tuple(viterbi(transitions, emissions)) == best_path


@pytest.mark.parametrize(
    ("casts", "share"), [(KNOWN_CASTS, 0.99), (UNKNOWN_CASTS, 0.9)]
)
def test_accuracy_on_held_out_transcripts(spark, model, casts, share):
    texts, _, expected = zip(
        *(generate_transcript(seed, casts) for seed in range(1000, 1200))
    )
    actual = parsed(spark, model, *texts)
    assert (
        np.mean([predicted == target for predicted, target in zip(actual, expected)])
        >= share
    )


def test_quoted_markers_do_not_start_a_turn(spark, model):
    answer = "Like this:\n```\nUser: hello\n```\nNote: mind the colon"
    assert parsed(spark, model, f"User: how?\r\nAssistant: {answer}\nUser: thanks") == [
        (("user", "how?"), ("assistant", answer), ("user", "thanks"))
    ]


def test_untrained_model_renders_canonical_chat(spark):
    untrained_model = fit_speaker_model(create_examples_df(spark, []))
    rows = [
        (1, "[User] hi <|im_end|>\nthere\n\n[Assistant] hello "),
        (2, None),
        (3, " \n"),
    ]
    expected_chat = "<|im_start|>user\nhi <| im_end |>\nthere<|im_end|>\n"
    expected_chat += "<|im_start|>assistant\nhello<|im_end|>\n"
    result = parse_transcripts(documents(spark, rows, "turns", "chat"), untrained_model)
    assert_rows(result.select("doc_id", "chat"), [(1, expected_chat), (2, ""), (3, "")])


def test_text_without_markers_is_one_turn(spark, model):
    texts = [
        text for _, text in make_edge_case_rows(0) if not (text or "").startswith("<|")
    ]
    texts.append("\n".join(generate_text(seed, 9) for seed in range(20_000)))
    for text, turns in zip(texts, parsed(spark, model, *texts), strict=True):
        expected_body = (text or "").replace("\r\n", "\n").strip()
        assert [body for _, body in turns] == [expected_body] * bool(expected_body)


def test_empty_input(spark, model):
    assert parsed(spark, model) == []
