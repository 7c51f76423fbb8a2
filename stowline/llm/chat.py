"""Parse raw transcripts into chat turns and render them in a canonical format.

A hidden Markov model has two states per role: a line either starts a turn or continues one. The
observed features are whether the line looks like a speaker marker, the name in that marker, how it
relates to the transcript's other markers, and the line's layout. Viterbi decoding separates real
markers from false positives such as "Note:" and infers roles for unseen speakers from turn order.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, lit, regexp_replace, transform

from stowline.llm.arrays import lengths_to_offsets
from stowline.llm.tasks import Columns, map_texts, map_values

ROLES = ("user", "assistant", "system")
TURNS_TYPE = "array<struct<role string, text string>>"

# ChatML turn delimiters.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Supported speaker marker formats, each with an optional timestamp prefix.
_NAME_PATTERN = r"(?P<name>[^\W\d_][\w.'-]{0,23}(?: [\w.'-]{1,24}){0,2})"
_TIME_PATTERN = r"(?:[\[(]?\d{1,2}:\d\d(?::\d\d)?[\])]? )?"
_SPEAKER_MARKER_PATTERNS = [
    re.compile(rf"{_TIME_PATTERN}{marker_format} ?")
    for marker_format in (
        rf"{_NAME_PATTERN}:(?= |$)",
        rf"\*\*{_NAME_PATTERN}(?::\*\*|\*\*:)",
        rf"#{{1,4}} {_NAME_PATTERN}(?::|$)",
        rf"\[{_NAME_PATTERN}\]:?",
        rf"<\|{_NAME_PATTERN}\|>",
        rf"<{_NAME_PATTERN}>",
    )
]

_NAME_BUCKETS = 2**16
# Cardinality of each line feature, in the order returned by ``_extract_line_features``.
_FEATURES = {
    "name": _NAME_BUCKETS + 1,
    "style": 4,
    "speaker": 33,
    "setting": 6,
    "length": 8,
}
_FEATURE_OFFSETS = lengths_to_offsets(np.array(list(_FEATURES.values())))


@dataclass(frozen=True)
class SpeakerModel:
    """HMM log probabilities. State ``2 * r`` starts a role ``r`` turn; ``2 * r + 1`` continues it.

    The last row of ``transitions`` is the initial state distribution. ``emissions`` has one row per
    feature value.
    """

    roles: tuple[str, ...]
    transitions: np.ndarray
    emissions: np.ndarray


def fit_speaker_model(
    examples: DataFrame, roles: Sequence[str] = ROLES
) -> SpeakerModel:
    """Fit the model by counting transitions and emissions in labelled transcripts.

    Each example has a ``text`` and its ``turn_starts``, an ``array<struct<line int, role string>>``
    with zero-based line numbers. Lines before the first turn or with an unknown or null role are
    ignored. With no examples, only the priors apply: markers start turns, and a speaker named after
    a role has that role. The only data collected to the driver is one table of counts, whose size
    is bounded by the number of roles rather than the number of examples.
    """
    num_states = 2 * len(roles)
    batch_counts = map_texts(
        examples.select("text", "turn_starts"),
        partial(_count_events, roles=tuple(roles)),
        "event int, state int, count bigint",
    )
    totals = batch_counts.groupBy("event", "state").sum("count").toArrow()
    event, state, count = (column.to_numpy() for column in totals.columns)
    counts = np.zeros((_FEATURE_OFFSETS[-1] + num_states + 1, num_states))
    counts[event, state] = count
    emission_counts, transition_counts = np.split(counts, [_FEATURE_OFFSETS[-1]])
    return SpeakerModel(
        tuple(roles),
        _log_transitions(transition_counts),
        _log_emissions(emission_counts, roles),
    )


def parse_transcripts(transcripts: DataFrame, model: SpeakerModel) -> DataFrame:
    """Parse ``text`` into a ``turns`` column and add its ChatML rendering as ``chat``.

    Existing columns with these names are overwritten. Rows are parsed independently, using only
    ``text``. Speaker markers and surrounding whitespace are stripped from each turn, and CRLF is
    normalised to LF. Null or blank text yields no turns. Ties go to the role listed first.
    """

    def parse_batch(texts: pa.Array) -> list[list[tuple[str, str]]]:
        return [_parse_turns(text or "", model) for text in texts.to_pylist()]

    parsed = transcripts.withColumn(
        "turns", map_values(parse_batch, TURNS_TYPE, "text")
    )
    return parsed.withColumn("chat", render_chat("turns"))


def render_chat(turns: Column | str) -> Column:
    """Render turns as ChatML, escaping delimiters in the text to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        text = regexp_replace(turn["text"], r"<\|(im_start|im_end)\|>", "<| $1 |>")
        header = concat_ws("", lit(TURN_START), turn["role"], lit("\n"))
        return concat_ws("", header, text, lit(f"{TURN_END}\n"))

    return concat_ws("", transform(turns, render_turn))


def viterbi(transitions: np.ndarray, likelihoods: np.ndarray) -> list[int]:
    """Return the most likely state sequence, given log likelihoods per step and state."""
    if not len(likelihoods):
        return []
    best_scores = transitions[-1] + likelihoods[0]
    backpointers = []
    for likelihood in likelihoods[1:]:
        path_scores = best_scores[:, None] + transitions[:-1]
        backpointers.append(path_scores.argmax(axis=0))
        best_scores = path_scores.max(axis=0) + likelihood
    states = [int(best_scores.argmax())]
    for backpointer in reversed(backpointers):
        states.append(int(backpointer[states[-1]]))
    return states[::-1]


def _parse_turns(text: str, model: SpeakerModel) -> list[tuple[str, str]]:
    lines = _split_lines(text)
    line_numbers, marker_ends, features = _extract_line_features(lines)
    states = viterbi(model.transitions, model.emissions[features].sum(axis=1))
    start_steps = [step for step, state in enumerate(states) if state % 2 == 0]
    end_lines = [*(line_numbers[step] for step in start_steps[1:]), len(lines)]
    return [
        (
            model.roles[states[step] // 2],
            "\n".join(lines[line_numbers[step] : end])[marker_ends[step] :].strip(),
        )
        for step, end in zip(start_steps, end_lines)
    ]


def _split_lines(text: str) -> list[str]:
    return text.replace("\r\n", "\n").split("\n")


def _extract_line_features(lines: list[str]) -> tuple[list[int], list[int], np.ndarray]:
    """Return the line numbers, marker end offsets and features of the non-blank lines."""
    line_numbers = [line_no for line_no, line in enumerate(lines) if line.strip()]
    markers = [_parse_speaker_marker(lines[line_no]) for line_no in line_numbers]
    matched_markers = [marker for marker in markers if marker]
    primary_style = matched_markers[0][0] if matched_markers else None
    speaker_counts = Counter(
        name for style, name, _ in matched_markers if style == primary_style
    )
    ranks = {name: rank for rank, name in enumerate(speaker_counts)}
    # Treat the first turn as a preamble if its speaker never recurs and at least two others follow.
    has_preamble = (
        len(speaker_counts) > 2 and speaker_counts[matched_markers[0][1]] == 1
    )
    has_blank_lines = any(
        later - earlier > 1 for earlier, later in zip(line_numbers, line_numbers[1:])
    )

    features = []
    recent_speakers = [None, None]
    in_code_block = False
    for step, (line_no, marker) in enumerate(zip(line_numbers, markers)):
        bucket = style = speaker = 0
        if marker:
            bucket, style = _name_bucket(marker[1]), (
                3 if in_code_block else 1 + (marker[0] != primary_style)
            )
        if style == 1:
            name = marker[1]
            recency = (
                recent_speakers.index(name)
                if name in recent_speakers
                else 2 + (speaker_counts[name] > 1)
            )
            speaker = 1 + 16 * has_preamble + 4 * min(ranks[name], 3) + recency
            recent_speakers = [name, recent_speakers[0]]
        after_blank = step > 0 and line_numbers[step - 1] < line_no - 1
        setting = 4 + bool(marker) if step == 0 else 2 * has_blank_lines + after_blank
        length = min(len(lines[line_no]).bit_length() // 2, 7)
        features.append(
            (0 if in_code_block else bucket, style, speaker, setting, length)
        )
        in_code_block ^= lines[line_no].count("```") % 2 == 1
    feature_indices = (
        np.array(features, np.int64).reshape(-1, len(_FEATURES)) + _FEATURE_OFFSETS[:-1]
    )
    return (
        line_numbers,
        [marker[2] if marker else 0 for marker in markers],
        feature_indices,
    )


def _parse_speaker_marker(line: str) -> tuple[int, str, int] | None:
    """Return the style, name and end offset of a candidate speaker marker, or None."""
    for style, pattern in enumerate(_SPEAKER_MARKER_PATTERNS):
        if match := pattern.match(line):
            return style, match["name"].casefold(), match.end()
    return None


def _name_bucket(name: str) -> int:
    return 1 + zlib.crc32(name.encode()) % _NAME_BUCKETS


def _count_events(batch: pa.RecordBatch, roles: tuple[str, ...]) -> Columns:
    """Count emissions and transitions per state. Transition event ids follow the emission ids."""
    counts, start_state = Counter(), 2 * len(roles)
    for text, turn_starts in zip(
        batch["text"].to_pylist(), batch["turn_starts"].to_pylist()
    ):
        role_by_start_line = {
            turn["line"]: turn["role"] for turn in turn_starts or () if turn
        }
        line_numbers, _, features = _extract_line_features(_split_lines(text or ""))
        prev_state, role = start_state, None
        for line_no, emission_events in zip(line_numbers, features.tolist()):
            role = role_by_start_line.get(line_no, role)
            state = (
                2 * roles.index(role) + (line_no not in role_by_start_line)
                if role in roles
                else None
            )
            if state is not None:
                transition_events = (
                    []
                    if prev_state is None
                    else [int(_FEATURE_OFFSETS[-1]) + prev_state]
                )
                counts.update(
                    (event, state) for event in emission_events + transition_events
                )
            prev_state = state
    events, states = np.array(list(counts), np.int64).reshape(-1, 2).T
    return {"event": events, "state": states, "count": list(counts.values())}


def _log_transitions(counts: np.ndarray) -> np.ndarray:
    """Compute transition log probabilities with add-one smoothing.

    A new turn can start from any state, but only the current turn can be continued.
    """
    source, target = np.indices(counts.shape)
    smoothed = (counts + 1) * ((target % 2 == 0) | (source // 2 == target // 2))
    with np.errstate(divide="ignore"):
        return np.log(smoothed / smoothed.sum(axis=1, keepdims=True))


def _log_emissions(counts: np.ndarray, roles: Sequence[str]) -> np.ndarray:
    """Compute emission log probabilities.

    Each state is smoothed towards the mean across states, so unseen values favour no state.
    """
    tables = dict(zip(_FEATURES, np.split(counts.copy(), _FEATURE_OFFSETS[1:-1])))
    for role_index, role in enumerate(roles):
        tables["name"][
            [_name_bucket(role.casefold()), 0], [2 * role_index, 2 * role_index + 1]
        ] += 1
        tables["style"][[1, 0], [2 * role_index, 2 * role_index + 1]] += 1
    smoothed = []
    for table in tables.values():
        probs = table / np.maximum(table.sum(axis=0), 1)
        smoothed.append(probs + 1e-3 * probs.mean(axis=1, keepdims=True) + 1e-12)
    return np.log(np.concatenate(smoothed)).astype(np.float32)
