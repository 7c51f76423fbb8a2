"""Unit tests for the column expression helpers."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, struct

from stowline.functions import tags, text, times
from stowline.functions.documents import parse_json_object


def evaluate(spark, expression, data_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(col("value"))).collect()]


TAG_LISTS = [
    None,
    [],
    [("Name", "a"), ("Name", "b"), ("Name", "a")],
    [("Name", None), ("Other", "a")],
    [None, (None, "a"), ("name", "a")],
]


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (lambda t: tags.has_tag_key(t, "Name"), [False, False, True, True, False]),
        (lambda t: tags.has_tag(t, "Name", "a"), [False, False, True, False, False]),
        (lambda t: tags.has_tag(t, "Name", lit(None)), [False] * 5),
        (lambda t: tags.first_tag_value(t, "Name"), [None, None, "a", None, None]),
        (lambda t: tags.tag_values(t, "Name"), [None, [], ["a", "b"], [None], []]),
        (
            lambda t: tags.all_tag_values_if_has_key(t, "Name"),
            [None, None, ["a", "b"], [None, "a"], None],
        ),
    ],
)
def test_tag_lookups(spark, expression, expected):
    assert evaluate(spark, expression, tags.TAGS_TYPE, TAG_LISTS) == expected


def test_upsert_tags_replaces_existing_values_and_is_idempotent(spark):
    def upsert_name_tag(tags_col):
        return tags.upsert_tags(tags_col, {"Name": "new"})

    new_tag = ("Name", "new")
    upserted = evaluate(spark, upsert_name_tag, tags.TAGS_TYPE, TAG_LISTS)
    assert upserted == [
        [new_tag],
        [new_tag],
        [new_tag],
        [("Other", "a"), new_tag],
        [("name", "a"), new_tag],
    ]
    assert evaluate(spark, upsert_name_tag, tags.TAGS_TYPE, upserted) == upserted


def test_split_words_splits_only_on_spaces_tabs_and_line_breaks(spark):
    values = [None, "", " \t", " a\r\nb.\tA ", "a\vb\u00a0c"]
    expected = [[], [], [], ["a", "b.", "A"], ["a\vb\u00a0c"]]
    assert evaluate(spark, text.split_words, "string", values) == expected


def test_split_names_does_not_trim_whitespace(spark):
    assert evaluate(spark, text.split_names, "string", ["a, b,,a,", "", None]) == [
        ["a", " b"],
        [],
        None,
    ]


def test_only_asterisk_is_treated_as_wildcard(spark):
    values = ["a_%\\.", "a_%\\.\nmore", "ab%\\.", "a_x\\.", "a_%\\x", "xa_%\\."]
    matched = evaluate(
        spark, lambda v: text.matches_wildcard(v, "a_%\\.*"), "string", values
    )
    assert matched == [True, True, False, False, False, False]


def test_wrap_line_counts_code_points_and_keeps_empty_segments(spark):
    values = ["", "abc", "abcd", "abc   ", "a     b", "\U0001f4e6" * 4, "a\t"]
    expected = [
        "",
        "abc",
        "abc\nd",
        "abc",
        "a\n\nb",
        "\U0001f4e6" * 3 + "\n\U0001f4e6",
        "a\t",
    ]
    assert evaluate(spark, lambda v: text.wrap_line(v, 3), "string", values) == expected


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    dst_gap_timestamps = [datetime(2024, 3, 10, 2, 30, 5, 999_999)]
    start = times.start_of_day(date(2024, 3, 10))

    def apply_time_functions(timestamp):
        return struct(
            times.format_timestamp(timestamp),
            times.hour_start(timestamp),
            times.whole_seconds_between(start, timestamp),
            times.whole_seconds_between(timestamp, start),
        )

    expected = ("2024-03-10 02:30:05", datetime(2024, 3, 10, 2), 9005, -9006)
    assert evaluate(
        spark, apply_time_functions, "timestamp_ntz", dst_gap_timestamps
    ) == [expected]


def test_parse_compact_day_returns_null_for_invalid_dates(spark):
    values = ["20240229", "20230229", "20241301", "20240100"]
    expected = [date(2024, 2, 29), None, None, None]
    assert evaluate(spark, times.parse_compact_day, "string", values) == expected


def test_parse_json_object_requires_single_well_formed_object(spark):
    # The malformed documents are synthetic test data.
    valid = ['{"a": "1"}', ' {\n"b": [{"a": 2}], "a": "1"\n}\n', "{}"]
    invalid = [
        None,
        "",
        "null",
        "1",
        '[{"a": "1"}]',
        '{"a": "1"',
        '{"a": "1",}',
        "{'a': '1'}",
    ]
    invalid += [
        '{"a": "1"} x',
        '{"a": "1"}]',
        '{"a": "1"}}',
        "{}{}",
        "{},{}",
        '{},"b":1',
    ]
    texts = valid + invalid
    parsed = evaluate(
        spark,
        lambda value: parse_json_object(value, "struct<a:string>"),
        "string",
        texts,
    )
    assert parsed == [("1",), ("1",), (None,)] + [None] * len(invalid)
