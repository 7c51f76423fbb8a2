"""Distances between two words in an array of words.

These expressions avoid shuffles and all-pairs comparisons. Positions are 0-based. Matching is
exact; a null occupies a position but never matches. ``words`` should be a plain column rather
than a computed expression, since it is referenced once per element.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    array_position,
    array_remove,
    coalesce,
    concat,
    get,
    lit,
    nullif,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from stowline.functions.evaluation import bind_once

# Sentinel distance returned when either word is absent.
NOT_FOUND = -1


def first_position(words: Column, word: Column) -> Column:
    """Return the position of the first occurrence of ``word``, or null if it is absent."""
    return (nullif(array_position(words, word), lit(0)) - 1).cast("int")


def match_positions(words: Column, first: Column, second: Column) -> Column:
    """Return the positions where either word occurs, in ascending order."""
    positions = transform(
        words,
        lambda word, pos: when((word == first) | (word == second), pos).otherwise(-1),
    )
    return array_remove(positions, -1)


def closest_occurrences(words: Column, first: Column, second: Column) -> Column:
    """Return ``struct<distance, start_pos>`` for the closest pair, or null if a word is absent.

    Ties are broken by earliest position. No other match can lie between the closest pair, so
    only adjacent matches are compared.
    """

    def build_span(start: Column, end: Column) -> Column:
        return struct((end - start).alias("distance"), start.alias("start_pos"))

    def find_shortest_span(matches: Column) -> Column:
        def build_candidate(start: Column, end: Column) -> Column:
            return when(get(words, start) != get(words, end), build_span(start, end))

        return array_min(_zip_with_next(matches, build_candidate))

    same_word_span = bind_once(
        first_position(words, first), lambda pos: build_span(pos, pos)
    )
    shortest_span = bind_once(match_positions(words, first, second), find_shortest_span)
    has_both_words = array_contains(words, first) & array_contains(words, second)
    return when(
        has_both_words, when(first == second, same_word_span).otherwise(shortest_span)
    )


def min_distance(words: Column, first: Column, second: Column) -> Column:
    """Return the minimum distance between two words: 0 if identical, -1 if either is absent."""
    return coalesce(
        closest_occurrences(words, first, second)["distance"], lit(NOT_FOUND)
    )


def last_distance(words: Column, first: Column, second: Column) -> Column:
    """Return the distance between the words' last occurrences, or -1 if either is absent."""
    distance = bind_once(
        reverse(words),
        lambda reversed_words: F.abs(
            first_position(reversed_words, first)
            - first_position(reversed_words, second)
        ),
    )
    return coalesce(distance, lit(NOT_FOUND))


def hit_streaks(words: Column, first: Column, second: Column) -> Column:
    """Group matches of the two words into runs of one word uninterrupted by the other.

    Each run is ``struct<word, positions, before, after>``, where ``before`` and ``after`` are the
    other word's nearest positions on either side, or null. Returns null if neither word occurs.
    """

    def build_runs(matches: Column) -> Column:
        def word_at(index: Column) -> Column:
            return get(words, get(matches, index))

        def build_run(start: Column, end: Column) -> Column:
            return struct(
                word_at(start).alias("word"),
                F.slice(matches, start + 1, end - start).alias("positions"),
                get(matches, start - 1).alias("before"),
                get(matches, end).alias("after"),
            )

        return _map_equal_runs(size(matches), word_at, build_run)

    return bind_once(match_positions(words, first, second), build_runs)


def word_positions(words: Column) -> Column:
    """Build a positional index with one ``struct<word, positions>`` per distinct word.

    Null words are indexed too. Returns null if there are no words.
    """

    def build_postings(sorted_words: Column) -> Column:
        def word_at(index: Column) -> Column:
            return get(sorted_words, index)["word"]

        def build_posting(start: Column, end: Column) -> Column:
            positions = F.slice(sorted_words, start + 1, end - start)["position"]
            return struct(word_at(start).alias("word"), positions.alias("positions"))

        return _map_equal_runs(size(sorted_words), word_at, build_posting)

    indexed_words = transform(
        words, lambda word, pos: struct(word.alias("word"), pos.alias("position"))
    )
    return bind_once(sort_array(indexed_words), build_postings)


def min_distance_between(first_positions: Column, second_positions: Column) -> Column:
    """Return the minimum distance between two position arrays, or -1 if either is null or empty."""

    def label_positions(positions: Column, side: int) -> Column:
        label = lit(side).alias("side")
        return transform(positions, lambda pos: struct(pos.alias("at"), label))

    def compute_gap(current: Column, following: Column) -> Column:
        return when(
            current["side"] != following["side"], following["at"] - current["at"]
        )

    merged = sort_array(
        concat(
            label_positions(first_positions, 1), label_positions(second_positions, 2)
        )
    )
    return coalesce(
        bind_once(
            merged, lambda matches: array_min(_zip_with_next(matches, compute_gap))
        ),
        lit(NOT_FOUND),
    )


def _zip_with_next(items: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func`` to each element and its successor, pairing the last element with null."""
    return zip_with(items, F.slice(items, 2, size(items)), func)


def _map_equal_runs(
    length: Column,
    value_at: Callable[[Column], Column],
    func: Callable[[Column, Column], Column],
) -> Column:
    """Apply ``func(start, end)`` to each maximal run of equal values; ``end`` is exclusive."""
    indices = when(length > 0, sequence(lit(0), length - 1))
    run_starts = F.filter(
        indices, lambda i: (i == 0) | ~value_at(i).eqNullSafe(value_at(i - 1))
    )

    def map_run(start: Column, next_start: Column) -> Column:
        return func(start, coalesce(next_start, length))

    return bind_once(run_starts, lambda starts: _zip_with_next(starts, map_run))
