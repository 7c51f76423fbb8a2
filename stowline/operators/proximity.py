"""Distances between two items of a sequence, for different storage layouts.

A sequence stored in one array needs only the expressions in ``functions.positions``. This module
handles sequences with one row per item, a sequence chunked across many rows, and stored indexes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    explode,
    flatten,
    inline,
    least,
    lit,
    posexplode,
    size,
    when,
    zeroifnull,
)

from stowline.functions.positions import (
    NOT_FOUND,
    hit_streaks,
    min_distance_between,
    word_positions,
)
from stowline.operators.ordered import (
    ROW,
    SLICE,
    NearestNonNull,
    OrderedGroups,
    ExclusivePrefixSum,
    sort_into_slices,
)
from stowline.workspace import materialize


def row_sequence_distance(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    item_col: str,
    first: str,
    second: str,
) -> DataFrame:
    """Compute ``sequence_length``, ``min_distance`` and ``last_distance`` from one row per item.

    ``order_by`` must be unique within a sequence. Each slice of a sequence is aggregated to one
    row: its length, its local minimum distance, and the first and last positions of each item.
    Only these summaries are merged, so sequences can be arbitrarily long.
    """
    sides = {"first": first, "second": second}
    slice_keys = [*keys, SLICE]
    position = col("position")

    # Rows matching neither item only add to the length, so reduce them to a count before shuffling.
    is_match = col(item_col).isin(first, second)
    matches = (
        sort_into_slices(df, [*keys, *order_by])
        .groupBy(
            *slice_keys,
            when(is_match, col(ROW)).alias("position"),
            when(is_match, col(item_col)).alias("item"),
        )
        .agg(count("*").alias("length"), F.min(ROW).alias("origin"))
    )
    positions = {
        side: when(col("item") == value, position) for side, value in sides.items()
    }
    window = (
        Window.partitionBy(*slice_keys)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    gap = F.abs(
        F.max(positions["first"]).over(window) - F.max(positions["second"]).over(window)
    )
    summaries = (
        matches.withColumn("gap", gap)
        .groupBy(*slice_keys)
        .agg(
            F.sum("length").alias("length"),
            F.min("gap").alias("gap"),
            *(
                (F.min(positions[side]) - F.min("origin")).alias(f"{side}_head")
                for side in sides
            ),
            *(
                (F.max(positions[side]) - F.min("origin")).alias(f"{side}_tail")
                for side in sides
            ),
        )
    )
    return _merge_slice_summaries(summaries, keys)


def _merge_slice_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = zeroifnull(F.sum("length").over(preceding))
    position_cols = ("first_head", "first_tail", "second_head", "second_tail")
    min_distance = least(
        "gap",
        col("first_head") - F.max("second_tail").over(preceding),
        col("second_head") - F.max("first_tail").over(preceding),
    )
    last_distance = F.abs(F.max("first_tail") - F.max("second_tail"))
    return (
        summaries.withColumns({name: col(name) + offset for name in position_cols})
        .withColumn("gap", min_distance)
        .groupBy(*keys)
        .agg(
            F.sum("length").alias("sequence_length"),
            coalesce(F.min("gap"), lit(NOT_FOUND)).alias("min_distance"),
            coalesce(last_distance, lit(NOT_FOUND)).alias("last_distance"),
        )
    )


def nearest_distances(
    chunks: DataFrame, order_by: str, word: str, target: str
) -> DataFrame:
    """Return each ``word``'s ``position`` and ``distance`` to the nearest ``target`` (-1 if none).

    The ``words`` arrays of all chunks, sorted by the unique ``order_by`` column, form one sequence.
    Each chunk is reduced to its matches and needs only three values from the other chunks: its
    offset and the positions of the nearest preceding and following targets.
    """
    streaks = col("streaks")
    matches = chunks.select(
        order_by,
        size("words").alias("length"),
        hit_streaks(col("words"), lit(word), lit(target)).alias("streaks"),
    )
    offset = col("offset")
    target_positions = flatten(
        F.filter(streaks, lambda streak: streak["word"] == target)["positions"]
    )
    scanned = (
        # Range partitioning reads its input twice, so materialize to tokenize the text only once.
        OrderedGroups.of(materialize(matches, "hits"), [], [order_by])
        .scan(offset=ExclusivePrefixSum(col("length")))
        .scan(
            earlier_target=NearestNonNull(offset + array_max(target_positions)),
            later_target=NearestNonNull(
                offset + array_min(target_positions), later=True
            ),
        )
    )
    occurrences = (
        scanned.rows.select("offset", "earlier_target", "later_target", inline(streaks))
        .filter(col("word") == word)
        .select(
            "offset",
            coalesce(offset + col("before"), "earlier_target").alias("before"),
            coalesce(offset + col("after"), "later_target").alias("after"),
            explode("positions").alias("index"),
        )
    )
    position = offset + col("index")
    nearest = least(position - col("before"), col("after") - position)
    distance = (
        lit(0).cast("bigint") if word == target else coalesce(nearest, lit(NOT_FOUND))
    )
    return occurrences.select(position.alias("position"), distance.alias("distance"))


def build_position_index(sequences: DataFrame, id_column: str) -> DataFrame:
    """Index ``words`` as one row per sequence and distinct word, with ascending ``positions``."""
    return (
        sequences.select(id_column, inline(word_positions(col("words"))))
        .filter(col("word").isNotNull())
        .select("word", id_column, size("positions").alias("occurrences"), "positions")
    )


def add_min_distance_from_index(
    lookups: DataFrame, index: DataFrame, id_column: str
) -> DataFrame:
    """Add the minimum ``distance`` between ``first_word`` and ``second_word`` per distinct lookup.

    The index from ``build_position_index`` is scanned once, and the join returns only the rows for
    the requested words.
    """
    words = posexplode(array("first_word", "second_word")).alias("side", "word")
    exploded = lookups.select("*", words)
    matched = exploded.join(
        index.select(id_column, "word", "positions"), [id_column, "word"]
    )
    position_aggs = (
        F.first(when(col("side") == side, col("positions")), True) for side in (0, 1)
    )
    paired = matched.unionByName(lookups, allowMissingColumns=True).groupBy(
        *lookups.columns
    )
    paired = paired.agg(
        *(agg.alias(name) for agg, name in zip(position_aggs, ("first", "second")))
    )
    distance = min_distance_between(col("first"), col("second"))
    return paired.select(*lookups.columns, distance.alias("distance"))
