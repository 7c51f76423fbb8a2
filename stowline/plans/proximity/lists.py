"""Distance lookups on word lists: rows of ``list_id``, ``words`` and the ``pairs`` to measure.

Each lookup is evaluated within its list's row, which avoids a shuffle and duplicating the list.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    inline,
    posexplode,
    struct,
    transform,
    when,
)

from stowline.functions.positions import hit_streaks, last_distance, min_distance
from stowline.operators.proximity import build_position_index
from stowline.sources.files import FileSystemClient
from stowline.sources.parquet import overwrite_parquet


def _evaluate_lookups(
    lists: DataFrame,
    output_col: str,
    lookup_fn: Callable[[Column, Column, Column], Column],
) -> DataFrame:
    def evaluate_pair(pair: Column) -> Column:
        first = pair["first_word"]
        second = pair["second_word"]
        result = lookup_fn(col("words"), first, second)
        return struct(
            first.alias("first_word"),
            second.alias("second_word"),
            result.alias(output_col),
        )

    results = posexplode(transform("pairs", evaluate_pair)).alias("pair_no", "lookup")
    return lists.select("list_id", results).select("list_id", "pair_no", "lookup.*")


def explode_lookups(lists: DataFrame) -> DataFrame:
    """Return one row per lookup: ``list_id``, ``pair_no``, ``first_word`` and ``second_word``."""
    pairs = lists.select("list_id", posexplode("pairs").alias("pair_no", "pair"))
    return pairs.select("list_id", "pair_no", "pair.*")


def min_distances(lists: DataFrame) -> DataFrame:
    """Return the minimum ``distance`` for each word pair, or -1 if either word is absent."""
    return _evaluate_lookups(lists, "distance", min_distance)


def last_distances(lists: DataFrame) -> DataFrame:
    """Return the ``distance`` between each pair's last occurrences, or -1 if either is absent."""
    return _evaluate_lookups(lists, "distance", last_distance)


def running_gaps(lists: DataFrame) -> DataFrame:
    """Return both words' latest positions and their gap at each occurrence of either word."""

    def latest_position(word_col: str) -> Column:
        return when(col("word") == col(word_col), col("pos")).otherwise(col("before"))

    lookup_keys = ["list_id", "pair_no"]
    first_pos = latest_position("first_word")
    second_pos = latest_position("second_word")
    return (
        _evaluate_lookups(lists, "streaks", hit_streaks)
        .select(*lookup_keys, "first_word", "second_word", inline("streaks"))
        .withColumn("pos", explode("positions"))
        .select(
            *lookup_keys,
            "pos",
            first_pos.alias("first_pos"),
            second_pos.alias("second_pos"),
            F.abs(first_pos - second_pos).alias("gap"),
        )
    )


def build_index(lists: DataFrame, index_dir: str) -> DataFrame:
    """Write an index of all word positions in every list, overwriting any existing index.

    Each file is sorted by word so that lookups can use Parquet statistics for data skipping.
    """
    index = build_position_index(lists, "list_id").sortWithinPartitions(
        "word", "list_id"
    )
    return overwrite_parquet(index, index_dir)


def get_or_build_index(lists: DataFrame, index_dir: str) -> DataFrame:
    """Read the index if it has a ``_SUCCESS`` marker; otherwise scan ``lists`` to build it."""
    if FileSystemClient(lists.sparkSession).glob(f"{index_dir}/_SUCCESS"):
        return lists.sparkSession.read.parquet(index_dir)
    return build_index(lists, index_dir)
