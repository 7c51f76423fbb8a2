"""Check that sliced windows match native window functions while splitting large groups across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    first,
    lag,
    last,
    row_number,
    when,
    zeroifnull,
)

from stowline.operators.ordered import (
    SLICE,
    NearestNonNull,
    OrderedGroups,
    ExclusivePrefixSum,
    add_row_number,
    top_n_per_group,
)
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return skewed data: half the rows share one key, a quarter have a null key, most values are null."""
    n = col("id")
    key = when(n % 2 == 0, "hot").when(n % 4 == 1, (n % 50).cast("string"))
    return spark.range(4000).select(
        key.alias("key"),
        (n * 7919 % 4001).alias("at"),
        when(n % 997 == 0, n).alias("value"),
    )


@pytest.mark.parametrize("slice_all", [True, False])
@pytest.mark.parametrize("keys", [["key"], []])
def test_scans_match_native_window(skewed, keys, slice_all):
    value = col("value")
    scanned = OrderedGroups.of(skewed, keys, ["at"], slice_all).scan(
        total=ExclusivePrefixSum(value),
        before=NearestNonNull(value),
        after=NearestNonNull(value, later=True),
    )
    window = Window.partitionBy(*keys).orderBy("at")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        zeroifnull(F.sum(value).over(preceding_window)).alias("total"),
        lag(last(value, True).over(window)).over(window).alias("before"),
        first(value, True)
        .over(window.rowsBetween(1, Window.unboundedFollowing))
        .alias("after"),
    )
    assert collect_sorted_rows(scanned.rows) == collect_sorted_rows(expected_df)


def test_row_numbers_match_native_window(skewed):
    expected_df = skewed.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy("at"))
    )
    assert collect_sorted_rows(
        add_row_number(skewed, ["key"], ["at"], "n")
    ) == collect_sorted_rows(expected_df)


def test_hot_key_is_distributed_across_slices(skewed):
    slice_sizes_df = (
        OrderedGroups.of(skewed, ["key"], ["at"]).sliced.groupBy(SLICE).count()
    )
    assert max(count for _, count in collect_sorted_rows(slice_sizes_df)) < 4000 / 5


def test_only_large_groups_are_sliced_and_duplicates_do_not_skew_slices(skewed):
    duplicates_df = skewed.filter("at = 0").withColumn(
        "at", explode(array_repeat("at", 2000))
    )
    groups = OrderedGroups.of(
        skewed.union(duplicates_df), ["key"], ["at"], slice_all=False
    )
    assert collect_sorted_rows(groups.sliced.groupBy("key").count()) == [
        ("hot", 2000),
        (None, 1000),
    ]
    assert (
        max(
            count
            for _, count in collect_sorted_rows(groups.sliced.groupBy(SLICE).count())
        )
        < 4000 / 5
    )
    assert groups.whole.count() == 1000


def test_top_n_per_group_matches_native_window(skewed):
    ranked_df = skewed.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy("at"))
    )
    top_n_df = top_n_per_group(skewed, ["key"], ["at"], 3, "n")
    assert collect_sorted_rows(top_n_df) == collect_sorted_rows(
        ranked_df.filter("n <= 3")
    )
