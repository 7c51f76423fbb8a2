"""Deduplication of versioned records and change detection between two table snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, max_by, struct, when


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_by``.

    Uses an aggregate instead of a window, so a key with many versions is partially aggregated
    before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*").select(*df.columns)


def diff_tables(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Return the keys that were ``added``, ``removed`` or ``changed`` between two table snapshots.

    Keys must be unique and non-null. ``changed_columns`` lists which of ``compare_cols`` differ;
    by default, all non-key columns are compared. Comparisons are null-safe.
    """
    if compare_cols is None:
        compare_cols = [name for name in new_df.columns if name not in keys]
    before, after = col("before"), col("after")
    joined = old_df.select(*keys, struct(*compare_cols).alias("before")).join(
        new_df.select(*keys, struct(*compare_cols).alias("after")), list(keys), "full"
    )
    changed_columns = concat_ws(
        ",",
        *(when(~before[name].eqNullSafe(after[name]), name) for name in compare_cols),
    )
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return joined.filter(~before.eqNullSafe(after)).select(
        *keys,
        change_type.alias("change_type"),
        when(change_type == "changed", changed_columns).alias("changed_columns"),
    )
