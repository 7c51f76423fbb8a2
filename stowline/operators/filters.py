"""Inventory filters and unions that follow the semantics of cloud listing APIs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit, size

from stowline.functions.evaluation import once
from stowline.functions.tags import has_tag_key
from stowline.functions.text import matches_wildcard


def filter_by_attributes(
    df: DataFrame, filters: Mapping[str, object], columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep rows that match every filter, each a value or a collection. Nulls never match."""
    for name, allowed in filters.items():
        values = list(allowed) if isinstance(allowed, (list, tuple, set)) else [allowed]
        df = df.filter(col(name).isin(values))
    return df.select(*columns) if columns else df


def filter_by_tag_pair(df: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Keep rows where a single tag matches both ``key`` and one of ``values``."""
    return df.filter(
        exists(
            "tags", lambda tag: (tag["tag_key"] == key) & tag["tag_value"].isin(*values)
        )
    )


def filter_by_tag_key_and_value(df: DataFrame, key: str, pattern: str) -> DataFrame:
    """Keep rows where any tag has ``key`` and any tag's value matches the wildcard ``pattern``.

    The tags with matching values are added as ``matched_tags``.
    """
    matched_tags = F.filter(
        "tags", lambda tag: matches_wildcard(tag["tag_value"], pattern)
    )
    with_key = df.filter(has_tag_key(col("tags"), key))
    return with_key.withColumn("matched_tags", once(matched_tags)).filter(
        size("matched_tags") > 0
    )


def union_inventories(by_region: Mapping[str, DataFrame]) -> DataFrame:
    """Union regional inventories, adding a leading ``region`` column. Duplicates are kept."""
    if not by_region:
        raise ValueError("at least one region is needed")
    regional_dfs = (
        df.select(lit(region).alias("region"), "*") for region, df in by_region.items()
    )
    return reduce(DataFrame.unionByName, regional_dfs)
