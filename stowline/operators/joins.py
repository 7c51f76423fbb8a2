"""Null-safe and skew-aware join helpers built on ``DataFrame.join``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from stowline.functions.evaluation import once


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping the left side's join keys."""
    aliases = {key: f"right_{key}" for key in on}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def left_join_salting_nulls(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join on a frequently null key, salting the nulls to avoid skew.

    Rows with a null key match nothing but would all be shuffled to one task. They are salted with
    a hash of ``spread_by``; all other rows get a salt of 0.
    """
    salted = df.withColumn("salt", when(isnull(key), F.hash(spread_by)).otherwise(0))
    # Constant folding would remove a plain literal from the join keys.
    zero_salt_lookup = lookup.withColumn("salt", once(lit(0)))
    return salted.join(zero_salt_lookup, [key, "salt"], "left").drop("salt")


def join_skewed_to_summary(
    df: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a summary grouped by the join key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and no downstream step relies on the join's partitioning. By default, Spark would reuse
    the summary's partitioning before and after the join, sending the hot key to a single task.
    """
    joined = df.join(_hide_partitioning(summary, on[0]), list(on), how)
    return _hide_partitioning(joined, on[0])


def _hide_partitioning(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn(key, once(col(key)))
