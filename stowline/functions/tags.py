"""Column expressions for tag lists.

Tags are stored as an array of structs rather than a map because source data contains duplicate
and null keys. Predicates return false instead of null for a null list, so they are safe to negate.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    concat,
    get,
    lit,
    struct,
    when,
)

TAGS_TYPE = "array<struct<tag_key:string,tag_value:string>>"

# Tag keys used by the automation jobs.
NAME_TAG = "Name"
INSTANCE_GROUP_TAG = "INSTANCE_GROUP"
ENV_LEVEL_TAG = "ENV_LEVEL"
APP_OWNER_TAG = "APP_OWNER"
BACKUP_TAG = "SNAP_AUTOMATE"
DETACH_TAG = "AMI_AUTOMATE"
SCALING_GROUP_TAG = "aws:autoscaling:groupName"


def tag(key: str, value: Column | str | None) -> Column:
    """Build a tag struct from a key and a value."""
    return struct(
        lit(key).alias("tag_key"), lit(value).cast("string").alias("tag_value")
    )


def tag_list(values: Mapping[str, Column | str | None]) -> Column:
    """Build a tag list from a mapping, preserving its order."""
    return array(*(tag(key, value) for key, value in values.items()))


def has_tag_key(tags: Column, key: str) -> Column:
    """Check whether any tag has the given key."""
    return coalesce(array_contains(tags["tag_key"], key), lit(False))


def has_tag(tags: Column, key: str, value: Column | str) -> Column:
    """Check whether a single tag matches both the key and the value. Null values never match."""
    has_match = array_contains(tags, tag(key, value))
    return lit(value).isNotNull() & coalesce(has_match, lit(False))


def tag_values(tags: Column, key: str) -> Column:
    """Return the distinct values for the given key."""
    return array_distinct(F.filter(tags, lambda t: t["tag_key"] == key)["tag_value"])


def all_tag_values_if_has_key(tags: Column, key: str) -> Column:
    """Return the distinct values of all tags if any tag has the key, otherwise null.

    Cloud listing APIs apply key and value filters independently, so a resource with the key
    matches on any of these values. Explode the result to express that lookup as a join.
    """
    return when(has_tag_key(tags, key), array_distinct(tags["tag_value"]))


def first_tag_value(tags: Column, key: str) -> Column:
    """Return the value of the first tag with the given key, or null if there is none."""
    return get(tags["tag_value"], array_position(tags["tag_key"], key).cast("int") - 1)


def drop_tags(tags: Column, keys: Iterable[str]) -> Column:
    """Drop tags whose key is null or in ``keys``. A null list becomes an empty list."""
    remaining_tags = F.filter(tags, lambda t: ~t["tag_key"].isin(*keys))
    return coalesce(remaining_tags, array().cast(TAGS_TYPE))


def upsert_tags(tags: Column, values: Mapping[str, Column | str | None]) -> Column:
    """Upsert tags, replacing all existing values for their keys and dropping null-key tags."""
    return concat(drop_tags(tags, values), tag_list(values))
