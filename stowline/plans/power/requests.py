"""Parse and validate stop and start requests, and derive their resource join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, get, when

from stowline.functions.tags import INSTANCE_GROUP_TAG, NAME_TAG, tag_values
from stowline.functions.text import split_names

STOP = "stop"
START = "start"

# Requests take effect in this order.
REQUEST_ORDER = ("requested_at", "request_id")

# Join keys for matching requests to databases and scaling groups.
DB_JOIN_KEYS = ["region", "listed_name"]
GROUP_JOIN_KEYS = ["region", "listed_name", "instance_group"]


def by_action(stop_value: object, start_value: object) -> Column:
    """Return the stop or start value based on ``power_action``, or null for any other action."""
    action = col("power_action")
    return when(action == STOP, stop_value).when(action == START, start_value)


def explode_listed_names(requests: DataFrame) -> DataFrame:
    """Explode each stop or start request row into one row per distinct ``listed_name``."""
    valid_requests = requests.filter(col("power_action").isin(STOP, START))
    names = explode(split_names(col("instance_list")))
    return valid_requests.withColumn("listed_name", names).drop("instance_list")


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct invalid requests, each with its rejection ``reason``."""
    is_known_action = col("power_action").isin(STOP, START).eqNullSafe(True)
    has_no_names = get(split_names(col("instance_list")), 0).isNull()
    reason = when(~is_known_action, "unknown_action").when(has_no_names, "no_names")
    return (
        requests.withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .distinct()
    )


def extract_group_join_keys(groups: DataFrame) -> DataFrame:
    """Return one row per scaling group and combination of Name and INSTANCE_GROUP tag values."""
    tags = col("tags")
    return (
        groups.select(
            "group_name",
            "region",
            tag_values(tags, INSTANCE_GROUP_TAG).alias("instance_group"),
            tag_values(tags, NAME_TAG).alias("listed_name"),
        )
        .distinct()
        .withColumn("listed_name", explode("listed_name"))
        .withColumn("instance_group", explode("instance_group"))
    )
