"""Resolve each server's account and region, and the volume to detach before replacing it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, min_by

from stowline.functions.documents import parse_json_object
from stowline.functions.evaluation import once
from stowline.functions.states import is_detached
from stowline.functions.tags import (
    DETACH_TAG,
    SCALING_GROUP_TAG,
    first_tag_value,
    all_tag_values_if_has_key,
)
from stowline.functions.text import keep_characters
from stowline.operators.joins import join_skewed_to_summary

IDENTITY_SCHEMA = "struct<accountId: string, region: string>"


def extract_identity(servers: DataFrame) -> DataFrame:
    """Return one row per server, with ``readable``, ``account``, ``region`` and ``group_name``.

    These fields are extracted first to avoid deduplicating on the large identity document and tags.
    """
    parsed = once(parse_json_object(col("identity_doc"), IDENTITY_SCHEMA))
    identity = col("identity")
    server_identities = servers.withColumn("identity", parsed).select(
        "instance_id",
        "server_name",
        "image_id",
        "launched_at",
        identity.isNotNull().alias("readable"),
        keep_characters(identity["accountId"], "0-9").alias("account"),
        keep_characters(identity["region"], "A-Za-z0-9-").alias("region"),
        first_tag_value(col("tags"), SCALING_GROUP_TAG).alias("group_name"),
    )
    return server_identities.distinct()


def with_data_volume(
    servers: DataFrame, volumes: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the lowest ``volume_id`` tagged for each server, ``volume_count`` and ``detached``.

    Volumes are aggregated by server name and region before the join, as many servers may share
    a name.
    """
    server_name = explode(all_tag_values_if_has_key(col("tags"), DETACH_TAG)).alias(
        "server_name"
    )
    volume_summary = (
        volumes.select(
            server_name, "region", "volume_id", is_detached().alias("detached")
        )
        .distinct()
        .groupBy("server_name", "region")
        .agg(
            F.min("volume_id").alias("volume_id"),
            count("*").alias("volume_count"),
            min_by("detached", "volume_id").alias("detached"),
        )
    )
    return join_skewed_to_summary(
        servers, volume_summary, ["server_name", "region"], how
    )
