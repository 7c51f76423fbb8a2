"""Plan actions for stop and start requests and compute the resulting resource state."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from stowline.operators.changes import latest_per_key
from stowline.operators.joins import join_skewed_to_summary
from stowline.plans.power.requests import (
    DB_JOIN_KEYS,
    GROUP_JOIN_KEYS,
    REQUEST_ORDER,
    by_action,
    extract_group_join_keys,
    explode_listed_names,
    rejected_requests,
)
from stowline.sources.parquet import overwrite_parquet
from stowline.sources.stored import UpsertTable, append_new

GROUP = "group"
DB = "db"

# Desired capacity of a scaling group after a stop or a start.
STOPPED_CAPACITY = 0
STARTED_CAPACITY = 1

# The two statuses in which a database accepts a request.
DB_RUNNING = "available"
DB_STOPPED = "stopped"

_RESOURCE_KEYS = ["resource_type", "region", "resource_id"]


@dataclass(frozen=True)
class PowerRunResult:
    """Output tables written by ``run_power_requests``."""

    actions: DataFrame
    rejected_requests: DataFrame


def plan_capacity(requests: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the desired capacity per request and matching group, ignoring current capacity."""
    matches = explode_listed_names(requests.distinct()).join(
        extract_group_join_keys(groups), GROUP_JOIN_KEYS
    )
    return matches.select(
        "request_id",
        *_resource_key_columns(GROUP, "group_name"),
        col("power_action").alias("decision"),
        by_action(STOPPED_CAPACITY, STARTED_CAPACITY).alias("desired_capacity"),
    ).distinct()


def plan_db_transition(requests: DataFrame, databases: DataFrame) -> DataFrame:
    """Choose stop, start or ignore per request and matching database, based on database status."""
    db_statuses = databases.select(
        col("db_instance_id").alias("listed_name"), "region", "status"
    )
    can_transition = col("status") == by_action(DB_RUNNING, DB_STOPPED)
    matches = explode_listed_names(requests.distinct()).join(
        db_statuses.distinct(), DB_JOIN_KEYS
    )
    return matches.select(
        "request_id",
        *_resource_key_columns(DB, "listed_name"),
        when(can_transition, col("power_action")).otherwise("ignore").alias("decision"),
        "status",
    )


def run_power_requests(
    requests: DataFrame, groups: DataFrame, databases: DataFrame, output_dir: str
) -> PowerRunResult:
    """Plan each request independently against the given inventory and append the new actions.

    Requests with an unknown action or no names are written to ``rejected_requests``.
    """
    planned_actions = plan_capacity(requests, groups).unionByName(
        plan_db_transition(requests, databases), allowMissingColumns=True
    )
    return PowerRunResult(
        append_new(
            planned_actions, f"{output_dir}/actions", ["request_id", *_RESOURCE_KEYS]
        ),
        overwrite_parquet(
            rejected_requests(requests), f"{output_dir}/rejected_requests"
        ),
    )


def get_latest_requests(requests: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the latest request for each scaling group and each candidate database name.

    Requests are deduplicated to the latest per join key before joining to groups, which avoids
    many-to-many fan-out when a name has many requests and many groups.
    """

    def key_by_resource(df: DataFrame, resource_type: str, id_column: str) -> DataFrame:
        key_columns = _resource_key_columns(resource_type, id_column)
        return df.select(*key_columns, "power_action", *REQUEST_ORDER)

    exploded_requests = explode_listed_names(requests)
    latest_requests = latest_per_key(exploded_requests, GROUP_JOIN_KEYS, REQUEST_ORDER)
    matches = join_skewed_to_summary(
        extract_group_join_keys(groups), latest_requests, GROUP_JOIN_KEYS
    )
    combined = key_by_resource(matches, GROUP, "group_name").union(
        key_by_resource(exploded_requests, DB, "listed_name")
    )
    return latest_per_key(combined, _RESOURCE_KEYS, REQUEST_ORDER)


def merge_power_state(
    requests: DataFrame, groups: DataFrame, databases: DataFrame, state_dir: str
) -> DataFrame:
    """Merge the requests into the stored inventory and return it.

    Each resource's latest request is upserted into the ``requests`` table, so stale or duplicate
    requests have no effect. The ``inventory`` table is rebuilt by applying the stored requests to
    the current listings.
    """
    latest = get_latest_requests(requests, groups)
    schema = latest.schema.toDDL()
    request_table = UpsertTable(
        latest.sparkSession,
        f"{state_dir}/requests",
        schema,
        _RESOURCE_KEYS,
        REQUEST_ORDER,
    )
    request_table.merge(latest)

    resources = groups.select(
        *_resource_key_columns(GROUP, "group_name"), "desired_capacity"
    ).unionByName(
        databases.select(*_resource_key_columns(DB, "db_instance_id"), "status"),
        allowMissingColumns=True,
    )
    capacity = col("desired_capacity")
    status = col("status")
    has_request = col("power_action").isNotNull()
    should_resize = has_request & (col("resource_type") == GROUP)
    should_set_status = has_request & status.isin(DB_RUNNING, DB_STOPPED)
    capacity = when(
        should_resize, by_action(STOPPED_CAPACITY, STARTED_CAPACITY)
    ).otherwise(capacity)
    status = when(should_set_status, by_action(DB_STOPPED, DB_RUNNING)).otherwise(
        status
    )
    inventory = resources.distinct().join(request_table.read(), _RESOURCE_KEYS, "left")
    inventory = inventory.select(
        *_RESOURCE_KEYS,
        col("request_id").alias("last_request_id"),
        capacity.alias("desired_capacity"),
        status.alias("status"),
    )
    return overwrite_parquet(inventory, f"{state_dir}/inventory")


def _resource_key_columns(resource_type: str, id_column: str) -> list[Column]:
    type_literal = lit(resource_type)
    resource_id = col(id_column)
    return [
        type_literal.alias("resource_type"),
        resource_id.alias("resource_id"),
        col("region"),
    ]
