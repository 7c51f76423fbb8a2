"""Plan and order the replacement of stale servers, and update scaling group state."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    isnull,
    lit,
    min_by,
    nullif,
    struct,
    when,
)

from stowline.operators.joins import join_skewed_to_summary
from stowline.operators.ordered import add_row_number
from stowline.plans.rollout.drift import (
    STALE,
    UNKNOWN,
    with_image_drift,
    find_stale_servers,
    with_image_name,
)
from stowline.plans.rollout.manifests import Manifests
from stowline.plans.rollout.servers import with_data_volume
from stowline.sources.parquet import overwrite_parquet
from stowline.sources.stored import UpsertTable, append_new
from stowline.workspace import materialize, run_concurrently

# A launch configuration is named <server>-lc-<image name>.
CONFIG_INFIX = "-lc-"

# Replacement steps in execution order, mapped to their (target, argument) plan columns.
# The first three modify a scaling group; the last two modify a server.
STEPS = {
    "create_config": ("new_config", "new_image_id"),
    "switch_group": ("group_name", "new_config"),
    "retire_config": ("retire_config", "group_name"),
    "detach_volume": ("volume_id", "instance_id"),
    "terminate": ("instance_id", None),
}

_GROUP_KEYS = ["group_name", "region"]
_ACTION_KEYS = ["region", "action", "target", "argument"]


@dataclass(frozen=True)
class RolloutResult:
    """Output tables of a rollout run. ``steps`` also includes the steps from earlier runs."""

    plan: DataFrame
    steps: DataFrame
    blocked_steps: DataFrame
    unknown_servers: DataFrame
    unreadable_manifests: DataFrame


def _with_new_config(stale_servers: DataFrame, images: DataFrame) -> DataFrame:
    config_name = concat("server_name", lit(CONFIG_INFIX), "image_name")
    enriched_servers = with_image_name(
        stale_servers, images, "latest_image_id", "image_name"
    )
    return enriched_servers.withColumn("new_config", config_name)


def plan_rollout(
    stale_servers: DataFrame, images: DataFrame, groups: DataFrame, volumes: DataFrame
) -> DataFrame:
    """Return each stale server's new config, group, config to retire and volume to detach.

    ``retire_config`` is null if the group already uses the new configuration.
    """
    configs = groups.select(
        *_GROUP_KEYS, "launch_config", lit(True).alias("listed")
    ).distinct()
    servers = join_skewed_to_summary(
        _with_new_config(stale_servers, images), configs, _GROUP_KEYS, "left"
    )
    old_config = col("launch_config")
    return with_data_volume(servers, volumes).select(
        "instance_id",
        "region",
        col("latest_image_id").alias("new_image_id"),
        "new_config",
        "group_name",
        when(old_config != col("new_config"), old_config).alias("retire_config"),
        "volume_id",
        "detached",
        "launched_at",
        "launch_config",
        col("listed").isNotNull().alias("group_exists"),
    )


def select_group_configs(stale_servers: DataFrame) -> DataFrame:
    """Select each group's non-null ``new_config`` with the lowest instance ID (``proposer``)."""
    by_group = stale_servers.filter(col("new_config").isNotNull()).groupBy(*_GROUP_KEYS)
    return by_group.agg(
        F.min("instance_id").alias("proposer"),
        min_by("new_config", "instance_id").alias("group_config"),
    )


def _with_wave(stale_servers: DataFrame) -> DataFrame:
    numbered = add_row_number(
        stale_servers, _GROUP_KEYS, ["launched_at", "instance_id"], "wave"
    )
    return numbered.withColumn(
        "wave", when(isnull("group_name"), 1).otherwise(col("wave"))
    )


def plan_steps(plan: DataFrame) -> DataFrame:
    """Explode the plan into numbered steps per server, dropping steps with a null target.

    Each group is switched once, in ``wave`` 0, and then has one server terminated per wave. A step
    must wait until the group reports ``awaits_config`` and the volume ``awaits_volume`` is detached
    (``detached`` is true if it already is). A step with ``blocked_by`` set must not run: either it
    is ``superseded`` by another server's configuration, or no replacement server would launch.
    """
    step_structs = (
        struct(
            lit(step_no).alias("step_no"),
            lit(action).alias("action"),
            col(target).alias("target"),
            (col(argument) if argument else lit(None).cast("string")).alias("argument"),
        )
        for step_no, (action, (target, argument)) in enumerate(STEPS.items(), start=1)
    )
    action = col("action")
    is_switch_step = action.isin("create_config", "switch_group")
    is_termination = action == "terminate"
    is_group_step = is_switch_step | (action == "retire_config")
    blocked_by = (
        when(coalesce("new_config", "group_config").isNull(), "no_config")
        .when(~col("group_exists"), "no_group")
        .when(is_group_step & (col("instance_id") != col("proposer")), "superseded")
    )
    return (
        join_skewed_to_summary(
            _with_wave(plan), select_group_configs(plan), _GROUP_KEYS, "left"
        )
        .select("*", inline(array(*step_structs)))
        .filter(col("target").isNotNull())
        .select(
            "instance_id",
            "group_name",
            when(is_group_step, 0).otherwise(col("wave")).alias("wave"),
            "step_no",
            *_ACTION_KEYS,
            when(~is_switch_step, col("group_config")).alias("awaits_config"),
            when(is_termination, col("volume_id")).alias("awaits_volume"),
            when(~is_group_step, col("detached")).alias("detached"),
            blocked_by.alias("blocked_by"),
        )
    )


def run_rollout(
    fleet: DataFrame,
    manifests: Manifests,
    images: DataFrame,
    groups: DataFrame,
    volumes: DataFrame,
    output_dir: str,
) -> RolloutResult:
    """Plan the rollout for the whole fleet and publish the steps not published by earlier runs.

    Each run separately writes its blocked steps, unreadable manifests and servers with no target
    image. Those servers are in the ``drift=unknown`` partition of the ``servers`` table.
    """
    servers = overwrite_parquet(
        with_image_drift(fleet, manifests), f"{output_dir}/servers", ["drift"]
    )
    stale_servers = servers.filter(col("drift") == STALE)
    plan = overwrite_parquet(
        plan_rollout(stale_servers, images, groups, volumes), f"{output_dir}/plan"
    )
    planned_steps = plan_steps(plan)
    is_unblocked = col("blocked_by").isNull()
    unblocked_steps = planned_steps.filter(is_unblocked).drop("blocked_by")
    writes = [
        lambda: append_new(unblocked_steps, f"{output_dir}/steps", _ACTION_KEYS),
        lambda: overwrite_parquet(
            planned_steps.filter(~is_unblocked), f"{output_dir}/blocked_steps"
        ),
        lambda: overwrite_parquet(
            manifests.unreadable(), f"{output_dir}/unreadable_manifests"
        ),
    ]
    steps, blocked_steps, unreadable = run_concurrently(fleet.sparkSession, writes)
    return RolloutResult(
        plan, steps, blocked_steps, servers.filter(col("drift") == UNKNOWN), unreadable
    )


def assign_rollout_waves(fleet: DataFrame, manifests: Manifests) -> DataFrame:
    """Assign each group's stale servers to waves, one server per wave, oldest first."""
    stale_servers = find_stale_servers(fleet, manifests).select(
        *_GROUP_KEYS, "launched_at", "instance_id"
    )
    return _with_wave(stale_servers).select(
        "instance_id", "region", "group_name", "wave"
    )


def merge_launch_configs(
    groups: DataFrame,
    fleet: DataFrame,
    manifests: Manifests,
    images: DataFrame,
    folder: str,
) -> DataFrame:
    """Upsert the scaling groups' new launch configurations and verify them by reading back.

    The table stores each group's latest inventory record plus ``switched_to``, its new
    configuration, which stays set only while a stale server requires it. Only new or changed rows
    are written. ``changed`` is true if the resulting configuration differs from the inventory.
    """
    schema = f"{groups.schema.toDDL()}, switched_to string"
    table = UpsertTable(groups.sparkSession, folder, schema, _GROUP_KEYS)
    current_config = col("launch_config")
    switched_to = col("switched_to")
    target_configs = select_group_configs(
        _with_new_config(find_stale_servers(fleet, manifests), images)
    )
    desired = groups.distinct().join(target_configs, _GROUP_KEYS, "left")
    desired = desired.select(
        *groups.columns, nullif("group_config", current_config).alias("switched_to")
    )
    desired = materialize(desired, "wanted-groups")
    table.merge(desired.subtract(table.read()))

    stored = table.read().join(desired, _GROUP_KEYS, "left_semi")
    if mismatch_count := desired.subtract(stored.select(desired.columns)).count():
        raise RuntimeError(
            f"{mismatch_count} scaling groups in {folder} have not switched"
        )
    return stored.select(
        *_GROUP_KEYS,
        coalesce(switched_to, current_config).alias("launch_config"),
        switched_to.isNotNull().alias("changed"),
    )
