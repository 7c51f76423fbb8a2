"""Gate the two irreversible rollout steps until the inventory shows their preconditions are met."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit

from stowline.operators.joins import join_skewed_to_summary
from stowline.plans.rollout.replacement import plan_rollout, select_group_configs
from stowline.sources.parquet import overwrite_parquet
from stowline.sources.stored import append_new
from stowline.workspace import materialize

_GROUP_KEYS = ["group_name", "region"]
_STEP_KEYS = [*_GROUP_KEYS, "action", "target"]


@dataclass(frozen=True)
class Release:
    """Precondition status per stale server and per step, plus all steps released so far."""

    preconditions: DataFrame
    steps: DataFrame
    released: DataFrame


def release_steps(
    stale_servers: DataFrame,
    images: DataFrame,
    groups: DataFrame,
    volumes: DataFrame,
    output_dir: str,
) -> Release:
    """Idempotently publish the retirement and termination steps whose preconditions are met.

    A configuration is retired once the inventory shows its group using the new one. By then the
    inventory no longer contains the old one, so it is persisted in ``retirements``. A server is
    terminated once its group has switched and its volume, if any, is detached.
    """
    plan = materialize(plan_rollout(stale_servers, images, groups, volumes), "plan")
    target_configs = select_group_configs(plan)
    current_config = col("launch_config")
    has_switched = coalesce(current_config == col("group_config"), lit(False))
    servers = join_skewed_to_summary(
        plan, target_configs, _GROUP_KEYS, "left"
    ).withColumns(
        {"switched": has_switched, "detached": coalesce("detached", lit(True))}
    )

    configs = groups.select(*_GROUP_KEYS, current_config).distinct()
    old_configs = configs.join(target_configs, _GROUP_KEYS).filter(
        current_config != col("group_config")
    )
    old_configs = old_configs.select(
        *_GROUP_KEYS, current_config.alias("target"), "group_config"
    )
    retirements = (
        append_new(old_configs, f"{output_dir}/retirements", old_configs.columns)
        .join(configs, _GROUP_KEYS, "left")
        .groupBy(*_GROUP_KEYS, lit("retire_config").alias("action"), "target")
        .agg(bool_or(has_switched).alias("switched"), lit(True).alias("detached"))
    )
    terminate_cols = lit("terminate"), "instance_id"
    terminations = servers.select(*_GROUP_KEYS, *terminate_cols, "switched", "detached")
    steps = overwrite_parquet(
        retirements.union(terminations), f"{output_dir}/gated_steps"
    )

    is_safe = col("switched") & col("detached")
    released = append_new(
        steps.filter(is_safe).select(_STEP_KEYS),
        f"{output_dir}/released_steps",
        _STEP_KEYS,
    )
    precondition_cols = (
        "switched",
        "volume_id",
        "detached",
        is_safe.alias("may_terminate"),
    )
    return Release(
        servers.select("instance_id", "region", *precondition_cols), steps, released
    )
