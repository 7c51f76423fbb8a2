"""Derive stack downtime from the history of stop and start requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from stowline.functions.times import whole_seconds_between
from stowline.operators.ordered import NearestNonNull, OrderedGroups
from stowline.plans.backup.policy import live_region
from stowline.plans.power.requests import (
    DB_JOIN_KEYS,
    REQUEST_ORDER,
    STOP,
    explode_listed_names,
)
from stowline.plans.runlog.runs import summarise_runs


def _get_power_events(requests: DataFrame) -> DataFrame:
    is_stop = (col("power_action") == STOP).alias("stops")
    return explode_listed_names(requests).select(*DB_JOIN_KEYS, *REQUEST_ORDER, is_stop)


def find_stopped_periods(requests: DataFrame) -> DataFrame:
    """Return each interval from the stop of a running stack to its next start.

    An interval is open-ended if no start follows. Requests need no deduplication, since a second
    consecutive stop or start is a no-op.
    """
    is_stop = col("stops")
    order_by = [*REQUEST_ORDER, "stops"]
    timeline = OrderedGroups.of(
        _get_power_events(requests), DB_JOIN_KEYS, order_by, slice_all=False
    ).scan(
        was_off=NearestNonNull(is_stop),
        started_at=NearestNonNull(when(~is_stop, col("requested_at")), later=True),
    )
    return timeline.rows.filter(is_stop & ~col("was_off").eqNullSafe(True)).select(
        *DB_JOIN_KEYS,
        col("request_id").alias("stop_request_id"),
        col("requested_at").alias("stopped_at"),
        "started_at",
        whole_seconds_between(col("requested_at"), col("started_at")).alias(
            "stopped_seconds"
        ),
    )


def find_runs_while_stopped(
    run_log: DataFrame, stacks: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return backup runs whose stack's latest request, as of the run's start, was a stop.

    The as-of lookup unions runs and requests into one timeline per stack and forward-fills the
    latest request. A range join would pair every run with every earlier request.
    """
    stack_regions = stacks.select("instance_nm", live_region().alias("region"))
    run_events = (
        summarise_runs(run_log)
        .join(stack_regions, "instance_nm")
        .select(
            "instance_nm",
            "region",
            col("started_at").alias("at"),
            lit(True).alias("is_run"),
            col("run_id").alias("id"),
        )
    )
    power_events = _get_power_events(requests.distinct()).select(
        col("listed_name").alias("instance_nm"),
        "region",
        col("requested_at").alias("at"),
        lit(False).alias("is_run"),
        col("request_id").alias("id"),
        "stops",
    )
    events = power_events.unionByName(run_events, allowMissingColumns=True)
    timeline = OrderedGroups.of(
        events, ["instance_nm", "region"], ["at", "is_run", "id"]
    ).scan(request=NearestNonNull(when(~col("is_run"), struct("id", "at", "stops"))))
    return timeline.rows.filter(col("is_run") & col("request.stops")).select(
        col("id").alias("run_id"),
        "instance_nm",
        col("at").alias("run_started_at"),
        col("request.id").alias("stop_request_id"),
        col("request.at").alias("stopped_at"),
    )
