"""Tests for the stop and start jobs on synthetic requests, including reruns."""

from __future__ import annotations

from datetime import datetime

import pytest

from stowline.operators import ordered
from stowline.plans.power.actions import merge_power_state, run_power_requests
from stowline.plans.power.history import find_stopped_periods
from tests.support import assert_rows, get_final_plan, collect_sorted_rows, table

REGION = "us-east-1"


def request(request_id, action, names="app", hour=0):
    return {
        "request_id": request_id,
        "requested_at": datetime(2024, 3, 1, hour),
        "power_action": action,
        "instance_list": names,
    }


@pytest.fixture
def tables(spark):
    groups_df = table(
        spark,
        "scaling_groups",
        {"group_name": "asg", "tags": [("INSTANCE_GROUP", "web"), ("Name", "app")]},
        {"group_name": "crossed", "tags": [("INSTANCE_GROUP", "app"), ("Name", "web")]},
        region=REGION,
        desired_capacity=3,
    )
    databases_df = table(
        spark,
        "db_instances",
        {"db_instance_id": "app", "status": "available"},
        {"db_instance_id": "busy", "status": "modifying"},
        region=REGION,
    )

    def make_tables(*records):
        requests_df = table(
            spark, "power_requests", *records, region=REGION, instance_group="web"
        )
        return requests_df, groups_df, databases_df

    return make_tables


def test_requests_are_processed_once_and_invalid_requests_are_rejected(
    tables, tmp_path
):
    stop = request(1, "stop", "app,busy,app")
    run_power_requests(*tables(stop), str(tmp_path))
    new_requests = [
        request(2, "start", "x, app"),
        request(3, "STOP"),
        request(4, "stop", None),
    ]
    run = run_power_requests(
        *tables(stop, stop, *new_requests, request(5, None)), str(tmp_path)
    )

    assert collect_sorted_rows(
        run.actions, "resource_id", "decision", "desired_capacity", "status"
    ) == [
        ("app", "stop", None, "available"),
        ("asg", "stop", 0, None),
        ("busy", "ignore", None, "modifying"),
    ]
    assert collect_sorted_rows(run.rejected_requests, "request_id", "reason") == [
        (3, "unknown_action"),
        (4, "no_names"),
        (5, "unknown_action"),
    ]


def test_replayed_and_older_requests_do_not_change_stored_state(tables, tmp_path):
    def merge(*records):
        state_df = merge_power_state(*tables(*records), str(tmp_path))
        return collect_sorted_rows(
            state_df, "resource_id", "last_request_id", "desired_capacity", "status"
        )

    unchanged = [("busy", None, None, "modifying"), ("crossed", None, 3, None)]
    stop = request(1, "stop", hour=5)
    stopped = [("app", 1, None, "stopped"), ("asg", 1, 0, None), *unchanged]
    assert (
        merge(stop)
        == merge(stop)
        == merge(request(2, "start", hour=4))
        == merge()
        == stopped
    )
    started = [("app", 3, None, "available"), ("asg", 3, 1, None), *unchanged]
    assert merge(request(3, "start", hour=5)) == started


def test_stored_state_reflects_latest_listing(spark, tables, tmp_path):
    merge_power_state(*tables(request(1, "stop", "app,busy")), str(tmp_path))
    empty_requests_df, groups_df, _ = tables()
    updated_db = {"db_instance_id": "busy", "status": "available"}
    databases_df = table(spark, "db_instances", updated_db, region=REGION)
    state_df = merge_power_state(
        empty_requests_df, groups_df.filter("false"), databases_df, str(tmp_path)
    )
    assert collect_sorted_rows(state_df) == [("db", REGION, "busy", 1, None, "stopped")]


def test_stopped_periods_use_one_shuffle_and_one_sort_without_skew(tables, monkeypatch):
    materialized_dfs = []
    original_materialize = ordered.materialize

    def materialize_spy(df, purpose):
        materialized_dfs.append(original_materialize(df, purpose))
        return materialized_dfs[-1]

    monkeypatch.setattr(ordered, "materialize", materialize_spy)
    requests_df, _, _ = tables(
        *(request(n, "stop", f"app-{n % 40}") for n in range(120))
    )
    plan = get_final_plan(find_stopped_periods(requests_df))
    assert all(sliced_df.isEmpty() for sliced_df in materialized_dfs)
    assert (plan.count("Exchange"), plan.count("Sort")) == (1, 1)


@pytest.mark.parametrize("copies", [1, 30])
@pytest.mark.parametrize("other_names", [0, 500])
def test_stopped_periods_handle_duplicates_ties_and_nulls(
    spark, many_partitions, copies, other_names
):
    records = [
        request(1, "start", hour=0),
        request(2, "stop", "app,,app, app", hour=1),
        request(3, "stop", hour=2),
        request(4, "start", hour=3),
        request(5, "stop", hour=3),
        request(6, "start", hour=3),
        request(7, "stop", hour=4),
        *(request(8, action, hour=5) for action in ("START", None)),
        *(request(9, "start", names, hour=5) for names in ("", None)),
        {**request(10, "stop"), "region": None},
        {**request(11, "start", hour=1), "region": None},
        {**request(None, "stop", "undated"), "requested_at": None},
        request(12, "start", "undated", hour=1),
        # Adding many other names keeps each name's share of requests below the slicing threshold.
        request(13, "start", ",".join(f"other-{n}" for n in range(other_names))),
    ]
    periods_df = find_stopped_periods(
        table(spark, "power_requests", *records * copies, region=REGION)
    )
    assert_rows(
        periods_df.drop("stopped_at"),
        [
            (REGION, "app", 2, datetime(2024, 3, 1, 3), 7200),
            (REGION, "app", 5, datetime(2024, 3, 1, 3), 0),
            (REGION, "app", 7, None, None),
            (REGION, " app", 2, None, None),
            (None, "app", 10, datetime(2024, 3, 1, 1), 3600),
            (REGION, "undated", None, datetime(2024, 3, 1, 1), None),
        ],
    )


def test_empty_requests_produce_no_stopped_periods(spark):
    assert_rows(find_stopped_periods(table(spark, "power_requests")), [])
