"""Tests for the rollout jobs on a synthetic fleet, including reruns."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from stowline.plans.rollout.drift import build_drift_report, find_stale_servers
from stowline.plans.rollout.manifests import Manifests, flatten_downloads
from stowline.plans.rollout.release import release_steps
from stowline.plans.rollout.replacement import merge_launch_configs, run_rollout
from stowline.plans.rollout.servers import extract_identity
from stowline.sources.stored import UpsertTable
from tests.support import assert_rows, collect_sorted_rows, table

REGION = "us-east-1"

# The account and the documents, both valid and truncated, are synthetic test data.
ACCOUNT = "000000000007"
REGION_ENTRIES = [
    {"RegionName": REGION, "LatestAmiId": image} for image in ("ami-old", "ami-new")
]
ACCOUNTS_JSON = json.dumps(
    {
        "Accounts": [
            {"AccountNumber": ACCOUNT, "AccountName": "shop", "Regions": REGION_ENTRIES}
        ]
    },
    indent=2,
)


def make_server_record(name, image="ami-old", region=REGION, group=None):
    return {
        "instance_id": f"i-{name}",
        "server_name": name,
        "image_id": image,
        "identity_doc": json.dumps({"accountId": ACCOUNT, "region": region}),
        "tags": [("aws:autoscaling:groupName", group)],
    }


@pytest.fixture
def inputs(spark):
    servers = [
        make_server_record("web", group="web-asg"),
        make_server_record("half", group="half-asg"),
        make_server_record("lone", group="deleted-asg"),
        make_server_record("fresh", image="ami-new"),
        make_server_record("far", region="eu-west-1"),
    ]
    manifests = {"manifest_id": 1, "body": ACCOUNTS_JSON}, {
        "manifest_id": 2,
        "body": ACCOUNTS_JSON[:-9],
    }
    groups = [
        {"group_name": "web-asg", "launch_config": "web-lc-v1"},
        {"group_name": "half-asg", "launch_config": "half-lc-v2"},
    ]
    volumes = [
        {"volume_id": name, "tags": [("AMI_AUTOMATE", "web")]} for name in ("v2", "v1")
    ]
    return {
        "fleet": extract_identity(table(spark, "servers", *servers)),
        "manifests": Manifests.from_table(table(spark, "image_manifests", *manifests)),
        "images": table(
            spark, "machine_images", {"image_id": "ami-new", "image_name": "v2"}
        ),
        "groups": table(spark, "scaling_groups", *groups, region=REGION),
        "volumes": table(spark, "disk_volumes", *volumes, region=REGION),
    }


def test_drift_report_uses_last_entry_and_marks_unlisted_region_unknown(inputs):
    report_df = build_drift_report(
        inputs["fleet"], inputs["manifests"], inputs["images"]
    )
    assert collect_sorted_rows(report_df, "instance_id", "account_name", "drift")[
        :3
    ] == [
        ("i-far", "shop", "unknown"),
        ("i-fresh", "shop", "current"),
        ("i-half", "shop", "stale"),
    ]


def test_rollout_orders_steps_and_is_idempotent(inputs, tmp_path):
    run_rollout(**inputs, output_dir=str(tmp_path))
    run = run_rollout(**inputs, output_dir=str(tmp_path))
    assert collect_sorted_rows(
        run.steps, "instance_id", "step_no", "action", "target", "argument"
    ) == [
        ("i-half", 1, "create_config", "half-lc-v2", "ami-new"),
        ("i-half", 2, "switch_group", "half-asg", "half-lc-v2"),
        ("i-half", 5, "terminate", "i-half", None),
        ("i-web", 1, "create_config", "web-lc-v2", "ami-new"),
        ("i-web", 2, "switch_group", "web-asg", "web-lc-v2"),
        ("i-web", 3, "retire_config", "web-lc-v1", "web-asg"),
        ("i-web", 4, "detach_volume", "v1", "i-web"),
        ("i-web", 5, "terminate", "i-web", None),
    ]
    assert collect_sorted_rows(
        run.blocked_steps, "instance_id", "step_no", "target", "blocked_by"
    ) == [
        ("i-lone", 1, "lone-lc-v2", "no_group"),
        ("i-lone", 2, "deleted-asg", "no_group"),
        ("i-lone", 5, "i-lone", "no_group"),
    ]
    assert collect_sorted_rows(run.unknown_servers, "instance_id") == [("i-far",)]
    assert collect_sorted_rows(run.unreadable_manifests) == [(2,)]


def test_late_arriving_group_is_switched_once(spark, inputs, tmp_path):
    servers = [
        {
            **make_server_record(name, group="web-asg"),
            "launched_at": datetime(2024, 1, day),
        }
        for name, day in (("web", 1), ("api", 2))
    ]
    inputs["fleet"] = extract_identity(table(spark, "servers", *servers))
    inputs_without_groups = {**inputs, "groups": inputs["groups"].filter("false")}
    assert (
        collect_sorted_rows(
            run_rollout(**inputs_without_groups, output_dir=str(tmp_path)).steps
        )
        == []
    )
    run = run_rollout(**inputs, output_dir=str(tmp_path))
    precondition_cols = "awaits_config", "awaits_volume", "detached"
    assert collect_sorted_rows(
        run.steps, "wave", "action", "target", *precondition_cols
    ) == [
        (0, "create_config", "api-lc-v2", None, None, None),
        (0, "retire_config", "web-lc-v1", "api-lc-v2", None, None),
        (0, "switch_group", "web-asg", None, None, None),
        (1, "detach_volume", "v1", "api-lc-v2", None, False),
        (1, "terminate", "i-web", "api-lc-v2", "v1", False),
        (2, "terminate", "i-api", "api-lc-v2", None, None),
    ]
    assert (
        collect_sorted_rows(run.blocked_steps, "instance_id", "blocked_by")
        == [("i-web", "superseded")] * 3
    )


def test_pending_steps_are_released_once_when_preconditions_are_met(
    spark, inputs, tmp_path
):
    stale_df = find_stale_servers(inputs["fleet"], inputs["manifests"]).filter(
        "instance_id = 'i-web'"
    )
    stale_df = spark.createDataFrame(stale_df.toArrow())

    def run_release(launch_config, volume_state):
        groups_df = inputs["groups"].withColumn("launch_config", lit(launch_config))
        volumes_df = inputs["volumes"].withColumn("state", lit(volume_state))
        run = release_steps(
            stale_df, inputs["images"], groups_df, volumes_df, str(tmp_path)
        )
        return collect_sorted_rows(run.released, "action", "target")

    retire_step = "retire_config", "web-lc-v1"
    assert run_release("web-lc-v1", "available") == []
    assert run_release("web-lc-v2", "in-use") == [retire_step]
    assert run_release("web-lc-v2", "Available") == [
        retire_step,
        ("terminate", "i-web"),
    ]


def test_merge_launch_configs_writes_nothing_on_rerun(spark, inputs, tmp_path):
    del inputs["volumes"]
    expected = [
        ("half-asg", REGION, "half-lc-v2", False),
        ("web-asg", REGION, "web-lc-v2", True),
    ]
    for _ in range(2):
        assert_rows(merge_launch_configs(**inputs, folder=str(tmp_path)), expected)
    changes_df = spark.read.parquet(str(tmp_path / "changes"))
    assert collect_sorted_rows(changes_df, "batch", "launch_config", "switched_to") == [
        (0, "half-lc-v2", None),
        (0, "web-lc-v1", "web-lc-v2"),
    ]


def test_stored_groups_reflect_latest_listing(spark, inputs, tmp_path):
    def merge_listing(**configs):
        records = (
            {"group_name": name, "launch_config": config}
            for name, config in configs.items()
        )
        inputs["groups"] = table(spark, "scaling_groups", *records, region=REGION)
        return merge_launch_configs(**inputs, folder=str(tmp_path))

    del inputs["volumes"]
    merge_listing(idle="one", removed="one")
    assert_rows(merge_listing(idle="two"), [("idle", REGION, "two", False)])


def test_merge_launch_configs_raises_if_switch_is_not_persisted(
    inputs, tmp_path, monkeypatch
):
    del inputs["volumes"]
    original_merge = UpsertTable.merge
    not_switched = "switched_to IS NULL"
    monkeypatch.setattr(
        UpsertTable,
        "merge",
        lambda self, df: original_merge(self, df.filter(not_switched)),
    )
    with pytest.raises(RuntimeError, match="1 scaling groups .* have not switched"):
        merge_launch_configs(**inputs, folder=str(tmp_path))


def test_malformed_array_elements_keep_positions_without_invalidating_manifest(spark):
    malformed = ["note", 7, [{"Regions": REGION_ENTRIES}], None]
    accounts = [
        *malformed,
        {"Regions": "none", "AccountNumber": "1"},
        {"Regions": ["x", REGION_ENTRIES[1]]},
    ]
    record = {"manifest_id": 1, "body": json.dumps({"Accounts": accounts})}
    manifests = Manifests.from_table(table(spark, "image_manifests", record))
    assert collect_sorted_rows(manifests.unreadable()) == []
    assert_rows(
        manifests.accounts().dropna(subset="account_number"), [(1, 4, "1", None, None)]
    )
    entries = collect_sorted_rows(
        manifests.entries(), "account_pos", "region_pos", "latest_image_id"
    )
    assert entries == [(5, 0, None), (5, 1, "ami-new")]


def test_unreadable_downloads_are_reported(spark, tmp_path, caplog):
    for manifest_id, body in enumerate([ACCOUNTS_JSON, ACCOUNTS_JSON[:-9], ""]):
        path = tmp_path / "down loads" / f"manifest_id={manifest_id}" / "images.json"
        path.parent.mkdir(parents=True)
        path.write_text(body)
    entries_df = flatten_downloads(
        spark, str(tmp_path / "down loads"), str(tmp_path / "out")
    )
    assert collect_sorted_rows(entries_df, "manifest_id", "region_pos") == [
        (0, 0),
        (0, 1),
    ]
    assert_rows(
        spark.read.parquet(str(tmp_path / "out" / "unreadable_manifests")), [(1,), (2,)]
    )
    assert "2 unreadable manifests" in caplog.text
