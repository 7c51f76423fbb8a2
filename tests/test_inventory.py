"""Tests for building inventories from listings and snapshot observations, and for both tag filters."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stowline.operators.filters import filter_by_tag_key_and_value, filter_by_tag_pair
from stowline.plans.inventory.listings import SnapshotInventory, combine_volume_listings
from stowline.sources.tables import read_table
from tests.support import (
    assert_rows,
    remove_success_markers,
    collect_sorted_rows,
    table,
)

PAGE = json.dumps(
    {
        "Volumes": [
            {
                "VolumeId": "v1",
                "State": "in-use",
                "Size": 8,
                "Tags": [{"Key": "a", "Value": None}],
            },
            {"VolumeId": "v2", "Tags": []},
            {"VolumeId": "v3"},
        ],
        "NextToken": "2",
    },
    indent=2,
)


def write_pages(directory, *pages):
    directory.mkdir()
    for page_number, page in enumerate(pages):
        (directory / f"page-{page_number}.json").write_text(page)
    return str(directory)


def test_listings_are_unioned_without_deduplication(spark, tmp_path):
    listing_dirs = {
        "east": write_pages(tmp_path / "east", PAGE, PAGE),
        "west": write_pages(tmp_path / "west", PAGE, '{"Volumes": []}'),
    }
    page_rows = [
        ("v1", "in-use", 8, (("a", None),)),
        ("v2", None, None, ()),
        ("v3", None, None, None),
    ]
    assert_rows(
        combine_volume_listings(spark, listing_dirs, str(tmp_path / "volumes")),
        [(region, *row) for region in ("east", "east", "west") for row in page_rows],
    )


# The malformed pages are synthetic test data.
MALFORMED_PAGES = {
    "cut off": PAGE[:-30],
    "not JSON": "<html>",
    "empty": "",
    "no list": '{"Error": "throttled"}',
    "two documents": PAGE * 2,
    "wrong type": PAGE.replace('"Tags": []', '"Tags": 1'),
}


@pytest.mark.parametrize("broken", MALFORMED_PAGES.values(), ids=MALFORMED_PAGES)
def test_malformed_page_fails_job_and_preserves_previous_inventory(
    spark, tmp_path, broken
):
    output_dir = str(tmp_path / "volumes")
    combine_volume_listings(
        spark, {"east": write_pages(tmp_path / "before", PAGE)}, output_dir
    )
    listing_dir = write_pages(tmp_path / "now", PAGE, broken)
    with pytest.raises(Exception, match=r"unreadable volume listing: .*page-1\.json"):
        combine_volume_listings(spark, {"east": listing_dir}, output_dir)
    assert spark.read.parquet(output_dir).count() == 3


def test_late_arriving_observation_does_not_restore_deleted_snapshot(spark, tmp_path):
    for hour, state in [(9, "deleting"), (8, "completed")]:
        observation = {
            "snapshot_id": "s",
            "state": state,
            "seen_at": datetime(2024, 3, 1, hour),
        }
        SnapshotInventory(spark, str(tmp_path)).merge(
            table(spark, "snapshots", observation)
        )
    assert_rows(SnapshotInventory(spark, str(tmp_path)).live(), [])


def test_merge_handles_overlapping_replayed_and_uncommitted_batches(
    spark, awkward_dir, tmp_path
):
    observations_df = read_table(spark, awkward_dir, "snapshots")
    full_load = SnapshotInventory(spark, str(tmp_path / "once"))
    full_load.merge(observations_df)

    incremental = SnapshotInventory(spark, str(tmp_path / "batches"))
    hour = F.hour("seen_at")
    for batch_filter in (hour >= 2, hour.between(1, 2), hour >= 2, hour < 1):
        incremental.merge(observations_df.filter(batch_filter))
    remove_success_markers(tmp_path / "batches", "*/batch=3")
    assert collect_sorted_rows(incremental.live()) != collect_sorted_rows(
        full_load.live()
    )
    incremental.merge(observations_df.filter(hour < 1))
    assert collect_sorted_rows(incremental.live()) == collect_sorted_rows(
        full_load.live()
    )
    remove_success_markers(tmp_path / "batches", "versions/batch=3")
    assert collect_sorted_rows(incremental.live()) == collect_sorted_rows(
        full_load.live()
    )


def test_only_key_and_value_filter_matches_across_different_tags(spark):
    groups_df = table(
        spark,
        "scaling_groups",
        {"group_name": "same", "tags": [("Name", "app")]},
        {"group_name": "crossed", "tags": [("Name", "other"), ("Origin", "app")]},
        {"group_name": "keyless", "tags": [("Origin", "app")]},
        {"group_name": "untagged"},
    )
    assert collect_sorted_rows(
        filter_by_tag_pair(groups_df, "Name", ["app"]), "group_name"
    ) == [("same",)]
    matched_df = filter_by_tag_key_and_value(groups_df, "Name", "a*p")
    assert collect_sorted_rows(matched_df, "group_name") == [("crossed",), ("same",)]
