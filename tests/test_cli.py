"""End-to-end tests for each CLI subcommand, from arguments to output files."""

from __future__ import annotations

import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from stowline.cli import main
from stowline.plans.backup import sql as backup_sql
from tests.support import assert_matches_sql, run_sql

ROWS = [
    (n, n % 2, datetime(2024, 1 + n % 2, 9, 23), "gone" if n == 3 else None)
    for n in range(4)
]


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_backup_for_a_given_day(run, awkward_dir, tmp_path):
    action_count = len(run_sql(awkward_dir, backup_sql.DAILY_BACKUP_RUN))
    assert f"{action_count} actions" in run(
        "backup", awkward_dir, tmp_path, "--run-day", "2024-03-10"
    )


@pytest.mark.parametrize(
    ("job", "written"),
    [
        (["create-snapshots"], ["create_actions"]),
        (["copy-snapshots"], ["copy_actions"]),
        (["power"], ["actions", "rejected_requests", "state/inventory"]),
        (
            ["rollout"],
            ["plan", "steps", "servers", "unreadable_manifests", "scaling_groups"],
        ),
        (["merge-sightings"], ["changes"]),
        (["stream", "distance-counts"], ["answers", "counts"]),
    ],
)
def test_jobs_on_data_dir_write_output_tables(run, awkward_dir, tmp_path, job, written):
    run(*job, awkward_dir, tmp_path)
    assert all(len(pq.read_table(tmp_path / name)) for name in written)


def test_jobs_on_json_files(run, tmp_path):
    document = {
        "Volumes": [{"VolumeId": "v1"}],
        "Accounts": [{"Regions": [{"RegionName": "r"}]}],
    }
    partition_dir = tmp_path / "in" / "manifest_id=1"
    partition_dir.mkdir(parents=True)
    (partition_dir / "a.json").write_text(json.dumps(document))
    run("combine-listings", tmp_path / "volumes", f"east={partition_dir}")
    assert pq.read_table(tmp_path / "volumes")["region"].to_pylist() == ["east"]
    run("flatten-manifests", tmp_path / "in", tmp_path / "flat")
    assert pq.read_table(tmp_path / "flat" / "entries")["region_name"].to_pylist() == [
        "r"
    ]


def test_report_prints_or_writes_query_results(spark, run, awkward_dir, tmp_path):
    assert "name_tag" in run("report", "group_tag_pair_filter", awkward_dir)
    target = tmp_path / "out"
    run(
        "report",
        "recovery_points",
        awkward_dir,
        "--run-day",
        "2024-03-10",
        "--target",
        target,
    )
    assert_matches_sql(
        spark.read.parquet(str(target)), awkward_dir, backup_sql.RECOVERY_POINTS
    )


def test_report_forwards_query_arguments(run, awkward_dir, tmp_path):
    query_args = "--arguments", '{"first": "x", "second": "x"}'
    run(
        "report",
        "document_word_distance",
        awkward_dir,
        *query_args,
        "--target",
        tmp_path / "out",
    )
    assert set(pq.read_table(tmp_path / "out")["min_distance"].to_pylist()) == {-1, 0}
