"""Streaming results match the batch query regardless of order, batch boundaries and restarts."""

from __future__ import annotations

import os
import random
import re
import shutil
import time
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from stowline.sources.stored import BatchStore
from stowline.sources.tables import stream_table
from stowline.streaming import sql
from stowline.streaming.job import STATE_STORE_SETTINGS
from stowline.streaming.power import PowerState
from stowline.streaming.runs import RunProgress
from stowline.streaming.snapshots import (
    CopyLag,
    CopyOrders,
    HourlyCounts,
    StalledSnapshots,
)
from stowline.streaming.words import DistanceCounts
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    session_settings,
    table,
)

JOBS = {
    CopyOrders: sql.STREAM_SNAPSHOT_COPY_ORDERS,
    StalledSnapshots: sql.STREAM_STALLED_SNAPSHOTS,
    HourlyCounts: sql.STREAM_SNAPSHOT_HOURLY_COUNTS,
    CopyLag: sql.STREAM_COPY_LAG,
    RunProgress: sql.STREAM_RUN_PROGRESS,
    PowerState: sql.STREAM_POWER_STATE,
    DistanceCounts: sql.STREAM_WORD_DISTANCE_COUNTS,
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.parametrize("job", JOBS)
def test_matches_batch_result_with_out_of_order_rows_backfills_and_crashes(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    rows = pq.read_table(f"{awkward_dir}/{job.input_table}.parquet")
    shuffled_indices = random.Random(1).sample(range(len(rows)), len(rows))
    input_dir = tmp_path / f"{job.input_table}.parquet"
    input_dir.mkdir()
    shutil.copy(f"{awkward_dir}/stacks.parquet", tmp_path)

    def write_and_process(file_index, input_rows):
        path = input_dir / f"part-{file_index}.parquet"
        pq.write_table(input_rows, path)
        # Simulate a backfill: each file's mtime is a year earlier than the previous file's.
        os.utime(path, (time.time() - file_index * 365 * 86_400,) * 2)
        return job.on_tables(spark, str(tmp_path), str(tmp_path / "job")).catch_up()

    original_write = BatchStore.write

    def crash_after_writing(self, batch_df, batch_id):
        original_write(self, batch_df, batch_id)
        raise InterruptedError("stopped between storing a batch and committing it")

    write_and_process(0, rows.take(shuffled_indices[0::3]))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(BatchStore, "write", crash_after_writing)
        write_and_process(1, rows.take(shuffled_indices[1::3]))
    write_and_process(2, rows.slice(0, 0))
    write_and_process(3, rows.take(shuffled_indices[2::3]))
    # Delete the last commit log entry to replay a micro-batch already written to every table.
    for commit_file in (tmp_path / "job" / "checkpoint" / "commits").glob("*3*"):
        commit_file.unlink()
    result_df = write_and_process(4, rows.slice(0, 0))
    assert_matches_sql(result_df, awkward_dir, JOBS[job])


def test_deduplicates_rows_across_micro_batches_in_one_run(spark, tmp_path):
    log_line = table(
        spark, "run_log", {"run_id": 1, "seq": 1, "log_level": "ERROR"}
    ).toArrow()
    (tmp_path / "run_log.parquet").mkdir()
    for file_index in range(4):
        pq.write_table(
            log_line, tmp_path / "run_log.parquet" / f"part-{file_index}.parquet"
        )
    one_file_per_batch_df = stream_table(spark, str(tmp_path), "run_log", batch_bytes=1)
    job = RunProgress(one_file_per_batch_df, str(tmp_path / "job"))
    assert collect_sorted_rows(
        job.catch_up(), "line_count", "error_count", "has_gaps"
    ) == [(1, 1, False)]
    assert job.table.last_batch() == 3


@pytest.mark.parametrize("clock_step_ms", [0, -1000])
def test_counts_are_correct_with_non_increasing_batch_timestamps(
    spark, tmp_path, monkeypatch, clock_step_ms
):
    event = {"snapshot_id": "s1", "kind": "db", "state": "available"}
    input_rows = table(
        spark, "snapshots", event, created_at=datetime(2024, 3, 9)
    ).toArrow()
    (tmp_path / "snapshots.parquet").mkdir()

    def write_and_process(file_index):
        pq.write_table(
            input_rows, tmp_path / "snapshots.parquet" / f"part-{file_index}.parquet"
        )
        return HourlyCounts.on_tables(
            spark, str(tmp_path), str(tmp_path / "job")
        ).catch_up()

    # Fail the second micro-batch's write after planning, then edit its offset log timestamp.
    write_and_process(0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchStore, "write", None)
        write_and_process(1)
    log_dir = tmp_path / "job" / "checkpoint" / "offsets"
    pattern = r'(?<="batchTimestampMs":)\d+'
    first_ms = int(re.search(pattern, (log_dir / "0").read_text())[0])
    (log_dir / "1").write_text(
        re.sub(pattern, str(first_ms + clock_step_ms), (log_dir / "1").read_text())
    )
    for checksum in log_dir.glob("*1*.crc"):
        checksum.unlink()
    assert collect_sorted_rows(
        write_and_process(1), "started_count", "ready_count", "failed_count"
    ) == [(1, 1, 0)]


def test_partitions_events_by_snapshot_to_avoid_hourly_skew(spark, tmp_path):
    states = ("creating", "available", "failed")
    events = [
        {"snapshot_id": f"s{n}", "state": state} for n in range(40) for state in states
    ]
    input_df = table(
        spark, "snapshots", *events, kind="db", created_at=datetime(2024, 3, 9)
    )
    pq.write_table(input_df.toArrow(), tmp_path / "snapshots.parquet")
    assignments = []

    class PartitionRecordingJob(HourlyCounts):
        def store(self, batch_df, batch_id):
            assignments.extend(
                collect_sorted_rows(batch_df, "snapshot_id", spark_partition_id())
            )

    PartitionRecordingJob.on_tables(
        spark, str(tmp_path), str(tmp_path / "job")
    ).catch_up()
    assert (len(assignments), len(set(assignments))) == (3 * 40, 40)
    assert {partition for _, partition in assignments} == {0, 1}


def test_hourly_counts_handle_nulls_duplicates_and_late_events(spark, tmp_path):
    hour = datetime(2024, 3, 9, 1)
    next_hour = datetime(2024, 3, 9, 2)
    early_events = [
        {"snapshot_id": "both", "state": "available"},
        {"snapshot_id": None, "state": "available"},
        {"snapshot_id": "", "state": None},
        {"snapshot_id": "undated", "state": "failed", "created_at": None},
        {"snapshot_id": "unplaced", "state": "error", "region": None, "kind": None},
    ]
    late_events = [
        {"snapshot_id": "both", "state": "failed"},
        {"snapshot_id": "both", "state": "creating", "created_at": next_hour},
    ]
    (tmp_path / "snapshots.parquet").mkdir()
    for file_index, events in enumerate([early_events * 2, late_events + early_events]):
        input_df = table(
            spark, "snapshots", *events, region="east", kind="db", created_at=hour
        )
        pq.write_table(
            input_df.toArrow(),
            tmp_path / "snapshots.parquet" / f"part-{file_index}.parquet",
        )
        counts_df = HourlyCounts.on_tables(
            spark, str(tmp_path), str(tmp_path / "job")
        ).catch_up()
    assert_rows(
        counts_df,
        [
            (hour, "east", "db", 3, 2, 1),
            (hour, None, None, 1, 0, 1),
            (next_hour, "east", "db", 1, 0, 0),
        ],
    )


def test_matches_copies_to_sources_without_earlier_micro_batches(spark, tmp_path):
    (tmp_path / "snapshots.parquet").mkdir()
    batches = [
        [("s1", None, 10), ("c2", "s2", 30)],
        [("c1", "s1", 20), ("s2", None, 25)],
    ]
    for file_index, batch in enumerate([*batches, [("s1", None, 5)]]):
        events = [
            {
                "snapshot_id": snapshot_id,
                "source_snapshot_id": source_id,
                "seen_at": datetime(2024, 3, 9, second=second),
            }
            for snapshot_id, source_id, second in batch
        ]
        rows = table(
            spark, "snapshots", *events, kind="db", state="available"
        ).toArrow()
        pq.write_table(
            rows, tmp_path / "snapshots.parquet" / f"part-{file_index}.parquet"
        )
        result_df = CopyLag.on_tables(
            spark, str(tmp_path), str(tmp_path / "job")
        ).catch_up()
        shutil.rmtree(tmp_path / "job" / "finished")
    lags = collect_sorted_rows(result_df, "copy_id", "source_id", "lag_seconds")
    assert lags == [("c1", "s1", 15), ("c2", "s2", 5)]


def test_rejects_existing_tables_without_checkpoint(spark, awkward_dir, tmp_path):
    (tmp_path / "table").mkdir()
    with pytest.raises(FileExistsError, match="no checkpoint"):
        PowerState.on_tables(spark, awkward_dir, str(tmp_path)).start()


def test_alert_fires_as_event_time_advances_and_is_retracted_by_late_event(
    spark, tmp_path
):
    input_dir = tmp_path / "snapshots.parquet"
    input_dir.mkdir()
    job = StalledSnapshots.on_tables(spark, str(tmp_path), str(tmp_path / "job"))
    query = job.start("100 milliseconds")

    def ingest_and_get_alerts(snapshot_id, minute, state):
        event = {
            "snapshot_id": snapshot_id,
            "seen_at": datetime(2024, 3, 10, 2, minute),
        }
        input_df = table(spark, "snapshots", event, kind="db", state=state)
        pq.write_table(input_df.toArrow(), tmp_path / "arrival")
        (tmp_path / "arrival").rename(input_dir / f"{snapshot_id}-{minute}.parquet")
        query.processAllAvailable()
        return collect_sorted_rows(job.result(), "snapshot_id")

    try:
        assert ingest_and_get_alerts("slow", 0, "creating") == []
        assert ingest_and_get_alerts("other", 30, "available") == []
        assert ingest_and_get_alerts("other", 31, "available") == [("slow",)]
        assert ingest_and_get_alerts("slow", 45, "available") == [("slow",)]
        assert ingest_and_get_alerts("slow", 30, "available") == []
        assert ingest_and_get_alerts("late", 0, "failed") == [("late",)]
    finally:
        query.stop()
    assert (
        "rocksdbCommitFlushLatency"
        in query.lastProgress.stateOperators[0].customMetrics
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)
