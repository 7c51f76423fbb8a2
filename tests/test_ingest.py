"""Tests for parsing raw log files into typed records. The log lines are synthetic."""

from __future__ import annotations

from datetime import datetime

from stowline.plans.runlog.ingest import load_log_files
from tests.support import assert_rows, session_settings


def test_multiline_records_span_input_splits_but_not_files(spark, tmp_path):
    prefix = "2024-03-10 02:30:00,007 - "
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 7000)
    trace = (
        " failed - twice\r\n"
        + "  in größe\n" * 40
        + "2024-02-30 00:00:00,000 - no such day\n"
    )
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a").write_bytes(
        f"{prefix}app - ERROR - {trace}\n".encode() * 2
    )
    (tmp_path / "logs" / "b").write_text(
        f"no record yet\n{prefix}app -  - \n{prefix}cut off"
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        records_df = load_log_files(
            spark, str(tmp_path / "logs"), str(tmp_path / "records")
        )
    single_line_rows = [
        (timestamp, "app", "", "", 1),
        (timestamp, "cut off", None, None, 1),
    ]
    assert_rows(
        records_df, [*single_line_rows, *[(timestamp, "app", "ERROR", trace, 43)] * 2]
    )
