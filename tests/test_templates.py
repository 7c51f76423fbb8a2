"""Tests for message template extraction, using logs generated from known templates."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime

from stowline.plans.runlog import queries
from stowline.plans.runlog.templates import (
    summarise_failure_causes,
    build_template_report,
)
from tests.support import assert_rows, run_sql, table

# The log messages are synthetic test data.
TEMPLATES = {
    "disk {id} saved as {id}": "disk <*> saved as <*>",
    "disk backup {id} skipped": "disk backup <*> skipped",
    "database backup {id} skipped": "database backup <*> skipped",
    "key {either} refused": "key <*> refused",
    "note by {name} for {name} today": "note by <*> for <*> today",
    "handed from {rare} over to {rare} at night": "handed from <*> over to <*> at night",
    "run finished": "run finished",
    "run started": "run started",
    'connection lost\n  in "{name}", line 1\n\tin "{name}"': "connection lost",
}


class RandomTemplateParameters(random.Random):
    def __getitem__(self, kind):
        name = self.choice(["ana", "bo", "cy", "dee", "eli", "flo"])
        identifier = f"vol-{self.randrange(10**6)}"
        rare_token = "".join(self.choices("abcdefgh", k=8))
        optional_id = self.choice(["None", identifier])
        return {
            "name": name,
            "id": identifier,
            "rare": rare_token,
            "either": optional_id,
        }[kind]


def create_run_log_df(spark, *records):
    defaults = {"instance_nm": "app", "seq": 1, "logged_at": datetime(2024, 3, 9)}
    return table(spark, "run_log", *records, **defaults)


def test_known_templates_are_recovered_with_their_counts(spark, many_partitions):
    rng = RandomTemplateParameters(1)
    samples = rng.choices(list(TEMPLATES), k=1500)
    lines = [
        {"run_id": n, "message": text.format_map(rng)} for n, text in enumerate(samples)
    ]
    unseen_line = {
        "run_id": -1,
        "message": "out of space",
        "logged_at": datetime(2024, 3, 10),
    }
    run_log_df = create_run_log_df(
        spark, *lines, *lines[:50], unseen_line, {"run_id": -2}
    )
    report_df = build_template_report(run_log_df, date(2024, 3, 10)).select(
        "template", "line_count", "is_new"
    )
    expected = [
        (TEMPLATES[text], count, False) for text, count in Counter(samples).items()
    ]
    assert_rows(report_df, [*expected, ("out of space", 1, True)])


def test_groups_failed_runs_by_first_error(spark):
    lines = [
        {"run_id": 1, "seq": 2, "message": "key k1 refused"},
        {"run_id": 1, "seq": 3, "message": "giving up"},
        {"run_id": 2, "message": "key k2 refused", "instance_nm": "other"},
        {"run_id": 3, "message": None},
        {"run_id": 4, "message": "key k3 refused\n  at step 4\n  at step 5"},
        {"run_id": 5, "message": "key k4 refused\r\n\tat step 6"},
        {"run_id": 6, "message": "key k5 refused\n  access denied"},
    ]
    errors_df = create_run_log_df(
        spark, *({**line, "log_level": "ERROR"} for line in lines * 2)
    )
    causes_df = summarise_failure_causes(errors_df).drop("last_failed_at")
    key_errors = [("", 2, 2), ("at step <*>", 2, 1), ("access denied", 1, 1)]
    assert_rows(
        causes_df, [("", "", 1, 1), *(("key <*> refused", *row) for row in key_errors)]
    )


def test_line_and_failed_run_counts_match_source_totals(spark, data_dir):
    totals = run_sql(
        data_dir,
        """SELECT count(DISTINCT (run_id, seq)) FILTER (message IS NOT NULL) AS lines,
            count(DISTINCT run_id) FILTER (log_level = 'ERROR') AS failed_runs FROM run_log""",
    ).to_pylist()[0]
    templates = queries.run_message_templates(spark, data_dir).toPandas()
    assert templates.line_count.sum() == totals["lines"]
    assert len(templates) < 25
    causes = queries.backup_failure_causes(spark, data_dir).toPandas()
    assert causes.failed_runs.sum() == totals["failed_runs"]


def test_extracts_templates_from_long_messages_without_truncation(spark):
    filler = " again" * 50_000
    names = ["ana", "bo", "cy", "dee"]
    lines = (
        {"run_id": n, "message": f"dump{filler} by {name}"}
        for n, name in enumerate(names)
    )
    report_df = build_template_report(
        create_run_log_df(spark, *lines), date(2024, 3, 10)
    )
    assert_rows(
        report_df.select("template", "line_count"), [(f"dump{filler} by <*>", 4)]
    )
