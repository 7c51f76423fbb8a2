"""Reconstruct backup runs from log lines that may be duplicated, late or missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from stowline.operators.ordered import OrderedGroups, ExclusivePrefixSum
from stowline.operators.proximity import row_sequence_distance
from stowline.plans.backup.policy import notification_header, snapshot_name

INFO = "INFO"
WARNING = "WARNING"
ERROR = "ERROR"

# A digest is assembled from pages of 2^12 sequence numbers.
_PAGE_BITS = 12


def is_error() -> Column:
    """Return a null-safe predicate that matches ERROR lines."""
    return col("log_level").eqNullSafe(ERROR)


def _first_line_agg() -> Column:
    return F.min(struct("seq", "instance_nm", col("logged_at").alias("started_at")))


def summarise_runs(run_log: DataFrame) -> DataFrame:
    """Return one row per run, with a ``failed`` flag.

    ``instance_nm`` and ``started_at`` come from the run's first available line.
    """
    runs = run_log.groupBy("run_id").agg(
        _first_line_agg().alias("opening"), bool_or(is_error()).alias("failed")
    )
    return runs.select("run_id", "opening.instance_nm", "opening.started_at", "failed")


def build_run_digest(run_log: DataFrame) -> DataFrame:
    """Build each run's notification: a header, then its INFO messages in order, each on a new line.

    Lines are deduplicated, sorted and concatenated per page to distribute long runs across tasks.
    Only the concatenated pages are shuffled to one task, as the digest is a single output value.
    """
    is_info_message = (col("log_level") == INFO) & col("message").isNotNull()
    line = struct("seq", concat(lit("\n"), "message").alias("text"))
    lines = sort_array(collect_set(when(is_info_message, line)))
    pages = run_log.groupBy("run_id", shiftright("seq", _PAGE_BITS).alias("page")).agg(
        _first_line_agg().alias("opening"),
        size(lines).alias("message_count"),
        array_join(lines["text"], "").alias("text"),
    )
    sorted_pages = sort_array(collect_list(struct("page", "text")))
    runs = pages.groupBy("run_id").agg(
        F.min("opening").alias("opening"),
        F.sum("message_count").alias("message_count"),
        array_join(sorted_pages["text"], "").alias("text"),
    )
    started_at = col("started_at")
    digest = concat(notification_header(snapshot_name(started_at), started_at), "text")
    return runs.select("*", "opening.*").select(
        "run_id", "instance_nm", "message_count", digest.alias("digest")
    )


def build_failure_report(run_log: DataFrame) -> DataFrame:
    """Report each stack's run and failure counts, longest failure streak and last success."""
    failed = col("failed")
    runs = OrderedGroups.of(
        summarise_runs(run_log), ["instance_nm"], ["started_at", "run_id"]
    )
    # Gaps and islands: consecutive failures have the same number of preceding successful runs.
    streaks = (
        runs.scan(streak_no=ExclusivePrefixSum((~failed).cast("int")))
        .rows.groupBy("instance_nm", "streak_no")
        .agg(
            count("*").alias("runs"),
            count_if(failed).alias("failures"),
            F.max(when(~failed, col("started_at"))).alias("clean_start"),
        )
    )
    return streaks.groupBy("instance_nm").agg(
        F.sum("runs").alias("run_count"),
        F.sum("failures").alias("failed_count"),
        F.max("failures").alias("longest_failure_streak"),
        F.max("clean_start").alias("last_clean_start"),
    )


def compute_log_level_distances(
    run_log: DataFrame, first: str, second: str
) -> DataFrame:
    """Compute line distances between two log levels for each stack, across all its runs."""
    order_cols = ["logged_at", "run_id", "seq"]
    lines = run_log.select("instance_nm", *order_cols, "log_level").distinct()
    return row_sequence_distance(
        lines, ["instance_nm"], order_cols, "log_level", first, second
    )
