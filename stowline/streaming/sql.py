"""DuckDB reference queries that compute each streaming job's expected result from full tables."""

from stowline.plans.backup.sql import COMPLETED_DAILY_CTE, READY_PREDICATE
from stowline.plans.power.sql import LISTED_NAMES_CTE
from stowline.plans.proximity.sql import WORD_MIN_DISTANCE

STREAM_SNAPSHOT_COPY_ORDERS = f"""
WITH {COMPLETED_DAILY_CTE}
SELECT DISTINCT instance_nm, kind, snapshot_id, target_region, copy_key AS encryption_key
FROM daily WHERE region = live_region"""

STREAM_STALLED_SNAPSHOTS = f"""
SELECT snapshot_id, min(seen_at) AS first_seen, min(seen_at) FILTER ({READY_PREDICATE}) AS ready_at
FROM snapshots GROUP BY snapshot_id
HAVING coalesce(ready_at, (SELECT max(seen_at) FROM snapshots)) > first_seen + INTERVAL 30 MINUTE"""

STREAM_SNAPSHOT_HOURLY_COUNTS = f"""
SELECT date_trunc('hour', created_at) AS hour_start, region, kind,
    count(DISTINCT snapshot_id) AS started_count,
    count(DISTINCT snapshot_id) FILTER ({READY_PREDICATE}) AS ready_count,
    count(DISTINCT snapshot_id) FILTER (state IN ('failed', 'error')) AS failed_count
FROM snapshots WHERE created_at IS NOT NULL GROUP BY ALL"""

STREAM_COPY_LAG = f"""
WITH ready AS (SELECT * FROM snapshots WHERE {READY_PREDICATE})
SELECT c.snapshot_id AS copy_id, s.snapshot_id AS source_id,
    min(s.seen_at) AS source_ready_at, min(c.seen_at) AS copy_ready_at,
    CAST(floor((epoch_us(copy_ready_at) - epoch_us(source_ready_at)) / 1e6) AS BIGINT)
        AS lag_seconds
FROM ready c JOIN ready s ON s.snapshot_id = c.source_snapshot_id GROUP BY copy_id, source_id"""

STREAM_RUN_PROGRESS = """
SELECT run_id, first(instance_nm ORDER BY seq) AS instance_nm,
    min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at, count(*) AS line_count,
    count(*) FILTER (log_level = 'ERROR') AS error_count,
    list(seq ORDER BY seq) <> range(1, count(*) + 1) AS has_gaps,
    last(message ORDER BY seq) FILTER (message IS NOT NULL) AS last_message
FROM (SELECT DISTINCT * FROM run_log) GROUP BY run_id"""

STREAM_POWER_STATE = f"""
WITH {LISTED_NAMES_CTE}
SELECT region, listed_name, power_action, request_id, requested_at,
    count(*) OVER (PARTITION BY region, listed_name) AS request_count
FROM listed
QUALIFY row_number() OVER (
    PARTITION BY region, listed_name ORDER BY requested_at DESC, request_id DESC) = 1"""

STREAM_WORD_DISTANCE_COUNTS = f"""
SELECT distance, count(*) AS lookup_count, count(DISTINCT list_id) AS list_count
FROM ({WORD_MIN_DISTANCE}) GROUP BY distance"""
