"""DuckDB reference queries for the run log reports, written for readability rather than speed."""

RUNS_CTE = """lines AS (SELECT DISTINCT * FROM run_log), runs AS (
    SELECT run_id, arg_min(instance_nm, seq) AS instance_nm, arg_min(logged_at, seq) AS started_at,
        count(*) FILTER (log_level = 'ERROR') > 0 AS failed
    FROM lines GROUP BY run_id)"""

BACKUP_RUN_DIGEST = f"""
WITH {RUNS_CTE}
SELECT r.run_id, r.instance_nm, count(message) AS message_count,
    concat('RDS and EBS manual snapshots via Lambda: ', r.instance_nm,
        strftime(started_at, '-save-%Y%m%d: %Y-%m-%d %H:%M:%S'),
        string_agg(chr(10) || message, '' ORDER BY seq)) AS digest
FROM runs r LEFT JOIN lines l ON l.run_id = r.run_id AND log_level = 'INFO'
GROUP BY r.run_id, r.instance_nm, started_at"""

BACKUP_RUN_FAILURES = f"""
WITH {RUNS_CTE}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY instance_nm ORDER BY started_at, run_id) AS n
    FROM runs
), streaks AS (
    SELECT *, n - max(if(failed, 0, n)) OVER (PARTITION BY instance_nm ORDER BY n) AS streak
    FROM numbered)
SELECT instance_nm, count(*) AS run_count, count(*) FILTER (failed) AS failed_count,
    max(streak) AS longest_failure_streak, max(started_at) FILTER (NOT failed) AS last_clean_start
FROM streaks GROUP BY instance_nm"""

LOG_SEQUENCE_DISTANCE = """
WITH positions AS (
    SELECT instance_nm, log_level,
        row_number() OVER (PARTITION BY instance_nm ORDER BY logged_at, run_id, seq) AS pos
    FROM (SELECT DISTINCT * FROM run_log)
), distances AS (
    SELECT instance_nm, min(abs(w.pos - e.pos)) AS smallest, abs(max(w.pos) - max(e.pos)) AS latest
    FROM positions w JOIN positions e USING (instance_nm)
    WHERE w.log_level = 'WARNING' AND e.log_level = 'ERROR' GROUP BY ALL)
SELECT instance_nm, count(*) AS sequence_length,
    coalesce(smallest, -1) AS min_distance, coalesce(latest, -1) AS last_distance
FROM positions LEFT JOIN distances USING (instance_nm) GROUP BY ALL"""
