"""DuckDB reference SQL for the stop/start queries, written for readability rather than speed."""

from stowline.plans.backup.sql import POLICY_CTE
from stowline.plans.runlog.sql import RUNS_CTE

LISTED_NAMES_CTE = """listed AS (
    SELECT DISTINCT * FROM (
        SELECT * EXCLUDE (instance_list), unnest(string_split(instance_list, ',')) AS listed_name
        FROM power_requests WHERE power_action IN ('stop', 'start'))
    WHERE listed_name <> '')"""

_MATCHES_CTE = f"""{LISTED_NAMES_CTE}, group_tags AS (
    SELECT group_name, region, unnest(tags, recursive := true) FROM scaling_groups
), matches AS (
    SELECT l.*, 'group' AS resource_type, n.group_name AS resource_id, NULL AS status
    FROM listed l
    JOIN group_tags n ON n.region = l.region AND n.tag_key = 'Name' AND n.tag_value = listed_name
    JOIN group_tags g ON g.region = n.region AND g.group_name = n.group_name
        AND g.tag_key = 'INSTANCE_GROUP' AND g.tag_value = instance_group
    UNION
    SELECT l.*, 'db', db_instance_id, status
    FROM listed l JOIN db_instances d ON d.region = l.region AND db_instance_id = listed_name)"""

STACK_STOP_START_RUN = f"""
WITH {_MATCHES_CTE}
SELECT DISTINCT request_id, resource_type, resource_id, region,
    CASE WHEN resource_type = 'group' THEN power_action
        WHEN power_action = 'stop' AND status = 'available' THEN 'stop'
        WHEN power_action = 'start' AND status = 'stopped' THEN 'start'
        ELSE 'ignore' END AS decision,
    CASE WHEN resource_type = 'group' THEN if(power_action = 'stop', 0, 1) END AS desired_capacity
FROM matches"""

POWER_STATE_MERGE = f"""
WITH {_MATCHES_CTE}, resources AS (
    SELECT 'group' AS resource_type, region, group_name AS resource_id, desired_capacity,
        NULL AS status
    FROM scaling_groups
    UNION SELECT 'db', region, db_instance_id, NULL, status FROM db_instances)
SELECT resource_type, region, resource_id, request_id AS last_request_id,
    CASE WHEN resource_type = 'group' AND request_id IS NOT NULL
        THEN if(power_action = 'stop', 0, 1) ELSE desired_capacity END AS desired_capacity,
    CASE WHEN r.status IN ('available', 'stopped') AND request_id IS NOT NULL
        THEN if(power_action = 'stop', 'stopped', 'available') ELSE r.status END AS status
FROM resources r LEFT JOIN matches USING (resource_type, region, resource_id)
QUALIFY row_number() OVER (
    PARTITION BY resource_type, region, resource_id
    ORDER BY requested_at DESC, request_id DESC) = 1"""

POWER_UNMATCHED_NAMES = f"""
WITH {_MATCHES_CTE}
SELECT region, listed_name, count(*) AS missed_requests, max(requested_at) AS last_missed_at
FROM listed ANTI JOIN matches USING (request_id, listed_name) GROUP BY ALL"""

STACK_POWER_CLUSTERS = f"""
WITH RECURSIVE {LISTED_NAMES_CTE}, members AS (
    SELECT request_id, instance_nm FROM listed JOIN stacks ON instance_nm = listed_name
), links AS (
    SELECT DISTINCT a.instance_nm AS here, b.instance_nm AS there
    FROM members a JOIN members b USING (request_id)
), reached (instance_nm, origin) AS (
    SELECT instance_nm, instance_nm FROM stacks
    UNION
    SELECT there, origin FROM reached JOIN links ON here = instance_nm WHERE origin < there)
SELECT instance_nm, min(origin) AS cluster_id,
    count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY instance_nm"""

POWER_STOPPED_PERIODS = f"""
WITH {LISTED_NAMES_CTE}, changes AS (
    SELECT * FROM listed
    QUALIFY power_action <> lag(power_action, 1, 'start') OVER (
        PARTITION BY region, listed_name ORDER BY requested_at, request_id))
SELECT region, listed_name, request_id AS stop_request_id, requested_at AS stopped_at,
    lead(requested_at) OVER (PARTITION BY region, listed_name ORDER BY requested_at, request_id)
        AS started_at,
    (epoch_us(started_at) - epoch_us(requested_at)) // 1000000 AS stopped_seconds
FROM changes QUALIFY power_action = 'stop'"""

BACKUP_RUNS_WHILE_STOPPED = f"""
WITH {LISTED_NAMES_CTE}, {POLICY_CTE}, {RUNS_CTE}
SELECT run_id, instance_nm, started_at AS run_started_at, request_id AS stop_request_id,
    requested_at AS stopped_at
FROM runs JOIN policy USING (instance_nm)
JOIN listed ON listed_name = instance_nm AND region = live_region AND requested_at <= started_at
QUALIFY power_action = 'stop'
    AND row_number() OVER (PARTITION BY run_id ORDER BY requested_at DESC, request_id DESC) = 1"""
