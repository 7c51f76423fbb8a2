"""DuckDB reference queries for backups as of 2024-03-10, favouring readability over speed."""

READY_PREDICATE = "((kind = 'db' AND state = 'available') OR (kind = 'volume' AND state = 'completed'))"

POLICY_CTE = """policy AS (
    SELECT *,
        if(source_region = 'us-west-2', 'us-west-2', 'us-east-1') AS live_region,
        if(source_region = 'us-west-2', 'us-east-1', 'us-west-2') AS target_region,
        instance_nm || '-save-20240310' AS snapshot_name,
        CASE WHEN regexp_full_match(trim(retention_days, ' '), '[0-9]{1,4}')
            THEN CAST(trim(retention_days, ' ') AS INT) END AS retention,
        DATE '2024-03-10' - retention AS cutoff
    FROM stacks)"""

SNAPSHOT_NAMES_CTE = """borne AS (
    SELECT * EXCLUDE (instance_nm), db_snapshot_name AS name FROM snapshots WHERE kind = 'db'
    UNION ALL
    SELECT * EXCLUDE (instance_nm), unnest([t.tag_value FOR t IN tags]) FROM snapshots
    WHERE kind = 'volume' AND list_contains([t.tag_key FOR t IN tags], 'Name'))"""

COMPLETED_DAILY_CTE = f"""{POLICY_CTE}, {SNAPSHOT_NAMES_CTE}, daily AS (
    SELECT *, if(kind = 'db', db_key, volume_key) AS copy_key,
        CAST(try_strptime(right(name, 8), '%Y%m%d') AS DATE) AS day
    FROM policy JOIN borne ON name[:-9] = instance_nm || '-save-'
    WHERE {READY_PREDICATE} AND regexp_full_match(right(name, 8), '[0-9]{{8}}'))"""

_OWNERSHIP_CTE = """claims AS (
    SELECT p.instance_nm, cutoff, kind, region, snapshot_id, created_at, size_gib
    FROM policy p JOIN snapshots s ON s.instance_nm = p.instance_nm
    WHERE kind = 'db' AND snapshot_type = 'manual' AND region IN ('us-east-1', 'us-west-2')
    UNION ALL
    SELECT instance_nm, cutoff, kind, region, snapshot_id, created_at, size_gib
    FROM policy JOIN borne ON starts_with(name, instance_nm || '-save-')
    WHERE kind = 'volume' AND region IN ('us-east-1', 'us-west-2'))"""

_STACK_VOLUMES_CTE = """stack_volumes AS (
    SELECT DISTINCT instance_nm, volume_id
    FROM policy JOIN disk_volumes ON region = live_region
    WHERE list_contains([t.tag_key FOR t IN tags], 'SNAP_AUTOMATE')
        AND list_contains([t.tag_value FOR t IN tags], instance_nm))"""

_DUE_CTE = """due AS (
    SELECT * FROM (SELECT *, unnest(['db', 'volume']) AS kind FROM policy) p
    WHERE NOT EXISTS (
        SELECT 1 FROM borne b
        WHERE b.kind = p.kind AND b.region = p.live_region AND b.name = p.snapshot_name))"""

_CREATES_CTE = f"""{POLICY_CTE}, {SNAPSHOT_NAMES_CTE}, {_STACK_VOLUMES_CTE}, {_DUE_CTE}, creates AS (
    SELECT *, instance_nm AS resource_id FROM due WHERE kind = 'db'
    UNION ALL
    SELECT due.*, volume_id FROM due JOIN stack_volumes USING (instance_nm)
    WHERE kind = 'volume')"""

_ACTIONS_CTE = f"""{_CREATES_CTE}, {_OWNERSHIP_CTE}, actions AS (
    SELECT instance_nm, kind, 'create' AS action, live_region AS region, resource_id
    FROM creates WHERE retention IS NOT NULL
    UNION
    SELECT instance_nm, kind, 'copy', target_region, resource_id
    FROM creates WHERE retention IS NOT NULL
    UNION
    SELECT instance_nm, kind, 'delete', region, snapshot_id
    FROM claims SEMI JOIN due USING (instance_nm, kind) WHERE CAST(created_at AS DATE) < cutoff)"""

STACK_POLICY_CHECK = f"""
WITH {POLICY_CTE}
SELECT instance_nm, live_region, target_region,
    coalesce(source_region NOT IN ('us-east-1', 'us-west-2'), true) AS region_defaulted,
    snapshot_name, retention, cutoff,
    concat_ws(',',
        if(source_region IS NULL, 'source_region', NULL),
        if(retention_days IS NULL, 'retention_days', NULL),
        if(instance_group IS NULL, 'instance_group', NULL),
        if(env_level IS NULL, 'env_level', NULL),
        if(app_owner IS NULL, 'app_owner', NULL),
        if(db_key IS NULL, 'db_key', NULL),
        if(volume_key IS NULL, 'volume_key', NULL),
        if(topic IS NULL, 'topic', NULL)) AS missing_settings
FROM policy"""

BACKUP_RUN_STATUS = f"""
WITH {POLICY_CTE}, {SNAPSHOT_NAMES_CTE}, {_DUE_CTE}
SELECT *, if(db_due, 0, 2) + if(volume_due, 0, 2) AS status_code FROM (
    SELECT instance_nm,
        instance_nm IN (SELECT instance_nm FROM due WHERE kind = 'db') AS db_due,
        instance_nm IN (SELECT instance_nm FROM due WHERE kind = 'volume') AS volume_due
    FROM stacks)"""

DAILY_BACKUP_RUN = f"WITH {_ACTIONS_CTE} SELECT * FROM actions"

BACKUP_NOTIFICATIONS = f"""
WITH {_ACTIONS_CTE}, counted AS (
    SELECT instance_nm, kind,
        count(*) FILTER (action = 'create') || ' to create and copy, '
            || count(*) FILTER (action = 'delete') || ' to delete' AS counts
    FROM due LEFT JOIN actions USING (instance_nm, kind) GROUP BY ALL)
SELECT p.instance_nm, topic,
    if(d.kind IS NULL, 2, 0) + if(v.kind IS NULL, 2, 0) AS status_code,
    concat_ws(chr(10),
        'RDS and EBS manual snapshots via Lambda: ' || snapshot_name || ': 2024-03-10 00:00:00',
        coalesce('create RDS snap ' || snapshot_name || chr(10) || d.counts,
            'RDS snap ' || snapshot_name || ' already exists'),
        coalesce('create EBS snap ' || snapshot_name || chr(10) || v.counts,
            'EBS snap ' || snapshot_name || ' already exists')) AS notification
FROM policy p
LEFT JOIN counted d ON d.instance_nm = p.instance_nm AND d.kind = 'db'
LEFT JOIN counted v ON v.instance_nm = p.instance_nm AND v.kind = 'volume'
WHERE retention IS NOT NULL"""

BACKUP_NOTIFICATION_LINES = f"""
WITH {_CREATES_CTE}, lines AS (
    SELECT instance_nm, unnest([1, 2, 3]) AS seq, unnest([
        'RDS and EBS manual snapshots via Lambda: ' || snapshot_name || ': 2024-03-10 12:00:00',
        printf(if(db_due, 'create RDS snap %s', 'RDS snap %s already exists'), snapshot_name),
        printf(if(volume_due, 'create EBS snap %s', 'EBS snap %s already exists'), snapshot_name)
    ]) AS line
    FROM policy JOIN ({BACKUP_RUN_STATUS}) USING (instance_nm)
    UNION ALL
    SELECT instance_nm, 3 + row_number() OVER (PARTITION BY instance_nm ORDER BY resource_id),
        'EC2 volume ID is ' || resource_id
    FROM creates WHERE kind = 'volume')
SELECT instance_nm, seq, topic, line FROM lines JOIN policy USING (instance_nm)
WHERE retention IS NOT NULL"""

SNAPSHOT_CREATE_RUN = f"""
WITH {_CREATES_CTE}
SELECT instance_nm, kind, resource_id, live_region AS region, snapshot_name,
    if(kind = 'volume', 'snap of volume having tag SNAP_AUTOMATE=' || instance_nm, NULL)
        AS description
FROM creates"""

SNAPSHOT_TAG_STAMP = f"""
WITH {POLICY_CTE}, {_STACK_VOLUMES_CTE}, owned AS (
    SELECT v.instance_nm, snapshot_id, created_at, tags
    FROM stack_volumes v JOIN snapshots USING (volume_id)
    WHERE kind = 'volume' AND created_at IS NOT NULL)
SELECT instance_nm, snapshot_id,
    unnest(['INSTANCE_GROUP', 'ENV_LEVEL', 'APP_OWNER', 'Name']) AS tag_key,
    unnest([instance_group, env_level, app_owner,
        instance_nm || '-save-' || strftime(earliest, '%Y%m%d')]) AS tag_value
FROM (SELECT instance_nm, snapshot_id, min(created_at) AS earliest FROM owned GROUP BY ALL)
JOIN stacks USING (instance_nm)
UNION
SELECT instance_nm, snapshot_id, tag.tag_key, tag.tag_value
FROM (SELECT *, unnest(tags) AS tag FROM owned)
WHERE tag.tag_key NOT IN ('INSTANCE_GROUP', 'ENV_LEVEL', 'APP_OWNER', 'Name')"""

SNAPSHOT_COPY_PLAN = f"""
WITH {COMPLETED_DAILY_CTE}
SELECT DISTINCT instance_nm, kind, snapshot_id, target_region, copy_key AS encryption_key,
    if(kind = 'db', name, NULL) AS target_name,
    if(kind = 'volume', 'copy of ' || name || ' in ' || live_region, NULL) AS description,
    [
        struct_pack(tag_key := 'INSTANCE_GROUP', tag_value := instance_group),
        struct_pack(tag_key := 'ENV_LEVEL', tag_value := env_level),
        struct_pack(tag_key := 'APP_OWNER', tag_value := app_owner),
        struct_pack(tag_key := 'Name', tag_value := name)
    ][1:if(kind = 'db', 3, 4)] AS tags
FROM daily WHERE region = live_region AND name = snapshot_name"""

SNAPSHOT_COPY_CATCH_UP = f"""
WITH {COMPLETED_DAILY_CTE}
SELECT DISTINCT instance_nm, kind, snapshot_id, name AS snapshot_name, target_region,
    copy_key AS encryption_key
FROM daily d
WHERE region = live_region AND NOT EXISTS (
    SELECT 1 FROM snapshots c
    WHERE c.source_snapshot_id = d.snapshot_id AND c.region = d.target_region
        AND c.snapshot_id NOT IN (
            SELECT snapshot_id FROM snapshots WHERE state IN ('failed', 'error')))"""

COPY_POLICY_VIOLATIONS = f"""
WITH {COMPLETED_DAILY_CTE}, checks AS (
    SELECT instance_nm, kind, snapshot_id, encryption_key, tags,
        unnest(['encryption_key', 'INSTANCE_GROUP', 'ENV_LEVEL', 'APP_OWNER']) AS setting,
        unnest([copy_key, instance_group, env_level, app_owner]) AS expected
    FROM daily WHERE region = target_region)
SELECT instance_nm, kind, snapshot_id, setting, expected
FROM checks WHERE expected IS NOT NULL GROUP BY ALL
HAVING count(*) FILTER (if(setting = 'encryption_key', encryption_key = expected,
    len([t FOR t IN tags IF t.tag_key = setting AND t.tag_value = expected]) > 0)) = 0"""

_EXPIRED_BASE_QUERY = f"""
WITH {POLICY_CTE}, {SNAPSHOT_NAMES_CTE}, {_OWNERSHIP_CTE}
SELECT instance_nm, region, snapshot_id, min(CAST(created_at AS DATE)) AS created_on, cutoff
FROM claims WHERE CAST(created_at AS DATE) < cutoff"""

EXPIRED_DB_SNAPSHOTS = f"{_EXPIRED_BASE_QUERY} AND kind = 'db' GROUP BY ALL"

EXPIRED_VOLUME_SNAPSHOTS = f"{_EXPIRED_BASE_QUERY} AND kind = 'volume' GROUP BY ALL"

ORPHAN_SNAPSHOTS = f"""
WITH {POLICY_CTE}, {SNAPSHOT_NAMES_CTE}, {_OWNERSHIP_CTE}
SELECT snapshot_id, min(created_at) AS created_at, max(size_gib) AS size_gib
FROM snapshots ANTI JOIN claims USING (snapshot_id)
GROUP BY snapshot_id HAVING count(*) FILTER (snapshot_type = 'automated') = 0"""

PURGE_NAME_CONFLICTS = f"""
WITH {POLICY_CTE}, {SNAPSHOT_NAMES_CTE}, {_OWNERSHIP_CTE}
SELECT a.instance_nm AS stack_a, b.instance_nm AS stack_b,
    count(DISTINCT snapshot_id) AS shared_snapshots
FROM claims a JOIN claims b USING (snapshot_id, kind)
WHERE kind = 'volume' AND a.instance_nm < b.instance_nm GROUP BY ALL"""

RETENTION_COMPARISON = f"""
WITH {POLICY_CTE}, {SNAPSHOT_NAMES_CTE}, {_OWNERSHIP_CTE}, dated AS (
    SELECT instance_nm, snapshot_id, DATE '2024-03-10' - min(CAST(created_at AS DATE)) AS age,
        max(size_gib) AS size_gib
    FROM claims WHERE created_at IS NOT NULL GROUP BY instance_nm, snapshot_id)
SELECT instance_nm, candidate_days,
    count(*) FILTER (age > candidate_days) AS expired_count,
    CAST(coalesce(sum(size_gib) FILTER (age > candidate_days), 0) AS BIGINT) AS expired_gib,
    count(*) FILTER (age <= candidate_days) AS kept_count
FROM (SELECT instance_nm, unnest([1, 3, 7, 14, 30]) AS candidate_days FROM stacks)
LEFT JOIN dated USING (instance_nm) GROUP BY ALL"""

RECOVERY_POINTS = f"""
WITH {COMPLETED_DAILY_CTE}, points AS (
    SELECT instance_nm, region, day FROM daily
    WHERE day BETWEEN DATE '2000-01-01' AND DATE '2024-03-10'
    GROUP BY ALL HAVING count(DISTINCT kind) = 2)
SELECT instance_nm,
    max(day) FILTER (region = live_region) AS source_point,
    max(day) FILTER (region = target_region) AS target_point,
    CAST(DATE '2024-03-10' - target_point AS INT) AS target_age_days
FROM policy LEFT JOIN points USING (instance_nm) GROUP BY instance_nm"""

EXPIRY_ENDANGERED_STACKS = f"""
WITH {COMPLETED_DAILY_CTE}, {_OWNERSHIP_CTE}, {_DUE_CTE}, dated AS (
    SELECT * FROM daily WHERE day BETWEEN DATE '2000-01-01' AND DATE '2024-03-10'
), points AS (
    SELECT instance_nm, region, day FROM dated GROUP BY ALL HAVING count(DISTINCT kind) = 2
), points_left AS (
    SELECT instance_nm, region, day FROM dated
    ANTI JOIN (
        SELECT * FROM claims SEMI JOIN due USING (instance_nm, kind)
        WHERE CAST(created_at AS DATE) < cutoff) USING (snapshot_id, region)
    GROUP BY ALL HAVING count(DISTINCT kind) = 2)
SELECT instance_nm, region, max(day) AS last_point
FROM points ANTI JOIN points_left USING (instance_nm, region) GROUP BY ALL"""

VOLUME_RESTORE_PLAN = f"""
WITH {POLICY_CTE}, {_STACK_VOLUMES_CTE}, originals AS (
    SELECT * FROM snapshots
    WHERE kind = 'volume' AND volume_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY created_at, volume_id) = 1
), copies AS (
    SELECT o.volume_id, c.region AS target_region, c.snapshot_id AS copy_id,
        o.created_at AS data_as_of
    FROM snapshots c JOIN originals o ON o.snapshot_id = c.source_snapshot_id
    WHERE c.kind = 'volume' AND c.state = 'completed' AND c.snapshot_id NOT IN (
        SELECT snapshot_id FROM snapshots WHERE kind = 'volume' GROUP BY ALL
        HAVING max(seen_at) = max(seen_at) FILTER (state = 'deleting')))
SELECT instance_nm, volume_id, target_region, copy_id, data_as_of
FROM stack_volumes JOIN policy USING (instance_nm) LEFT JOIN copies USING (volume_id, target_region)
QUALIFY row_number() OVER (
    PARTITION BY instance_nm, volume_id ORDER BY data_as_of DESC, copy_id DESC) = 1"""

BACKUP_MISSED_DAYS = f"""
WITH {COMPLETED_DAILY_CTE}, covered AS (
    SELECT instance_nm, kind, day FROM daily
    WHERE region = live_region AND day BETWEEN DATE '2000-01-01' AND DATE '2024-03-09'
), missed AS (
    SELECT instance_nm, kind,
        CAST(unnest(generate_series(min(day), DATE '2024-03-09', INTERVAL 1 DAY)) AS DATE) AS day
    FROM covered GROUP BY instance_nm, kind
    EXCEPT SELECT * FROM covered
), stretches AS (
    SELECT *,
        day - CAST(row_number() OVER (PARTITION BY instance_nm, kind ORDER BY day) AS INT) AS run
    FROM missed)
SELECT instance_nm, kind, min(day) AS gap_start, max(day) AS gap_end,
    CAST(count(*) AS INT) AS missed_days
FROM stretches GROUP BY instance_nm, kind, run"""

UNPROTECTED_VOLUMES = f"""
WITH {POLICY_CTE}, {_STACK_VOLUMES_CTE}, named AS (
    SELECT volume_id FROM (SELECT volume_id, unnest(tags) AS tag FROM disk_volumes)
    JOIN stacks ON instance_nm = tag.tag_value
), recent AS (
    SELECT volume_id FROM snapshots
    WHERE kind = 'volume' AND state = 'completed' AND volume_id IS NOT NULL
        AND created_at >= TIMESTAMP '2024-03-09')
SELECT DISTINCT * FROM (
    SELECT volume_id, region, size_gib, CASE
        WHEN list_contains([t.tag_key FOR t IN tags], 'SNAP_AUTOMATE') IS NOT TRUE THEN 'no_tag'
        WHEN volume_id NOT IN (SELECT volume_id FROM named) THEN 'no_stack'
        WHEN volume_id NOT IN (SELECT volume_id FROM stack_volumes) THEN 'wrong_region'
        WHEN volume_id NOT IN (SELECT volume_id FROM recent) THEN 'no_recent_snapshot'
        END AS reason
    FROM disk_volumes)
WHERE reason IS NOT NULL"""

SNAPSHOT_WAITS = f"""
SELECT * FROM (
    SELECT snapshot_id, kind, region, min(created_at) AS started_at,
        (epoch_us(min(seen_at) FILTER ({READY_PREDICATE})) - epoch_us(min(created_at))) / 1e6 AS wait_seconds
    FROM snapshots GROUP BY ALL)
WHERE wait_seconds IS NOT NULL"""

SNAPSHOT_OUTCOMES = """
SELECT snapshot_id, min(created_at) AS started_at,
    count(*) FILTER (state IN ('failed', 'error')) > 0 AS failed
FROM snapshots GROUP BY ALL HAVING started_at IS NOT NULL"""
