"""DuckDB reference queries for the image rollout, written for readability rather than speed."""

MANIFEST_ENTRIES_CTE = """versions AS (
    SELECT manifest_id, if(json_valid(body), body, NULL) AS document,
        coalesce(json_type(document, '$.Accounts') = 'ARRAY', false) AS readable
    FROM image_manifests
), accounts AS (
    SELECT manifest_id, account_pos, json_extract_string(item, '$.AccountNumber') AS account_number,
        json_extract_string(item, '$.AccountName') AS account_name,
        json_extract(item, '$.Regions[*]') AS regions
    FROM (
        SELECT manifest_id, unnest(items) AS item,
            CAST(generate_subscripts(items, 1) - 1 AS INT) AS account_pos
        FROM (SELECT *, json_extract(document, '$.Accounts[*]') AS items FROM versions))
), entries AS (
    SELECT manifest_id, account_pos, region_pos, account_number, account_name,
        json_extract_string(item, '$.RegionName') AS region_name,
        json_extract_string(item, '$.LatestAmiId') AS latest_image_id
    FROM (
        SELECT *, unnest(regions) AS item,
            CAST(generate_subscripts(regions, 1) - 1 AS INT) AS region_pos
        FROM accounts))"""

_FLEET_CTE = """fleet AS (
    SELECT DISTINCT instance_id, server_name, image_id, launched_at,
        coalesce(json_type(document) = 'OBJECT', false) AS readable,
        nullif(regexp_replace(json_extract_string(document, '$.accountId'), '[^0-9]', '', 'g'), '')
            AS account,
        nullif(regexp_replace(
            json_extract_string(document, '$.region'), '[^A-Za-z0-9-]', '', 'g'), '') AS region,
        [t.tag_value FOR t IN tags IF t.tag_key = 'aws:autoscaling:groupName'][1] AS group_name
    FROM (SELECT *, if(json_valid(identity_doc), identity_doc, NULL) AS document FROM servers))"""

_DRIFT_CTE = f"""{MANIFEST_ENTRIES_CTE}, {_FLEET_CTE}, named_images AS (
    SELECT manifest_id, account_number AS account, region_name AS region,
        nullif(last(latest_image_id ORDER BY account_pos, region_pos), '') AS latest_image_id
    FROM entries WHERE account IS NOT NULL AND region IS NOT NULL GROUP BY ALL
), newest AS (
    SELECT max(manifest_id) AS manifest_id FROM versions WHERE readable
), labelled AS (
    SELECT fleet.*, latest_image_id, image_name AS latest_image_name,
        server_name || '-lc-' || image_name AS new_config,
        CASE WHEN latest_image_id IS NULL THEN 'unknown'
            WHEN latest_image_id = fleet.image_id THEN 'current' ELSE 'stale' END AS drift
    FROM fleet
    LEFT JOIN (SELECT * FROM named_images JOIN newest USING (manifest_id)) USING (account, region)
    LEFT JOIN machine_images m ON m.image_id = latest_image_id)"""

_DATA_VOLUMES_CTE = """data_volumes AS (
    SELECT instance_id, min(volume_id) AS volume_id, count(DISTINCT volume_id) AS volume_count,
        first(coalesce(lower(state) = 'available', false) ORDER BY volume_id) AS detached
    FROM fleet JOIN disk_volumes USING (region)
    WHERE list_contains([t.tag_key FOR t IN tags], 'AMI_AUTOMATE')
        AND list_contains([t.tag_value FOR t IN tags], server_name)
    GROUP BY instance_id)"""

SERVER_IDENTITY = f"""
WITH {_FLEET_CTE} SELECT instance_id, readable, account, region, group_name FROM fleet"""

VOLUME_DETACH_STATUS = (
    f"WITH {_FLEET_CTE}, {_DATA_VOLUMES_CTE} SELECT * FROM data_volumes"
)

MANIFEST_VALIDATION = f"""
WITH {MANIFEST_ENTRIES_CTE}
SELECT manifest_id, 'duplicate' AS problem, account_number, region_name
FROM entries GROUP BY ALL HAVING count(*) > 1
UNION SELECT manifest_id, 'unreadable', NULL, NULL FROM versions WHERE NOT readable
UNION SELECT manifest_id, 'no_regions', account_number, NULL
FROM accounts WHERE coalesce(len(regions), 0) = 0
UNION SELECT manifest_id, 'no_image', account_number, region_name
FROM entries WHERE coalesce(latest_image_id, '') = ''
UNION SELECT manifest_id, 'unknown_image', account_number, region_name
FROM entries
WHERE latest_image_id <> '' AND latest_image_id NOT IN (SELECT image_id FROM machine_images)"""

MANIFEST_CHANGE_IMPACT = f"""
WITH {_DRIFT_CTE}, releases AS (
    SELECT manifest_id, lag(manifest_id) OVER (ORDER BY manifest_id) AS previous_id
    FROM versions WHERE readable QUALIFY previous_id IS NOT NULL
), changes AS (
    SELECT * FROM (
        SELECT r.manifest_id, account, region, latest_image_id AS old_image_id
        FROM releases r JOIN named_images i ON i.manifest_id = previous_id)
    FULL JOIN (
        SELECT manifest_id, account, region, latest_image_id AS new_image_id
        FROM releases JOIN named_images USING (manifest_id)) USING (manifest_id, account, region)
    WHERE old_image_id IS DISTINCT FROM new_image_id)
SELECT c.*, count(instance_id) AS servers_on_old
FROM changes c
LEFT JOIN fleet f ON f.account = c.account AND f.region = c.region AND image_id = old_image_id
GROUP BY ALL"""

SERVER_IMAGE_DRIFT = f"""
WITH {_DRIFT_CTE}, account_names AS (
    SELECT account_number AS account, last(account_name ORDER BY account_pos) AS account_name
    FROM accounts JOIN newest USING (manifest_id) GROUP BY ALL)
SELECT instance_id, account, s.region, account_name, latest_image_id,
    image_name AS current_image_name, latest_image_name, drift
FROM labelled s LEFT JOIN account_names USING (account)
LEFT JOIN machine_images m ON m.image_id = s.image_id AND owner_account = account"""

IMAGE_DRIFT_FROM_CATALOG = f"""
WITH {_FLEET_CTE}
SELECT instance_id, m.image_id AS newest_image_id, image_name AS newest_image_name,
    CASE WHEN m.image_id IS NULL THEN 'unknown'
        WHEN m.image_id = s.image_id THEN 'current' ELSE 'stale' END AS drift
FROM fleet s LEFT JOIN machine_images m ON owner_account = account AND m.region = s.region
QUALIFY row_number() OVER (
    PARTITION BY instance_id ORDER BY created_at DESC, m.image_id DESC) = 1"""

IMAGE_DRIFT_SUMMARY = f"""
WITH {_DRIFT_CTE}
SELECT account, region,
    count(*) FILTER (drift = 'current') AS current_count,
    count(*) FILTER (drift = 'stale') AS stale_count,
    count(*) FILTER (drift = 'unknown') AS unknown_count,
    stale_count / nullif(current_count + stale_count, 0) AS stale_share,
    min(launched_at) FILTER (drift = 'stale') AS oldest_stale_launch
FROM labelled GROUP BY account, region"""

IMAGE_ROLLOUT_RUN = f"""
WITH {_DRIFT_CTE}, {_DATA_VOLUMES_CTE}
SELECT DISTINCT instance_id, region, latest_image_id AS new_image_id, new_config, group_name,
    if(launch_config <> new_config, launch_config, NULL) AS retire_config, volume_id
FROM labelled LEFT JOIN scaling_groups USING (group_name, region)
LEFT JOIN data_volumes USING (instance_id)
WHERE drift = 'stale'"""

CLUSTER_ROLLOUT_ORDER = f"""
WITH {_DRIFT_CTE}
SELECT instance_id, region, group_name, if(group_name IS NULL, 1,
    row_number() OVER (PARTITION BY region, group_name ORDER BY launched_at, instance_id)) AS wave
FROM labelled WHERE drift = 'stale'"""

LAUNCH_CONFIG_MERGE = f"""
WITH {_DRIFT_CTE}, proposals AS (
    SELECT group_name, region, arg_min(new_config, instance_id) AS proposal
    FROM labelled WHERE drift = 'stale' AND new_config IS NOT NULL GROUP BY ALL)
SELECT DISTINCT group_name, region, coalesce(proposal, g.launch_config) AS launch_config,
    proposal IS NOT NULL AND proposal IS DISTINCT FROM g.launch_config AS changed
FROM scaling_groups g LEFT JOIN proposals USING (group_name, region)"""

IMAGE_ROLLOUT_STEPS = f"""
WITH plan AS (
    SELECT *, if(group_name IS NULL, NULL, arg_min(new_config, instance_id) OVER own) AS winner,
        instance_id = min(instance_id) FILTER (new_config IS NOT NULL) OVER own AS wins
    FROM ({IMAGE_ROLLOUT_RUN})
    JOIN (SELECT instance_id, wave FROM ({CLUSTER_ROLLOUT_ORDER})) USING (instance_id)
    LEFT JOIN (SELECT instance_id, detached FROM ({VOLUME_DETACH_STATUS})) USING (instance_id)
    LEFT JOIN (SELECT DISTINCT group_name, region, true AS listed FROM scaling_groups)
        USING (group_name, region)
    WINDOW own AS (PARTITION BY group_name, region)
), steps AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS step_no,
        unnest(['create_config', 'switch_group', 'retire_config', 'detach_volume', 'terminate'])
            AS action,
        unnest([new_config, group_name, retire_config, volume_id, instance_id]) AS target,
        unnest([new_image_id, new_config, group_name, instance_id, NULL]) AS argument
    FROM plan)
SELECT instance_id, group_name, if(step_no <= 3, 0, wave) AS wave, step_no, region, action, target,
    argument, if(step_no >= 3, winner, NULL) AS awaits_config,
    if(step_no = 5, volume_id, NULL) AS awaits_volume, if(step_no >= 4, detached, NULL) AS detached,
    CASE WHEN new_config IS NULL AND winner IS NULL THEN 'no_config'
        WHEN listed IS NULL THEN 'no_group'
        WHEN step_no <= 3 AND NOT wins THEN 'superseded' END AS blocked_by
FROM steps WHERE target IS NOT NULL"""

ROLLOUT_PRECONDITIONS = f"""
WITH {_DRIFT_CTE}, {_DATA_VOLUMES_CTE}, switched_groups AS (
    SELECT group_name, region, arg_min(new_config, instance_id) = min(launch_config) AS switched
    FROM labelled JOIN scaling_groups USING (group_name, region)
    WHERE drift = 'stale' AND new_config IS NOT NULL GROUP BY ALL)
SELECT *, switched AND detached AS may_terminate FROM (
    SELECT instance_id, region, switched IS TRUE AS switched, volume_id,
        detached IS NOT FALSE AS detached
    FROM labelled LEFT JOIN switched_groups USING (group_name, region)
    LEFT JOIN data_volumes USING (instance_id)
    WHERE drift = 'stale')"""
