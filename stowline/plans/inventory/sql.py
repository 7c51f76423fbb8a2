"""DuckDB reference queries for inventory reports, favouring readability over speed."""

SNAPSHOT_ATTRIBUTE_FILTER = """
SELECT snapshot_id, region, instance_nm, db_snapshot_name, state, seen_at FROM snapshots
WHERE kind = 'db' AND snapshot_type = 'manual' AND region IN ('us-east-1', 'us-west-2')
    AND state IN ('creating', 'failed')"""

GROUP_TAG_PAIR_FILTER = """
SELECT DISTINCT group_name, region, desired_capacity,
    [t.tag_value FOR t IN tags IF t.tag_key = 'Name'][1] AS name_tag
FROM (SELECT *, unnest(tags) AS tag FROM scaling_groups)
WHERE tag.tag_key = 'INSTANCE_GROUP' AND tag.tag_value IN ('shared-services', 'night-batch')"""

SNAPSHOT_TAG_WILDCARD_FILTER = """
SELECT snapshot_id, min(tag.tag_value) AS matched_value,
    count(*) FILTER (tag.tag_key = 'Name') > 0 AS same_tag
FROM (SELECT *, unnest(tags) AS tag FROM snapshots)
WHERE kind = 'volume' AND list_contains([t.tag_key FOR t IN tags], 'Name')
    AND contains(tag.tag_value, '-save-202403')
GROUP BY snapshot_id"""

READY_RESOURCES = """
SELECT 'db_snapshot' AS resource_type, region, snapshot_id AS resource_id, min(seen_at) AS ready_at
FROM snapshots WHERE kind = 'db' AND state = 'available' GROUP BY ALL
UNION SELECT 'volume_snapshot', region, snapshot_id, min(seen_at)
FROM snapshots WHERE kind = 'volume' AND state = 'completed' GROUP BY ALL
UNION SELECT 'volume', region, volume_id, NULL FROM disk_volumes WHERE lower(state) = 'available'"""

SNAPSHOT_STORAGE_ROLLUP = """
SELECT CAST(3 - grouping(account_id) - grouping(region) - grouping(kind) AS INT) AS depth,
    account_id, region, kind, count(*) AS snapshot_count,
    CAST(coalesce(sum(gib), 0) AS BIGINT) AS total_gib, min(oldest) AS oldest_created_at
FROM (
    SELECT account_id, region, kind, snapshot_id, max(size_gib) AS gib, min(created_at) AS oldest
    FROM snapshots GROUP BY ALL)
GROUP BY ROLLUP (account_id, region, kind)"""

EXACT_TAG_CARDINALITY = """
WITH tagged (source_table, resource, tag) AS (
    SELECT 'snapshots', [snapshot_id], unnest(tags) FROM snapshots
    UNION ALL SELECT 'disk_volumes', [volume_id], unnest(tags) FROM disk_volumes
    UNION ALL SELECT 'scaling_groups', [group_name, region], unnest(tags) FROM scaling_groups
    UNION ALL SELECT 'servers', [instance_id], unnest(tags) FROM servers)
SELECT source_table, tag.tag_key, count(*) AS tag_count, count(DISTINCT resource) AS resources,
    count(DISTINCT tag.tag_value) AS tag_values
FROM tagged WHERE tag.tag_key IS NOT NULL GROUP BY ALL"""

SNAPSHOT_LINEAGE = """
WITH RECURSIVE nodes AS (
    SELECT snapshot_id, min(source_snapshot_id) AS original, min(volume_id) AS volume_id
    FROM snapshots GROUP BY snapshot_id
), links AS (
    SELECT DISTINCT n.snapshot_id, p.snapshot_id AS parent_id
    FROM nodes n LEFT JOIN disk_volumes v USING (volume_id)
    LEFT JOIN nodes p ON p.snapshot_id = coalesce(n.original, v.source_snapshot_id)
), rooted (snapshot_id, root_id, depth) AS (
    SELECT snapshot_id, snapshot_id, 0 FROM links WHERE parent_id IS NULL
    UNION ALL
    SELECT l.snapshot_id, root_id, depth + 1
    FROM rooted r JOIN links l ON parent_id = r.snapshot_id)
SELECT * FROM links LEFT JOIN rooted USING (snapshot_id)"""

IMAGE_DESCENDANT_SERVERS = """
WITH RECURSIVE family (head, member) AS (
    SELECT image_id, image_id FROM machine_images
    UNION
    SELECT head, image_id FROM family JOIN machine_images ON parent_image_id = member)
SELECT head AS image_id, count(DISTINCT member) - 1 AS descendant_count,
    count(DISTINCT instance_id) FILTER (member = head) AS direct_servers,
    count(DISTINCT instance_id) AS family_servers
FROM family LEFT JOIN servers ON servers.image_id = member GROUP BY head"""
