"""Reference SQL (DuckDB dialect) for the listing reports, used to test them.

Each constant states what the matching function in ``inventory.py`` returns,
over the tables registered as views under their own names.
"""

PARSE_OBJECT_KEYS = """
SELECT object_key,
       CAST(len(p) AS INTEGER) AS segments,
       CASE WHEN len(p) >= 4 THEN array_to_string(p[1:len(p) - 3], '/') END AS root,
       CASE WHEN len(p) >= 4 THEN p[-3] END AS zone,
       CASE WHEN len(p) >= 4 THEN p[-2] END AS source_id,
       CASE WHEN len(p) >= 4 THEN p[-1] END AS file_name,
       len(p) >= 4 AS depth_ok,
       contains(object_key, '/ArrivalHub/Delivered/') AS in_scope,
       ends_with(object_key, '.json') AS json_ext,
       ends_with(object_key, '/') AS is_folder
FROM (SELECT *, string_split(object_key, '/') AS p FROM object_inventory)
"""

LIST_PREFIX_FILES = """
SELECT object_key,
       strftime(timezone('UTC', last_modified), '%Y-%m-%dT%H:%M:%S.%gZ') AS last_modified_iso,
       size,
       storage_class
FROM object_inventory
WHERE starts_with(object_key, 'DataLakeV1/ArrivalHub/PendingSelection/')
  AND NOT ends_with(object_key, '/')
"""

SETTLED_FILES = """
SELECT object_key,
       timezone('UTC', last_modified) AS last_modified,
       (epoch_us(TIMESTAMP '2024-03-01 00:00:00') - epoch_us(timezone('UTC', last_modified))) / 1e6 AS age_seconds
FROM object_inventory
WHERE starts_with(object_key, 'DataLakeV1/ArrivalHub/PendingSelection/')
  AND NOT ends_with(object_key, '/')
  AND timezone('UTC', last_modified) <= TIMESTAMP '2024-03-01 00:00:00' - INTERVAL 2 MINUTE
"""

TAG_LOOKUP = """
SELECT object_key,
       list_filter(tags, lambda t: t.key = 'ProcessStatus')[-1].value AS tag_value
FROM object_inventory
"""

TAG_UPSERT = """
SELECT object_key,
       list_sort(list_concat(
           list_filter(coalesce(tags, CAST([] AS STRUCT(key VARCHAR, value VARCHAR)[])),
                       lambda t: t.key IS DISTINCT FROM 'ProcessStatus'),
           [{'key': 'ProcessStatus', 'value': 'Validated'}])) AS tags
FROM object_inventory
WHERE starts_with(object_key, 'DataLakeV1/ArrivalHub/PendingValidations/')
"""

TAG_UPDATE_IF = """
SELECT object_key,
       changed,
       CASE WHEN changed THEN
           list_sort(list_concat(
               list_filter(coalesce(tags, CAST([] AS STRUCT(key VARCHAR, value VARCHAR)[])),
                           lambda t: t.key IS DISTINCT FROM 'ProcessStatus'),
               [{'key': 'ProcessStatus', 'value': 'PendingValidations'}]))
       ELSE list_sort(tags) END AS tags
FROM (
    SELECT object_key, tags,
           coalesce(list_filter(tags, lambda t: t.key = 'ProcessStatus')[-1].value = 'PendingSelection', false) AS changed
    FROM object_inventory)
"""

HELD_PLACEHOLDERS = """
SELECT object_key,
       CASE WHEN contains(object_key, '/ArrivalHub/Delivered/') THEN 'Delivered' ELSE 'PendingSelection' END AS zone,
       list_filter(tags, lambda t: t.key = 'ProcessStatus')[-1].value AS process_status
FROM object_inventory
WHERE contains(object_key, 'PlaceHolder')
  AND (contains(object_key, '/ArrivalHub/Delivered/') OR contains(object_key, '/ArrivalHub/PendingSelection/'))
  AND NOT ends_with(object_key, '/')
"""

UNKNOWN_SOURCE_FILES = """
WITH f AS (
    SELECT object_key, string_split(object_key, '/')[-2] AS source_id
    FROM object_inventory
    WHERE (contains(object_key, '/ArrivalHub/Delivered/') OR contains(object_key, '/ArrivalHub/PendingSelection/'))
      AND NOT ends_with(object_key, '/'))
SELECT object_key, source_id,
       EXISTS (SELECT 1 FROM source_allowlist a
               WHERE lower(trim(a.source_id)) = lower(trim(f.source_id))) AS near_match
FROM f
WHERE NOT EXISTS (SELECT 1 FROM source_allowlist a WHERE a.source_id = f.source_id)
"""

STUCK_DELIVERIES = """
SELECT object_key,
       (epoch_us(TIMESTAMP '2024-03-01 00:00:00') - epoch_us(timezone('UTC', last_modified))) / 3.6e9 AS age_hours,
       list_filter(tags, lambda t: t.key = 'ProcessStatus')[-1].value AS process_status
FROM object_inventory
WHERE contains(object_key, '/ArrivalHub/Delivered/')
  AND NOT ends_with(object_key, '/')
  AND timezone('UTC', last_modified) < TIMESTAMP '2024-03-01 00:00:00' - INTERVAL 24 HOUR
"""

PENDING_BACKLOG_BY_ZONE = """
SELECT p[-3] AS zone, p[-2] AS source_id,
       count(*) AS files, sum(size) AS bytes,
       timezone('UTC', min(last_modified)) AS oldest, timezone('UTC', max(last_modified)) AS newest
FROM (SELECT *, string_split(object_key, '/') AS p FROM object_inventory)
WHERE contains(object_key, '/ArrivalHub/') AND NOT ends_with(object_key, '/') AND len(p) >= 4
GROUP BY 1, 2
"""

EMPTY_DELIVERIES = """
WITH c AS (
    SELECT object_key, count(*) AS lines, count(*) FILTER (WHERE NOT regexp_matches(line, '^\\s*$')) AS non_blank
    FROM txn_lines
    WHERE starts_with(object_key, 'DataLakeV1/ArrivalHub/PendingValidations/Tallyo/')
    GROUP BY object_key)
SELECT i.object_key, i.size, coalesce(c.lines, 0) AS lines
FROM object_inventory i LEFT JOIN c ON c.object_key = i.object_key
WHERE starts_with(i.object_key, 'DataLakeV1/ArrivalHub/PendingValidations/Tallyo/')
  AND NOT ends_with(i.object_key, '/')
  AND coalesce(c.non_blank, 0) = 0
"""

ORPHAN_LINES = """
SELECT object_key, count(*) AS lines
FROM txn_lines
WHERE object_key NOT IN (SELECT object_key FROM object_inventory)
GROUP BY object_key
"""

REFERENCE_SQL = {
    "parse_object_keys": PARSE_OBJECT_KEYS,
    "list_prefix_files": LIST_PREFIX_FILES,
    "settled_files": SETTLED_FILES,
    "tag_lookup": TAG_LOOKUP,
    "tag_upsert": TAG_UPSERT,
    "tag_update_if": TAG_UPDATE_IF,
    "held_placeholders": HELD_PLACEHOLDERS,
    "unknown_source_files": UNKNOWN_SOURCE_FILES,
    "stuck_deliveries": STUCK_DELIVERIES,
    "pending_backlog_by_zone": PENDING_BACKLOG_BY_ZONE,
    "empty_deliveries": EMPTY_DELIVERIES,
    "orphan_lines": ORPHAN_LINES,
}
