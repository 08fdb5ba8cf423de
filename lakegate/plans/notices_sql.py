"""Reference SQL (DuckDB dialect) for the notification reports, used to test them."""

# Announcements: one row per record of each message id's first receipt, keys decoded.
ANNOUNCEMENTS = """
WITH n AS (
    SELECT notice_id, min(received_at) AS received_at, arg_min(body, received_at) AS body
    FROM arrival_notices GROUP BY notice_id),
e AS (
    SELECT notice_id, received_at, CAST(json_extract(body, '$.Records') AS JSON[]) AS recs
    FROM n WHERE json_valid(body) AND json_type(body, '$.Records') = 'ARRAY'),
x AS (
    SELECT notice_id, received_at, unnest(recs) AS rec, generate_subscripts(recs, 1) AS record_no FROM e),
a AS (
    SELECT notice_id,
           CAST(record_no AS INTEGER) AS record_no,
           json_extract_string(rec, '$.s3.bucket.name') AS bucket,
           json_extract_string(rec, '$.s3.object.key') AS raw_key,
           url_decode(replace(json_extract_string(rec, '$.s3.object.key'), '+', ' ')) AS object_key,
           timezone('UTC', CAST(json_extract_string(rec, '$.eventTime') AS TIMESTAMPTZ)) AS event_time,
           CAST(json_extract(rec, '$.s3.object.size') AS BIGINT) AS size,
           timezone('UTC', received_at) AS received_at
    FROM x)
"""

# Triage of every announced file in the delivery scope (destination left out).
TRIAGED = (
    ANNOUNCEMENTS
    + """,
f AS (
    SELECT bucket, object_key, event_time, max(size) AS size
    FROM a WHERE contains(object_key, '/ArrivalHub/Delivered/')
    GROUP BY bucket, object_key, event_time),
t AS (
    SELECT *,
           string_split(object_key, '/')[-2] AS source_id,
           string_split(object_key, '/')[-1] AS file_name,
           string_split(object_key, '/')[-2] IN (SELECT source_id FROM source_allowlist) AS allowed,
           ends_with(object_key, '.json') AS json_ext
    FROM f),
tr AS (
    SELECT *,
           CASE WHEN allowed AND json_ext THEN 'PendingSelection' ELSE 'Rejected' END AS status,
           CASE WHEN NOT allowed THEN 'unknown_source' WHEN NOT json_ext THEN 'bad_extension' END AS reason
    FROM t)
"""
)

PARSE_ARRIVALS = (
    ANNOUNCEMENTS
    + """
SELECT notice_id, record_no, bucket, raw_key, object_key, event_time, size,
       's3://' || bucket || '/' || object_key AS object_uri
FROM a
"""
)

DELIVERY_ERROR_REPORT = (
    TRIAGED
    + """
SELECT source_id, reason, count(*) AS files, min(event_time) AS first_event, max(event_time) AS last_event
FROM tr WHERE status = 'Rejected'
GROUP BY source_id, reason
"""
)

DAILY_INTAKE_BY_SOURCE = (
    TRIAGED
    + """
SELECT CAST(event_time AS DATE) AS dlv_dt, source_id,
       count(*) AS files, sum(size) AS bytes,
       count(*) FILTER (WHERE status = 'PendingSelection') AS accepted,
       count(*) FILTER (WHERE status = 'Rejected') AS rejected
FROM tr
GROUP BY 1, 2
"""
)

STREAM_INTAKE_COUNTS = (
    TRIAGED
    + """
SELECT source_id, status, count(*) AS files FROM tr GROUP BY source_id, status
"""
)

NOTICE_REDELIVERIES = """
SELECT notice_id, count(*) AS copies,
       timezone('UTC', min(received_at)) AS first_received,
       timezone('UTC', max(received_at)) AS last_received,
       count(DISTINCT body) = 1 AS same_body
FROM arrival_notices
GROUP BY notice_id
HAVING count(*) > 1
"""

RECONCILE_NOTICES_INVENTORY = (
    TRIAGED
    + """,
k AS (SELECT DISTINCT object_key, file_name FROM tr),
m AS (
    SELECT k.object_key,
           count(*) FILTER (WHERE i.object_key = k.object_key) AS in_place,
           count(*) FILTER (WHERE i.object_key <> k.object_key
                            AND ends_with(string_split(i.object_key, '/')[-1], '_' || k.file_name)) AS moved
    FROM k LEFT JOIN object_inventory i
      ON i.object_key = k.object_key OR ends_with(string_split(i.object_key, '/')[-1], '_' || k.file_name)
    GROUP BY k.object_key)
SELECT object_key,
       CASE WHEN in_place > 0 THEN 'in_place' WHEN moved > 0 THEN 'moved' ELSE 'missing' END AS status,
       in_place + moved AS matches
FROM m
"""
)

UNANNOUNCED_FILES = (
    ANNOUNCEMENTS
    + """
SELECT object_key, timezone('UTC', last_modified) AS last_modified, size
FROM object_inventory
WHERE contains(object_key, '/ArrivalHub/Delivered/') AND NOT ends_with(object_key, '/')
  AND object_key NOT IN (SELECT object_key FROM a WHERE object_key IS NOT NULL)
"""
)

REFERENCE_SQL = {
    "parse_arrivals": PARSE_ARRIVALS,
    "delivery_error_report": DELIVERY_ERROR_REPORT,
    "daily_intake_by_source": DAILY_INTAKE_BY_SOURCE,
    "stream_intake_counts": STREAM_INTAKE_COUNTS,
    "notice_redeliveries": NOTICE_REDELIVERIES,
    "reconcile_notices_inventory": RECONCILE_NOTICES_INVENTORY,
    "unannounced_files": UNANNOUNCED_FILES,
}
