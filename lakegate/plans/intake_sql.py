"""Reference SQL (DuckDB dialect) for the intake jobs whose output is fully determined, used to test them.

Triage results that carry a random UUID in their destination have no entry here.
"""

from lakegate.plans.validation_sql import validated_from

# The state of every listed file after triage at 2024-03-01 00:00:00 and promotion two minutes later.
FILE_FLOW = """
inv AS (
    SELECT object_key AS path, string_split(object_key, '/') AS parts, timezone('UTC', last_modified) AS lm
    FROM object_inventory WHERE NOT ends_with(object_key, '/')),
t AS (
    SELECT path, parts, lm,
           contains(path, '/ArrivalHub/Delivered/') AS delivered,
           parts[-2] IN (SELECT source_id FROM source_allowlist) AS allowed,
           ends_with(path, '.json') AS js,
           contains(path, 'PlaceHolder') AS held
    FROM inv),
tr AS (
    SELECT path, delivered, allowed, js,
           CASE WHEN delivered AND NOT held THEN
                CASE WHEN allowed AND js
                     THEN array_to_string(parts[1:len(parts) - 3], '/') || '/PendingSelection/' || parts[-2] || '/20240301_000000_' || parts[-1]
                     WHEN allowed
                     THEN array_to_string(parts[1:len(parts) - 3], '/') || '/Rejected/' || parts[-2] || '/20240301_000000_' || parts[-1]
                     ELSE array_to_string(parts[1:len(parts) - 3], '/') || '/Rejected//20240301_000000_uuid_' || parts[-1] END
                ELSE path END AS key,
           CASE WHEN delivered AND NOT held THEN TIMESTAMP '2024-03-01 00:00:00' ELSE lm END AS lm
    FROM t),
pr AS (
    SELECT path, delivered, allowed, js, key,
           starts_with(key, 'DataLakeV1/ArrivalHub/PendingSelection/')
             AND lm <= TIMESTAMP '2024-03-01 00:00:00'
             AND ends_with(key, '.json')
             AND string_split(key, '/')[-2] IN (SELECT source_id FROM source_allowlist) AS promoted
    FROM tr),
fin AS (
    SELECT path, delivered, allowed, js, promoted,
           CASE WHEN promoted AND NOT contains(key, 'PlaceHolder')
                THEN 'DataLakeV1/ArrivalHub/PendingValidations/' || string_split(key, '/')[-2] || '/' || string_split(key, '/')[-1]
                ELSE key END AS key
    FROM pr)
"""

_AMOUNT_TEXT = "CASE WHEN ends_with(total, chr(10)) THEN substr(total, 1, length(total) - 1) ELSE total END"

INTAKE_END_TO_END = (
    validated_from(
        "WITH "
        + FILE_FLOW
        + " SELECT f.key AS object_key, l.line FROM txn_lines l JOIN fin f ON l.object_key = f.path"
        + " WHERE starts_with(f.key, 'DataLakeV1/ArrivalHub/PendingValidations/Tallyo/')"
    )
    + ", "
    + FILE_FLOW
    + f"""
SELECT
    (SELECT count(*) FROM fin WHERE delivered) AS files_triaged,
    (SELECT count(*) FROM fin WHERE delivered AND allowed AND js) AS files_accepted,
    (SELECT count(*) FROM fin WHERE delivered AND NOT (allowed AND js)) AS files_rejected,
    (SELECT count(*) FROM fin WHERE promoted) AS files_promoted,
    (SELECT count(*) FROM v WHERE verdict = 'good') AS good_rows,
    (SELECT count(*) FROM v WHERE verdict = 'rejected') AS rejected_rows,
    (SELECT sum(CAST(CAST({_AMOUNT_TEXT} AS FLOAT) AS DOUBLE)) FROM v WHERE verdict = 'good') AS sum_total_amt,
    (SELECT CAST(sum(TRY_CAST({_AMOUNT_TEXT} AS DECIMAL(38,2))) AS DECIMAL(38,2)) FROM v WHERE verdict = 'good') AS sum_total_dec
"""
)

PROMOTE_SETTLED = """
WITH s AS (
    SELECT object_key,
           string_split(object_key, '/')[-2] AS source_id,
           string_split(object_key, '/')[-1] AS file_name
    FROM object_inventory
    WHERE starts_with(object_key, 'DataLakeV1/ArrivalHub/PendingSelection/')
      AND NOT ends_with(object_key, '/')
      AND timezone('UTC', last_modified) <= TIMESTAMP '2024-03-01 00:00:00' - INTERVAL 2 MINUTE),
p AS (
    SELECT *, ends_with(object_key, '.json') AND source_id IN (SELECT source_id FROM source_allowlist) AS promoted
    FROM s)
SELECT object_key, source_id, file_name, promoted,
       CASE WHEN promoted THEN 'DataLakeV1/ArrivalHub/PendingValidations/' || source_id || '/' || file_name END
           AS destination_key,
       promoted AND NOT contains(object_key, 'PlaceHolder') AS moved
FROM p
"""

ARCHIVE_RAW_DELIVERIES = """
WITH f AS (
    SELECT object_key,
           string_split(object_key, '/')[-2] AS source_id,
           strftime(timezone('UTC', last_modified), '%Y%m%d') AS dlv_dt
    FROM object_inventory
    WHERE starts_with(object_key, 'DataLakeV1/ArrivalHub/PendingValidations/'))
SELECT f.source_id, f.dlv_dt, f.object_key, count(*) AS line_count
FROM f JOIN txn_lines l ON l.object_key = f.object_key
WHERE f.source_id IN (SELECT source_id FROM source_allowlist)
GROUP BY 1, 2, 3
"""

REFERENCE_SQL = {
    "intake_end_to_end": INTAKE_END_TO_END,
    "promote_settled": PROMOTE_SETTLED,
    "archive_raw_deliveries": ARCHIVE_RAW_DELIVERIES,
}
