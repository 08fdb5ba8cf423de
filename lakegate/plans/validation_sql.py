"""Reference SQL (DuckDB dialect) for validation and its reports, used to test them.

DuckDB's regular expressions end ``$`` only at the very end of the text, so
the patterns below write ``\\n?$`` where the rule pattern (Python semantics)
allows one final newline.
"""

# The expense rule set: field, kind and pattern, in rule order.
TXN_RULES = [
    ("cardprivatepan", "string", None),
    ("cardtransactionid", "string", None),
    ("category", "string", None),
    ("createdat", "timestamp", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}.[0-9]{3}Z\n?$"),
    ("currency", "string", None),
    ("eventtype", "string", None),
    ("expenseid", "string", None),
    ("lastupdatedat", "timestamp", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}.[0-9]{3}Z\n?$"),
    ("seller", "string", None),
    ("state", "string", None),
    ("taxrecoverable", "range", (0.0, 1.0)),
    ("time", "timestamp", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}.[0-9]{3}Z\n?$"),
    ("total", "number", r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\n?$"),
    ("totalwithouttax", "number", r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\n?$"),
]
FIELDS = [f for f, _, _ in TXN_RULES]
NUMBER_KINDS = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"


def _kind(field: str) -> str:
    return f"json_type(rec, '$.\"{field}\"')"


def _text(field: str) -> str:
    return (
        f"CASE WHEN json_type(rec, '$.\"{field}\"') IN ('VARCHAR', 'BOOLEAN', 'UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') "
        f"THEN json_extract_string(rec, '$.\"{field}\"') END"
    )


def _passes(field: str, kind: str, arg) -> str:
    k = _kind(field)
    if kind == "string":
        return f"coalesce({k} = 'VARCHAR', false)"
    if kind in ("timestamp", "number"):
        return f"coalesce({k} = 'VARCHAR' AND regexp_matches(json_extract_string(rec, '$.\"{field}\"'), '{arg}'), false)"
    lo, hi = arg
    return (
        f"coalesce({k} IN {NUMBER_KINDS} AND CAST(json_extract(rec, '$.\"{field}\"') AS DOUBLE) BETWEEN {lo} AND {hi}, false)"
    )


def _typed(field: str, kind: str) -> str:
    if kind == "range":
        return (
            f"CASE WHEN {_kind(field)} IN {NUMBER_KINDS} THEN CAST(json_extract(rec, '$.\"{field}\"') AS DOUBLE) END AS {field}"
        )
    return f"{_text(field)} AS {field}"


_FAILS = ", ".join(f"CASE WHEN NOT ({_passes(f, k, a)}) THEN '{f}' END" for f, k, a in TXN_RULES)

def validated_from(lines_sql: str) -> str:
    """CTEs ending in ``v``: every non-blank line of ``lines_sql`` (``object_key, line``) with its verdict."""
    return f"""
WITH l AS (
    SELECT object_key, line FROM ({lines_sql}) AS src
    WHERE NOT regexp_matches(line, '^\\s*$')),
j AS (
    SELECT object_key, line, CASE WHEN json_valid(line) THEN line END AS valid_json FROM l),
p AS (
    SELECT object_key, line, CASE WHEN json_type(valid_json) = 'OBJECT' THEN valid_json END AS rec FROM j),
q AS (
    SELECT object_key, line, rec, rec IS NOT NULL AS is_record,
           CASE WHEN json_type(rec, '$."_id"."oid"') = 'VARCHAR'
                THEN json_extract_string(rec, '$."_id"."oid"') END AS oid,
           {", ".join(_typed(f, k) for f, k, _ in TXN_RULES)},
           CASE WHEN rec IS NOT NULL THEN list_filter([{_FAILS}], lambda x: x IS NOT NULL) ELSE ['_malformed'] END AS failed_rules
    FROM p),
v AS (
    SELECT *, CASE WHEN len(failed_rules) = 0 THEN 'good' ELSE 'rejected' END AS verdict, NOT is_record AS malformed
    FROM q)
"""


# Every non-blank line of the files awaiting validation, with its verdict.
VALIDATED = validated_from(
    "SELECT object_key, line FROM txn_lines "
    "WHERE starts_with(object_key, 'DataLakeV1/ArrivalHub/PendingValidations/Tallyo/')"
)

_FIELD_LIST = ", ".join(FIELDS)

VALIDATE_DELIVERIES = VALIDATED + "SELECT object_key, oid, verdict, failed_rules FROM v"

READ_TRANSACTIONS = VALIDATED + f"SELECT object_key, oid, {_FIELD_LIST}, malformed, line AS raw_line FROM v"

VALID_RECORDS = VALIDATED + f"SELECT object_key, {_FIELD_LIST} FROM v WHERE verdict = 'good'"

REJECTED_RECORDS = VALIDATED + f"SELECT object_key, oid, {_FIELD_LIST}, failed_rules, line AS raw_line FROM v WHERE verdict = 'rejected'"

_RULE_ROWS = ", ".join(f"({i + 1}, '{f}', '{k}')" for i, (f, k, _) in enumerate(TXN_RULES))

RULE_FAILURE_REPORT = (
    VALIDATED
    + f""",
r(rule_id, field, check_kind) AS (VALUES {_RULE_ROWS})
SELECT CAST(r.rule_id AS INTEGER) AS rule_id, r.field, r.check_kind,
       (SELECT count(*) FROM v WHERE NOT malformed AND list_contains(failed_rules, r.field)) AS failed_lines,
       (SELECT count(*) FROM v WHERE malformed) AS malformed_lines
FROM r
"""
)

REJECT_REASONS_BY_FILE = (
    VALIDATED.replace("WHERE NOT regexp_matches(line, '^\\s*$')", "")
    + """
SELECT object_key,
       count(*) FILTER (WHERE NOT regexp_matches(line, '^\\s*$') AND verdict = 'good') AS good_lines,
       count(*) FILTER (WHERE NOT regexp_matches(line, '^\\s*$') AND verdict = 'rejected') AS rejected_lines,
       count(*) FILTER (WHERE NOT regexp_matches(line, '^\\s*$') AND malformed) AS malformed_lines,
       count(*) FILTER (WHERE regexp_matches(line, '^\\s*$')) AS blank_lines
FROM v GROUP BY object_key
"""
)

_KNOWN = ", ".join(f"'{f}'" for f in ["_id", *FIELDS])

SCHEMA_DRIFT_BY_FILE = (
    VALIDATED
    + f"""
SELECT object_key, field_name, count(*) AS lines
FROM (SELECT object_key, unnest(list_distinct(json_keys(rec))) AS field_name FROM v WHERE NOT malformed)
WHERE field_name NOT IN ({_KNOWN})
GROUP BY object_key, field_name
"""
)

DUPLICATE_RECORDS = (
    VALIDATED
    + """
SELECT oid, count(*) AS copies, count(DISTINCT object_key) AS files, count(DISTINCT line) = 1 AS identical
FROM v WHERE NOT malformed AND oid IS NOT NULL
GROUP BY oid HAVING count(*) >= 2
"""
)

# Calendar date of a good record's time field, NULL when the date or time does not exist.
_TXN_DT = (
    "strftime(try_strptime(substr(time, 1, 19), '%Y-%m-%dT%H:%M:%S'), '%Y%m%d')"
)

PARTITION_BY_TXN_DATE = VALIDATED + f"SELECT {_TXN_DT} AS txn_dt, count(*) AS good_rows FROM v WHERE verdict = 'good' GROUP BY 1"

_AMOUNT = "TRY_CAST(CASE WHEN ends_with({c}, chr(10)) THEN substr({c}, 1, length({c}) - 1) ELSE {c} END AS DECIMAL(38,2))"

VALID_TOTALS_BY_CURRENCY_DAY = (
    VALIDATED
    + f"""
SELECT {_TXN_DT} AS txn_dt, currency, count(*) AS good_rows,
       CAST(sum({_AMOUNT.format(c='total')}) AS DECIMAL(38,2)) AS total_dec,
       CAST(sum({_AMOUNT.format(c='totalwithouttax')}) AS DECIMAL(38,2)) AS total_without_tax_dec
FROM v WHERE verdict = 'good'
GROUP BY 1, 2
"""
)

SUM_VALID_TOTAL = (
    VALIDATED
    + f"""
SELECT sum(CAST(CAST(CASE WHEN ends_with(total, chr(10)) THEN substr(total, 1, length(total) - 1) ELSE total END AS FLOAT) AS DOUBLE)) AS sum_total_amt,
       CAST(sum({_AMOUNT.format(c='total')}) AS DECIMAL(38,2)) AS sum_total_dec,
       count(*) AS good_rows
FROM v WHERE verdict = 'good'
"""
)

TOP_SELLERS_BY_TOTAL = (
    VALIDATED
    + f"""
, s AS (
    SELECT regexp_replace(seller, '^\\s+|\\s+$', '', 'g') AS seller,
           CAST(sum({_AMOUNT.format(c='total')}) AS DECIMAL(38,2)) AS spend, count(*) AS good_rows
    FROM v WHERE verdict = 'good' AND regexp_replace(seller, '^\\s+|\\s+$', '', 'g') <> ''
    GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, seller ASC) AS INTEGER) AS rank, seller, spend, good_rows
FROM s ORDER BY spend DESC, seller ASC LIMIT 20
"""
)

_EXACT_AMOUNT = "TRY_CAST(CASE WHEN ends_with(total, chr(10)) THEN substr(total, 1, length(total) - 1) ELSE total END AS DECIMAL(38,12))"

ROUTE_RECORDS = (
    VALIDATED
    + f"""
SELECT object_key, oid, group_name FROM (
    SELECT object_key, oid, 'eur' AS group_name FROM v WHERE verdict = 'good' AND currency = 'EUR'
    UNION ALL SELECT object_key, oid, 'large' FROM v WHERE verdict = 'good' AND {_EXACT_AMOUNT} >= 1000
    UNION ALL SELECT object_key, oid, 'refund' FROM v WHERE verdict = 'good' AND {_EXACT_AMOUNT} < 0
    UNION ALL SELECT object_key, oid, 'fuel' FROM v WHERE verdict = 'good' AND lower(trim(category)) = 'fuel')
"""
)

EXPENSE_LATEST_STATE = (
    VALIDATED
    + """
, g AS (SELECT * FROM v WHERE verdict = 'good'),
latest AS (
    SELECT expenseid, arg_max({'oid': oid, 'eventtype': eventtype, 'state': state, 'seller': seller,
                               'currency': currency, 'total': total, 'lastupdatedat': lastupdatedat},
                              {'l': lastupdatedat, 'o': oid, 'r': line}) AS s
    FROM g GROUP BY expenseid)
SELECT expenseid, s.oid AS oid, s.eventtype AS eventtype, s.state AS state, s.seller AS seller,
       s.currency AS currency, s.total AS total, s.lastupdatedat AS lastupdatedat
FROM latest WHERE s.eventtype IS DISTINCT FROM 'DELETED'
"""
)

EVOLVE_VALID_TABLE = (
    VALIDATED
    + f"""
SELECT column_name FROM (VALUES {", ".join(f"('{f}')" for f in FIELDS)}) t(column_name)
UNION
SELECT DISTINCT k FROM (
    SELECT unnest(json_keys(rec)) AS k, rec FROM v WHERE verdict = 'good')
WHERE k NOT IN ({_KNOWN}) AND json_type(rec, '$."' || k || '"') <> 'NULL'
"""
)

LATE_RECORDS_BY_FILE = (
    VALIDATED
    + f""",
f AS (
    SELECT object_key, CAST(timezone('UTC', last_modified) AS DATE) AS delivered
    FROM object_inventory
    WHERE starts_with(object_key, 'DataLakeV1/ArrivalHub/PendingValidations/Tallyo/') AND NOT ends_with(object_key, '/')),
g AS (SELECT object_key, {_TXN_DT} AS txn_dt FROM v WHERE verdict = 'good')
SELECT g.object_key, f.delivered, count(*) AS good_rows,
       count(*) FILTER (WHERE strptime(g.txn_dt, '%Y%m%d') < f.delivered - INTERVAL 30 DAY) AS late_rows,
       min(g.txn_dt) AS oldest_txn_dt
FROM g JOIN f ON f.object_key = g.object_key
GROUP BY g.object_key, f.delivered
"""
)

CURRENCY_VARIANTS = (
    VALIDATED
    + """
SELECT currency, upper(trim(currency)) AS normalised, currency = upper(trim(currency)) AS canonical, count(*) AS good_rows
FROM v WHERE verdict = 'good'
GROUP BY currency
"""
)

REFERENCE_SQL = {
    "late_records_by_file": LATE_RECORDS_BY_FILE,
    "currency_variants": CURRENCY_VARIANTS,
    "validate_deliveries": VALIDATE_DELIVERIES,
    "incremental_validate": VALIDATE_DELIVERIES,
    "read_transactions": READ_TRANSACTIONS,
    "valid_records": VALID_RECORDS,
    "rejected_records": REJECTED_RECORDS,
    "rule_failure_report": RULE_FAILURE_REPORT,
    "stream_rule_failures": RULE_FAILURE_REPORT,
    "reject_reasons_by_file": REJECT_REASONS_BY_FILE,
    "schema_drift_by_file": SCHEMA_DRIFT_BY_FILE,
    "duplicate_records": DUPLICATE_RECORDS,
    "partition_by_txn_date": PARTITION_BY_TXN_DATE,
    "valid_totals_by_currency_day": VALID_TOTALS_BY_CURRENCY_DAY,
    "sum_valid_total": SUM_VALID_TOTAL,
    "top_sellers_by_total": TOP_SELLERS_BY_TOTAL,
    "route_records": ROUTE_RECORDS,
    "expense_latest_state": EXPENSE_LATEST_STATE,
    "evolve_valid_table": EVOLVE_VALID_TABLE,
}
