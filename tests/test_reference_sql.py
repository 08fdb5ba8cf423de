"""Every query with reference SQL returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb
import pytest

from lakegate.plans import (
    intake,
    intake_sql,
    inventory,
    inventory_sql,
    notices,
    notices_sql,
    quality,
    reporting,
    routing,
    streams,
    validation,
    validation_sql,
)

REFERENCE = {
    **inventory_sql.REFERENCE_SQL,
    **notices_sql.REFERENCE_SQL,
    **intake_sql.REFERENCE_SQL,
    **validation_sql.REFERENCE_SQL,
}

QUERIES = {
    "parse_object_keys": inventory.parse_object_keys,
    "list_prefix_files": inventory.list_prefix_files,
    "settled_files": inventory.settled_files,
    "tag_lookup": inventory.tag_lookup,
    "tag_upsert": inventory.tag_upsert,
    "tag_update_if": inventory.tag_update_if,
    "held_placeholders": inventory.held_placeholders,
    "unknown_source_files": inventory.unknown_source_files,
    "stuck_deliveries": inventory.stuck_deliveries,
    "pending_backlog_by_zone": inventory.pending_backlog_by_zone,
    "empty_deliveries": inventory.empty_deliveries,
    "orphan_lines": inventory.orphan_lines,
    "parse_arrivals": notices.parse_arrivals,
    "delivery_error_report": notices.delivery_error_report,
    "daily_intake_by_source": notices.daily_intake_by_source,
    "notice_redeliveries": notices.notice_redeliveries,
    "reconcile_notices_inventory": notices.reconcile_notices_inventory,
    "unannounced_files": notices.unannounced_files,
    "stream_intake_counts": streams.stream_intake_counts,
    "promote_settled": intake.promote_settled,
    "intake_end_to_end": intake.intake_end_to_end,
    "archive_raw_deliveries": intake.archive_raw_deliveries,
    "validate_deliveries": validation.validate_deliveries,
    "incremental_validate": streams.incremental_validate,
    "read_transactions": validation.read_transactions,
    "valid_records": validation.valid_records,
    "rejected_records": validation.rejected_records,
    "rule_failure_report": validation.rule_failure_report,
    "stream_rule_failures": streams.stream_rule_failures,
    "reject_reasons_by_file": validation.reject_reasons_by_file,
    "schema_drift_by_file": validation.schema_drift_by_file,
    "duplicate_records": validation.duplicate_records,
    "partition_by_txn_date": validation.partition_by_txn_date,
    "valid_totals_by_currency_day": reporting.valid_totals_by_currency_day,
    "sum_valid_total": reporting.sum_valid_total,
    "top_sellers_by_total": reporting.top_sellers_by_total,
    "route_records": routing.route_records,
    "expense_latest_state": reporting.expense_latest_state,
    "evolve_valid_table": validation.evolve_valid_table,
    "late_records_by_file": quality.late_records_by_file,
    "currency_variants": quality.currency_variants,
}

TABLES = ["source_allowlist", "field_rules", "object_inventory", "arrival_notices", "txn_lines"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 4)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_every_reference_has_a_query():
    assert set(REFERENCE) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, sf001, name):
    df = QUERIES[name](spark, sf001)
    got = Counter(tuple(norm(x) for x in r) for r in df.collect())
    rel = duck(sf001).sql(REFERENCE[name])
    expected = Counter(tuple(norm(x) for x in r) for r in rel.fetchall())
    assert list(df.columns) == list(rel.columns)
    assert got == expected
