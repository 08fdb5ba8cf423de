"""Current expense state: the latest event wins, deletions stay, older events change nothing."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from lakegate.plans.reporting import EXPENSE_STATE_COLUMNS, upsert_expense_state
from lakegate.workspace import Lake

COLS = "expenseid string, oid string, eventtype string, state string, seller string, currency string, total string, lastupdatedat string, raw_line string"


def events(spark, rows):
    return spark.createDataFrame(rows, COLS)


def live(spark, table):
    return {r["expenseid"]: r for r in spark.table(table).where(F.col("eventtype") != "DELETED").collect()}


def test_latest_event_wins_and_older_events_change_nothing(spark, scratch):
    lake = Lake(root=scratch, database=f"exp_{uuid.uuid4().hex[:8]}")
    lake.ensure_database(spark)
    table = lake.table("expense_state")
    first = [
        ("e1", "o1", "CREATED", "DRAFT", "S", "EUR", "1.00", "2024-01-01T00:00:00.000Z", "l1"),
        ("e1", "o2", "UPDATED", "PAID", "S", "EUR", "2.00", "2024-01-02T00:00:00.000Z", "l2"),
        ("e1", "o2", "UPDATED", "PAID", "S", "EUR", "2.00", "2024-01-02T00:00:00.000Z", "l2"),
        ("e2", "o3", "CREATED", "DRAFT", "T", "USD", "5.00", "2024-01-01T00:00:00.000Z", "l3"),
        ("e2", "o4", "DELETED", "DRAFT", "T", "USD", "5.00", "2024-01-03T00:00:00.000Z", "l4"),
        ("e3", None, "CREATED", "DRAFT", "U", "GBP", "7.00", "2024-01-01T00:00:00.000Z", "l5"),
        ("e3", "o5", "UPDATED", "PAID", "U", "GBP", "8.00", "2024-01-01T00:00:00.000Z", "l6"),
    ]
    upsert_expense_state(spark, events(spark, first), table, lake)
    state = live(spark, table)
    assert set(state) == {"e1", "e3"}
    assert state["e1"]["total"] == "2.00" and state["e3"]["oid"] == "o5"
    before = {k: tuple(r[c] for c in EXPENSE_STATE_COLUMNS) for k, r in state.items()}
    older = [
        ("e1", "o0", "UPDATED", "DRAFT", "S", "EUR", "9.00", "2023-12-31T00:00:00.000Z", "l7"),
        ("e2", "o9", "UPDATED", "PAID", "T", "USD", "9.00", "2024-01-02T00:00:00.000Z", "l8"),
    ]
    upsert_expense_state(spark, events(spark, older), table, lake)
    after = {k: tuple(r[c] for c in EXPENSE_STATE_COLUMNS) for k, r in live(spark, table).items()}
    assert after == before
