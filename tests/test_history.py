"""Expense history: against plain Python, and with late, repeated and deleted events."""

from __future__ import annotations

import uuid
from collections import defaultdict

from lakegate.operators.upsert import merge_rows, table_buckets
from lakegate.plans import history, reporting
from lakegate.plans.validation import good_records
from lakegate.workspace import Lake


def lake_at(spark, folder: str) -> Lake:
    lake = Lake(root=folder, database=f"history_{uuid.uuid4().hex[:8]}")
    lake.ensure_database(spark)
    return lake


def expected_versions(events: list) -> set[tuple]:
    by_time = defaultdict(dict)
    for e in events:
        last = by_time[e.expenseid].get(e.lastupdatedat)
        rank = (e.oid is not None, e.oid or "", e.raw_line)
        if last is None or rank > last[0]:
            by_time[e.expenseid][e.lastupdatedat] = (rank, e)
    found = set()
    for expense, times in by_time.items():
        order = sorted(times)
        for at, until in zip(order, [*order[1:], None], strict=True):
            e = times[at][1]
            if e.eventtype != "DELETED":
                found.add((expense, at, until, until is None, *[e[c] for c in history.VALUES]))
    return found


def test_all_versions(spark, sf001):
    rows = history.expense_history(spark, sf001).collect()
    assert {tuple(r) for r in rows} == expected_versions(good_records(spark, sf001).collect())
    assert len({(r.expenseid, r.valid_from) for r in rows}) == len(rows) > 0
    current = {(r.expenseid, r.oid, r.total) for r in rows if r.is_current}
    assert current == {(r.expenseid, r.oid, r.total) for r in reporting.expense_latest_state(spark, sf001).collect()}


def test_batches_in_any_order_give_one_history(spark, sf001, scratch):
    good = good_records(spark, sf001).cache()
    lake = lake_at(spark, scratch)
    table = lake.table("expense_history")
    late = good.where("lastupdatedat < '2024-01-20'")
    for batch in (good.where("lastupdatedat >= '2024-01-20'"), late, late.limit(0), late):
        history.upsert_history(spark, batch, table, lake)
    assert {tuple(r) for r in history.versions_of(spark.table(table)).collect()} == expected_versions(good.collect())
    good.unpersist()


def test_state_at_a_time(spark):
    """Made-up events of one expense that is deleted and comes back."""
    rows = [("e", t, "o", kind, "S", "C", "M", "EUR", amount, "") for t, kind, amount in (("1", "CREATED", "1.00"), ("3", "DELETED", "1.00"), ("5", "UPDATED", "2.00"))]
    events = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*history.EVENT, *history.VALUES, "raw_line"]))
    assert [[r.total for r in history.as_of(events, t).collect()] for t in "0123456"] == [[], ["1.00"], ["1.00"], [], [], ["2.00"], ["2.00"]]


def test_upserts_rewrite_only_the_buckets_they_touch(spark, scratch):
    lake = lake_at(spark, scratch)
    table = lake.table("numbers")

    def upsert(rows, buckets=None):
        merge_rows(spark, rows, table, "numbers", "k", lambda d: d.groupBy("k").agg({"v": "max"}).toDF("k", "v"), lake, buckets)

    def files():
        return {r.f for r in spark.table(table).selectExpr("_metadata.file_path f").distinct().collect()}

    upsert(spark.range(200).selectExpr("id k", "id v"), 16)
    before = files()
    upsert(spark.range(1).selectExpr("id k", "-1L v").union(spark.range(1).selectExpr("7L k", "900L v")))
    assert table_buckets(spark, table) == 16 and len(before & files()) >= 14
    assert {r.k: r.v for r in spark.table(table).collect()} == {k: 900 if k == 7 else k for k in range(200)}
