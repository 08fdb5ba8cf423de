"""Append-only ledger: current state, replays and move counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakegate.operators import ledger
from lakegate.plans import intake
from lakegate.plans.inventory import tag_upsert_job
from lakegate.workspace import Lake

T0 = dt.datetime(2024, 1, 1)


def listing(spark):
    rows = [
        ("A/ArrivalHub/Delivered/Src/a.json", T0, [("ProcessStatus", "x")]),
        ("A/ArrivalHub/Delivered/Src/b.json", T0, None),
        ("A/ArrivalHub/Delivered/Src/", T0, None),
    ]
    return spark.createDataFrame(rows, "object_key string, last_modified timestamp, tags array<struct<key:string,value:string>>")


def test_state_follows_the_latest_event_and_counts_moves(spark, scratch):
    path = f"{scratch}/ledger"
    ledger.append(ledger.listing_events(listing(spark)), path)
    state0 = ledger.current_state(ledger.read(spark, path)).select("file_id", "path", "object_key", "tags", "last_modified")
    moved_to = F.when(F.col("object_key").endswith("a.json"), F.lit("A/ArrivalHub/PendingSelection/Src/a.json")).otherwise(F.col("object_key"))
    t1 = F.lit(T0 + dt.timedelta(days=1)).cast("timestamp")
    ledger.append(ledger.change_events(state0, ledger.SEQ_TRIAGE, "triage", moved_to, F.lit("PendingSelection"), t1), path)
    state = {r["file_id"]: r for r in ledger.current_state(ledger.read(spark, path)).collect()}
    assert set(state) == {"A/ArrivalHub/Delivered/Src/a.json", "A/ArrivalHub/Delivered/Src/b.json"}
    a = state["A/ArrivalHub/Delivered/Src/a.json"]
    assert a["object_key"] == "A/ArrivalHub/PendingSelection/Src/a.json" and a["moves"] == 1
    assert a["status"] == "PendingSelection" and a["last_modified"] == T0 + dt.timedelta(days=1)
    assert [tuple(x) for x in a["tags"]] == [("ProcessStatus", "PendingSelection")]
    b = state["A/ArrivalHub/Delivered/Src/b.json"]
    assert b["moves"] == 0 and b["last_modified"] == T0


def test_replaying_events_leaves_the_state_unchanged(spark, scratch):
    path = f"{scratch}/ledger"
    events = ledger.listing_events(listing(spark))
    ledger.append(events, path)
    before = sorted(map(tuple, ledger.current_state(ledger.read(spark, path)).collect()))
    ledger.append(events, path)
    after = sorted(map(tuple, ledger.current_state(ledger.read(spark, path)).collect()))
    assert before == after


def test_a_later_run_leaves_earlier_files_alone(spark):
    lake = Lake.fresh(spark, "two_runs")
    allow = spark.createDataFrame([("Src", "made up for the test", T0)], "source_id string, description string, added_at timestamp")
    schema = "object_key string, last_modified timestamp, tags array<struct<key:string,value:string>>"
    # The first file is newer than the clock of the run that triages it.
    first = ("DataLakeV1/ArrivalHub/Delivered/Src/a.json", T0 + dt.timedelta(seconds=30), None)
    second = ("DataLakeV1/ArrivalHub/Delivered/Src/b.json", T0, None)
    triaged = []
    for rows, at in (([first], "2024-01-01 00:00:00"), ([first, second], "2024-01-02 00:00:00")):
        result, _ = intake.run_intake(spark, spark.createDataFrame(rows, schema), allow, lake, at)
        triaged.append([r["object_key"] for r in result.collect()])
        state = {r["file_id"]: r for r in intake.current_files(spark, lake).collect()}
        if len(triaged) == 1:
            before = state[first[0]]
            assert before["moves"] >= 1 and before["status"] == "PendingValidations"
    assert triaged == [[first[0]], [second[0]]]
    assert state[first[0]] == before


def test_tagging_twice_returns_each_file_once(spark, scratch):
    for _ in range(2):
        tagged = tag_upsert_job(spark, listing(spark), "owner", "x", f"{scratch}/ledger", F.lit(T0).cast("timestamp"))
        assert tagged.count() == 3
