"""Scheduled runs over one lake: each file once, and repeated runs change nothing."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from lakegate.plans import notices, schedule
from lakegate.sinks import versions
from lakegate.sources.notices import parse_arrivals
from lakegate.workspace import Lake

DAY = timedelta(days=1)
DELIVERED = "DataLakeV1/ArrivalHub/Delivered"
START = datetime(2024, 1, 2, tzinfo=timezone.utc)


def notice(number: int, received: str, key: str, created: str) -> tuple:
    """A made-up notification of one created object."""
    record = {"eventTime": created, "eventName": "ObjectCreated:Put", "s3": {"bucket": {"name": "b"}, "object": {"key": key, "size": 1}}}
    return number, datetime.fromisoformat(received), json.dumps({"Records": [record]})


def test_daily_runs_triage_on_arrival_and_promote_a_day_later(spark, sf0001):
    found = {(r.bucket, r.object_key, r.event_time): r for r in schedule.scheduled_intake(spark, sf0001).collect()}
    announced = parse_arrivals(notices.notices(spark, sf0001)).groupBy("bucket", "object_key", "event_time").agg(F.min("received_at").alias("at"))
    arrived = {(r.bucket, r.object_key, r.event_time): r["at"] for r in announced.collect()}
    triaged = notices.triage_arrivals(spark, sf0001).collect()
    assert len(triaged) == len(found) > 0
    for r in triaged:
        own = found[r.bucket, r.object_key, r.event_time]
        received = arrived[r.bucket, r.object_key, r.event_time]
        due = received.replace(hour=0, minute=0, second=0, microsecond=0) + DAY
        waits = r.status == "PendingSelection" and not r.held
        assert (own.triaged_at, own.promoted_at) == (due, due + DAY if waits else None)
        assert own.status == ("PendingValidations" if waits else r.status)
        assert own.moves == (0 if r.held else 2 if waits else 1)


def test_repeats_and_restarts(spark, monkeypatch):
    """Made-up files: one is announced again a month later, one arrives exactly at a run's start."""
    allow = spark.createDataFrame([("Src",)], "source_id string")
    rows = [
        notice(1, "2024-01-01 10:00:00+00:00", f"{DELIVERED}/Src/a.json", "2024-01-01T09:00:00Z"),
        notice(2, "2024-01-02 00:00:00+00:00", f"{DELIVERED}/Src/b.json", "2024-01-01T23:59:59Z"),
        notice(3, "2024-02-01 10:00:00+00:00", f"{DELIVERED}/Src/a.json", "2024-01-01T09:00:00Z"),
    ]
    sent = spark.createDataFrame(rows, "notice_id long, received_at timestamp, body string")
    lake = Lake.fresh(spark, "schedule_test")
    schedule.open_lake(spark, lake)
    log = lake.path(schedule.LOG)

    def state() -> list[tuple]:
        return sorted((r.object_key[-6:], r.triaged_at.day, r.current_key, r.moves) for r in schedule.files_of_lake(spark, lake).collect())

    schedule.catch_up(spark, sent, allow, lake, START)
    assert [s[:2] for s in state()] == [("a.json", 2)]
    before = versions.latest(spark, log)
    schedule.catch_up(spark, sent, allow, lake, START)
    assert versions.latest(spark, log) == before

    with monkeypatch.context() as patched:
        patched.setattr(schedule.versions, "publish", lambda *_: 1 / 0)
        try:
            schedule.catch_up(spark, sent, allow, lake, START + DAY)
        except ZeroDivisionError:
            pass
    assert [s[:2] for s in state()] == [("a.json", 2)]
    schedule.catch_up(spark, sent, allow, lake, START + DAY)
    assert [(s[0], s[1], s[3]) for s in state()] == [("a.json", 2, 2), ("b.json", 3, 1)]
    assert schedule.is_waiting(spark, lake)
    schedule.catch_up(spark, sent, allow, lake, START + 40 * DAY)
    assert [(s[0], s[1], s[3]) for s in state()] == [("a.json", 2, 2), ("b.json", 3, 2)]
    assert not schedule.is_waiting(spark, lake)
