"""Streaming jobs: restarts from the checkpoint neither lose nor repeat rows."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from lakegate.functions.rules import FieldRule
from lakegate.plans.validation import failure_counts
from lakegate.operators import validate as v
from lakegate.streaming import sinks
from lakegate.streaming import triage as st
from lakegate.streaming import validation as sv

PREFIX = "L/ArrivalHub/PendingValidations/Tallyo/"
RULES = [FieldRule(1, "seller", "string"), FieldRule(2, "total", "number", r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$")]


def stage_lines(spark, folder: str, parts: list[list[tuple[str, str]]]) -> None:
    """Write each part as its own file so that a stream sees them one by one."""
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, "object_key string, line string").coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def line_stream(spark, folder: str):
    return spark.readStream.schema("object_key string, line string").option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


# Made-up lines for the test.
PARTS = [
    [(PREFIX + "a.json", json.dumps({"seller": "s", "total": "1"})), (PREFIX + "a.json", "{broken")],
    [(PREFIX + "b.json", json.dumps({"seller": None, "total": "x"})), (PREFIX + "b.json", "")],
    [(PREFIX + "c.json", json.dumps({"seller": "s", "total": "2"})), ("Other/c.json", json.dumps({"seller": "s"}))],
]


def test_incremental_validate_restart_and_rerun(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    stage_lines(spark, src, PARTS[:2])
    q = sv.start_incremental_validate(line_stream(spark, src), RULES, out, ckpt, PREFIX)
    sinks.run_available(q, 300)
    first = sv.verdicts(spark, out).count()
    assert first == 3
    # New input arrives; a restart processes only that.
    stage_lines(spark, f"{src}_more", [])
    spark.createDataFrame(PARTS[2], "object_key string, line string").coalesce(1).write.parquet(f"{src}/part002")
    q = sv.start_incremental_validate(line_stream(spark, src), RULES, out, ckpt, PREFIX)
    sinks.run_available(q, 300)
    # A rerun with no new input adds nothing.
    q = sv.start_incremental_validate(line_stream(spark, src), RULES, out, ckpt, PREFIX)
    sinks.run_available(q, 300)
    rows = sorted((r["object_key"], r["verdict"], tuple(r["failed_rules"])) for r in sv.verdicts(spark, out).collect())
    assert rows == [
        (PREFIX + "a.json", "good", ()),
        (PREFIX + "a.json", "rejected", ("_malformed",)),
        (PREFIX + "b.json", "rejected", ("seller", "total")),
        (PREFIX + "c.json", "good", ()),
    ]
    good = spark.read.parquet(f"{out}/good").count()
    rejected = spark.read.json(f"{out}/rejected").count()
    assert (good, rejected) == (2, 2)


def test_replayed_batch_replaces_its_output(spark, scratch):
    out = f"{scratch}/out"
    batch = spark.createDataFrame([("k", "1")], "object_key string, line string")
    sinks.write_batch_parquet(batch, f"{out}/verdicts", 7)
    sinks.write_batch_parquet(batch, f"{out}/verdicts", 7)
    assert spark.read.parquet(f"{out}/verdicts").count() == 1


def test_rule_failure_counts_survive_a_restart(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    stage_lines(spark, src, PARTS[:1])
    q = sv.start_rule_failure_counts(line_stream(spark, src), RULES, out, ckpt, PREFIX)
    sinks.run_available(q, 300)
    spark.createDataFrame(PARTS[1], "object_key string, line string").coalesce(1).write.parquet(f"{src}/part001")
    spark.createDataFrame(PARTS[2], "object_key string, line string").coalesce(1).write.parquet(f"{src}/part002")
    q = sv.start_rule_failure_counts(line_stream(spark, src), RULES, out, ckpt, PREFIX)
    sinks.run_available(q, 300)
    streamed = sorted(map(tuple, sv.failure_report(spark, out, RULES).collect()))
    all_lines = spark.createDataFrame([r for p in PARTS for r in p], "object_key string, line string")
    batch = sorted(map(tuple, failure_counts(v.validate(v.record_lines(all_lines, PREFIX), RULES), RULES).collect()))
    assert streamed == batch


NOTICE = '{"Records":[{"eventTime":"2024-01-01T00:00:0%dZ","s3":{"bucket":{"name":"b"},"object":{"key":"R/ArrivalHub/Delivered/%s","size":%d}}}]}'


def test_stream_triage_ignores_redeliveries_across_restarts(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    schema = "notice_id bigint, received_at timestamp, body string"
    # Made-up notifications for the test; notice 1 is delivered again later.
    first = [(1, "2024-01-01 00:00:01", NOTICE % (1, "Tallyo/a.json", 10)), (2, "2024-01-01 00:00:02", NOTICE % (2, "Acme/b.json", 5))]
    again = [(1, "2024-01-01 05:00:00", NOTICE % (1, "Tallyo/a.json", 10)), (3, "2024-01-01 05:00:01", NOTICE % (3, "Tallyo/c.csv", 1)), (4, "2024-01-01 05:00:02", '{"Event": "test"}')]
    allow = spark.createDataFrame([("Tallyo",)], "source_id string")
    for i, rows in enumerate([first, again]):
        spark.createDataFrame(rows, "notice_id bigint, received_at string, body string").select(
            "notice_id", F.to_timestamp("received_at").alias("received_at"), "body"
        ).coalesce(1).write.parquet(f"{src}/part{i}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
        sinks.run_available(st.start_stream_triage(stream, allow, out, ckpt), 300)
    rows = sorted((r["object_key"], r["status"], r["reason"]) for r in st.triaged_files(spark, out).collect())
    assert rows == [
        ("R/ArrivalHub/Delivered/Acme/b.json", "Rejected", "unknown_source"),
        ("R/ArrivalHub/Delivered/Tallyo/a.json", "PendingSelection", None),
        ("R/ArrivalHub/Delivered/Tallyo/c.csv", "Rejected", "bad_extension"),
    ]
    assert spark.read.parquet(f"{out}/ledger").count() == 3
    assert spark.read.json(f"{out}/errors").count() == 2


def test_restart_after_a_stop_between_the_two_sinks(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    stage_lines(spark, src, PARTS)
    # The state a stop leaves behind: batch 0 wrote its good rows (here: wrong
    # ones, to show they get replaced) but neither its rejected rows nor a commit.
    stale = spark.createDataFrame([(PREFIX + "zzz.json", "x", "1")], "object_key string, seller string, total string")
    sinks.write_batch_parquet(stale, f"{out}/good", 0)
    q = sv.start_incremental_validate(line_stream(spark, src), RULES, out, ckpt, PREFIX)
    sinks.run_available(q, 300)
    good = sorted(r["object_key"] for r in spark.read.parquet(f"{out}/good").collect())
    assert good == [PREFIX + "a.json", PREFIX + "c.json"]
    assert spark.read.json(f"{out}/rejected").count() == 2
    assert sv.verdicts(spark, out).count() == 4


def test_batches_are_not_held_in_memory(spark, scratch, monkeypatch):
    """Good and rejected rows come from the written verdicts, in reads that Spark can split."""
    held = []
    lines = spark.createDataFrame([row for part in PARTS for row in part], "object_key string, line string")
    for name in ("persist", "cache"):
        monkeypatch.setattr(type(lines), name, lambda df, *level: held.append(df) or df)
    stage_lines(spark, f"{scratch}/src", PARTS)
    q = sv.start_incremental_validate(line_stream(spark, f"{scratch}/src"), RULES, f"{scratch}/out", f"{scratch}/ckpt", PREFIX)
    sinks.run_available(q, 300)
    assert not held
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/out/good").select("object_key", "seller", "total").collect())) == [
        (PREFIX + "a.json", "s", "1"),
        (PREFIX + "c.json", "s", "2"),
    ]
    rejected = spark.read.json(f"{scratch}/out/rejected").select("object_key", "failed_rules", "raw_line").collect()
    assert sorted(map(tuple, rejected)) == [
        (PREFIX + "a.json", ["_malformed"], "{broken"),
        (PREFIX + "b.json", ["seller", "total"], PARTS[1][0][1]),
    ]


def test_intake_counts_survive_a_restart(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    schema = "notice_id bigint, received_at timestamp, body string"
    allow = spark.createDataFrame([("Tallyo",)], "source_id string")
    # Made-up notifications for the test; notice 1 is delivered twice.
    batches = [
        [(1, "2024-01-01 00:00:01", NOTICE % (1, "Tallyo/a.json", 10)), (2, "2024-01-01 00:00:02", NOTICE % (2, "Acme/b.json", 5))],
        [(1, "2024-01-01 09:00:00", NOTICE % (1, "Tallyo/a.json", 10)), (3, "2024-01-01 09:00:01", NOTICE % (3, "Tallyo/c.json", 1))],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "notice_id bigint, received_at string, body string").select(
            "notice_id", F.to_timestamp("received_at").alias("received_at"), "body"
        ).coalesce(1).write.parquet(f"{src}/part{i}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
        sinks.run_available(st.start_intake_counts(stream, allow, out, ckpt), 300)
    counts = sorted(map(tuple, st.current_counts(spark, out).collect()))
    assert counts == [("Acme", "Rejected", 1), ("Tallyo", "PendingSelection", 2)]


def test_second_run_over_a_folder_adds_no_rows(spark, sf0001):
    """Runs over one folder share a checkpoint, so the second finds nothing new."""
    from lakegate.plans import streams, validation

    first = streams.incremental_validate(spark, sf0001).count()
    again = streams.incremental_validate(spark, sf0001).count()
    assert first == again == validation.validate_deliveries(spark, sf0001).count() > 0
