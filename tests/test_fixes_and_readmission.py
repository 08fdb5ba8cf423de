"""Open fix requests and readmitted files, against plain Python over the collected rows."""

from __future__ import annotations

import re
import uuid
from collections import defaultdict

from pyspark.sql import functions as F

from lakegate.operators import ledger
from lakegate.plans import fixes, notices, readmission, validation
from lakegate.workspace import Lake


def test_open_requests(spark, sf001):
    good = validation.good_records(spark, sf001).collect()
    ids = {r.oid for r in good if r.oid is not None}
    latest: dict[str, str] = {}
    for r in good:
        latest[r.expenseid] = max(latest.get(r.expenseid, ""), r.lastupdatedat)
    expected = defaultdict(list)
    for r in validation.rejected_records(spark, sf001).collect():
        usable = not {"expenseid", "lastupdatedat", "_malformed"} & set(r.failed_rules)
        if r.oid not in ids and not (usable and latest.get(r.expenseid, "") > r.lastupdatedat):
            expected[r.raw_line, r.oid, r.expenseid, tuple(r.failed_rules)].append(r.object_key)
    rows = fixes.source_fix_requests(spark, sf001).collect()
    found = {(r.raw_line, r.oid, r.expenseid, tuple(r.failed_rules)): (r.occurrences, r.files, r.first_file) for r in rows}
    assert found == {k: (len(v), len(set(v)), min(v)) for k, v in expected.items()} and len(found) == len(rows) > 0


def test_good_records_settle_requests(spark):
    """Made-up lines: settled by id, by a later event, and three that stay open."""
    schema = "object_key string, oid string, expenseid string, lastupdatedat string, failed_rules array<string>, raw_line string"
    rejected = [
        ("f", "o1", "e1", "5", ["total"], "by id"),
        ("f", None, "e2", "5", ["total"], "by a later event"),
        ("f", None, "e2", "9", ["total"], "newer"),
        ("g", None, "e2", "5", ["lastupdatedat"], "undated"),
        ("f", None, None, None, ["_malformed"], "{"),
        ("g", None, None, None, ["_malformed"], "{"),
    ]
    good = [("f", "o1", "e9", "1", [], ""), ("f", None, "e2", "7", [], "")]
    found = fixes.open_requests(spark.createDataFrame(rejected, schema), spark.createDataFrame(good, schema)).collect()
    assert {(r.raw_line, r.occurrences, r.files) for r in found} == {("newer", 1, 1), ("undated", 1, 1), ("{", 2, 2)}


def test_good_records_are_never_broadcast(spark):
    """Made-up lines: columns that look small beside a wide one may still hold every delivered id."""
    schema = "object_key string, oid string, expenseid string, lastupdatedat string, failed_rules array<string>, raw_line string"
    rejected = [("f", None, None, None, ["_malformed"], "o1"), ("f", None, "e1", "1", ["expenseid"], "e1"), ("f", "o1", "e1", "1", ["total"], "x")]
    good = spark.createDataFrame([("f", "o1", "e1", "2", [], "")], schema)
    found = fixes.open_requests(spark.createDataFrame(rejected, schema), good)
    assert {r.raw_line for r in found.collect()} == {"o1", "e1"}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") >= 2 and "Broadcast" not in plan


def test_readmitted_files(spark, sf001):
    sources = defaultdict(set)
    for r in notices.triage_arrivals(spark, sf001).where("reason = 'unknown_source'").collect():
        sources[r.file_name].add(r.source_id)
    shape = re.compile(r"DataLakeV1/ArrivalHub/Rejected//\d{8}_\d{6}_[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}_(.*)", re.S)
    expected = {}
    for r in spark.read.parquet(f"{sf001}/object_inventory.parquet").collect():
        name = shape.fullmatch(r.object_key)
        if name and "Acme" in sources[name[1]]:
            back = sources[name[1]] == {"Acme"} and name[1].endswith(".json")
            expected[r.object_key] = (name[1], back, f"DataLakeV1/ArrivalHub/PendingSelection/Acme/20240301_000000_{name[1]}" if back else None)
    found = readmission.readmit_rejected_files(spark, sf001).collect()
    assert {r.object_key: (r.file_name, r.readmitted, r.destination_key) for r in found} == expected and found


def test_files_go_back_once(spark, scratch):
    """Made-up files: one source, two possible sources, and another extension."""
    lake = Lake(root=scratch, database=f"readmission_{uuid.uuid4().hex[:8]}")
    head = "DataLakeV1/ArrivalHub/Rejected//20240101_000000_"
    keys = [f"{head}{uuid.uuid4()}_{name}" for name in ("a.json", "b.json", "c.csv", "d.json")]
    tags = "array(struct('ProcessStatus' as key, 'Rejected' as value), struct('x' as key, 'y' as value))"
    listing = spark.createDataFrame([(k,) for k in keys], "object_key string").selectExpr("*", f"{tags} tags", "timestamp'2024-01-01' last_modified")
    ledger.append(ledger.listing_events(listing), lake.path("_ledger"))
    announced = [("a.json", "Acme"), ("a.json", "Acme"), ("b.json", "Acme"), ("b.json", "Other"), ("c.csv", "Acme"), ("d.json", "Other")]
    triaged = spark.createDataFrame(announced, "file_name string, source_id string").withColumn("reason", F.lit("unknown_source"))
    runs = [readmission.readmit(spark, lake, triaged, "Acme", "2024-03-01 00:00:00").collect() for _ in range(2)]
    assert [{(r.file_name, r.readmitted) for r in run} for run in runs] == [
        {("a.json", True), ("b.json", False), ("c.csv", False)},
        {("b.json", False), ("c.csv", False)},
    ]
    events = ledger.read(spark, lake.path("_ledger")).where("action = 'readmitted'").collect()
    assert [({t.key: t.value for t in e.tags}, e.status) for e in events] == [({"ProcessStatus": "PendingSelection", "x": "y"}, "PendingSelection")]


def test_many_files_that_share_a_name(spark):
    """Made-up listing: one name under many folders and stamps."""
    listed = spark.range(500).selectExpr("concat('r/Delivered/s', id, '/a_b.json') object_key").union(
        spark.range(300).selectExpr("concat('r/Pending/s/', id, '_a_b.json') object_key")
    )
    announced = spark.range(400, 600).selectExpr("concat('r/Delivered/s', id, '/a_b.json') object_key").union(spark.sql("SELECT 'r/Delivered/s/c.json'"))
    rows = notices.reconcile(announced, listed).groupBy("status", "matches").count().collect()
    assert {tuple(r) for r in rows} == {("in_place", 301, 100), ("moved", 300, 100), ("missing", 0, 1)}
