"""Listing files, reading JSON, dropping fields, filtering rows and allowlist joins."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from lakegate.operators.projection import drop_fields, filter_rows
from lakegate.operators.triage import allowlist_anti, allowlist_semi
from lakegate.sources.allowlist import allowlist_from_string
from lakegate.sources.manifest import scan_manifest
from lakegate.sources.records import scan_json, scan_lines


def test_scan_manifest_lists_files_with_time_and_size(spark, scratch):
    root = os.path.join(scratch, "bucket")
    os.makedirs(os.path.join(root, "DataLakeV1/ArrivalHub/Delivered/Tallyo"))
    with open(os.path.join(root, "DataLakeV1/ArrivalHub/Delivered/Tallyo/a b.json"), "w") as f:
        f.write('{"x": 1}\n')
    t = time.time()
    got = scan_manifest(spark, root, "lake", "DataLakeV1/ArrivalHub/Delivered").collect()
    assert [(r["bucket"], r["object_key"], r["size"]) for r in got] == [("lake", "DataLakeV1/ArrivalHub/Delivered/Tallyo/a b.json", 9)]
    assert abs(got[0]["last_modified"].timestamp() - t) < 120
    assert got[0]["tags"] is None


def test_scan_json_with_explicit_schema(spark, scratch):
    path = os.path.join(scratch, "records")
    os.makedirs(path)
    with open(os.path.join(path, "part.json"), "w") as f:
        f.write('{"seller": "s", "createdAt": "x"}\n{"seller": 5}\n')
    rows = scan_json(spark, path, "seller string, createdat string").collect()
    assert [tuple(r) for r in rows] == [("s", None), ("5", None)]
    lines = scan_lines(spark, path).collect()
    assert len(lines) == 2 and lines[0]["object_key"].endswith("part.json")


def test_drop_fields_top_level_and_nested(spark):
    df = spark.createDataFrame([((("o1", "x"),), "s", ("a", "b"))], "_id struct<oid:string>, seller string, r struct<a:string,b:string>")
    assert drop_fields(df, ["_id", "_id.oid"]).columns == ["seller", "r"]
    assert drop_fields(df, ["_id.oid"]).columns == ["seller", "r"]
    out = drop_fields(df, ["r.a", "missing.x"])
    assert out.schema["r"].dataType.fieldNames() == ["b"]


def test_filter_rows_by_column_or_python_function(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id int, v string")
    assert [r["id"] for r in filter_rows(df, F.col("v") != "a").collect()] == [3]

    def odd(row):
        return row["id"] % 2 == 1

    assert sorted(r["id"] for r in filter_rows(df, odd).collect()) == [1, 3]


def test_allowlist_semi_and_anti(spark):
    allow = allowlist_from_string(spark, "Tallyo,CardFeed")
    files = spark.createDataFrame([("Tallyo",), ("tallyo",), ("Card",), ("CardFeed",), ("",)], "source_id string")
    assert sorted(r[0] for r in allowlist_semi(files, allow).collect()) == ["CardFeed", "Tallyo"]
    assert sorted(r[0] for r in allowlist_anti(files, allow).collect()) == ["", "Card", "tallyo"]


def test_scan_manifest_of_an_empty_folder_is_empty(spark, scratch):
    root = os.path.join(scratch, "empty")
    os.makedirs(os.path.join(root, "x"))
    assert scan_manifest(spark, root, "lake", "x").count() == 0


def test_crawler_reads_all_files_or_a_sample(spark, scratch):
    import uuid

    from lakegate.sources.schema import crawl_folder

    folder = os.path.join(scratch, "deliveries")
    os.makedirs(folder)
    # Made-up delivery files for the test.
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write('{"seller": "s", "total": "1"}\n\n{"seller": null, "n": 1}\n[]\n')
    with open(os.path.join(folder, "b.json"), "w") as f:
        f.write('{"seller": 5, "createdAt": "x"}\n')
    db = f"crawl_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/catalog'")
    full = {r["field_name"]: (r["kinds"], r["lines_with_field"]) for r in crawl_folder(spark, folder, f"{db}.t").collect()}
    assert full == {
        "seller": (["number", "string"], 3),
        "total": (["string"], 1),
        "n": (["number"], 1),
        "createdAt": (["string"], 1),
    }
    assert set(spark.table(f"{db}.t").columns) == {"seller", "total", "n", "createdAt"}
    sampled = {r["field_name"] for r in crawl_folder(spark, folder, f"{db}.s", sample=1).collect()}
    assert sampled == {"seller", "total", "n"}


def test_file_names_with_plus_percent_and_spaces(spark, scratch):
    root = os.path.join(scratch, "odd")
    os.makedirs(os.path.join(root, "A/ArrivalHub/Delivered/Src"))
    name = "my+file 100%é.json"
    with open(os.path.join(root, "A/ArrivalHub/Delivered/Src", name), "w") as f:
        f.write('{"x": 1}\n')
    keys = [r["object_key"] for r in scan_manifest(spark, root, "lake").collect()]
    assert keys == ["A/ArrivalHub/Delivered/Src/" + name]
    lines = scan_lines(spark, os.path.join(root, "A/ArrivalHub/Delivered/Src")).collect()
    assert lines[0]["object_key"].endswith("/" + name)


def test_every_listed_job_is_a_function():
    from lakegate.__main__ import jobs

    found = jobs()
    assert len(found) == 59 and all(callable(f) for f in found.values())


def test_command_line_runner_writes_a_result(spark, sf0001, scratch):
    from lakegate.__main__ import main

    out = os.path.join(scratch, "out")
    assert main(["rule_failure_report", sf0001, "--out", out, "--format", "json"]) == 0
    rows = spark.read.json(out).collect()
    assert len(rows) == 14 and {"rule_id", "failed_lines"} <= set(rows[0].asDict())
