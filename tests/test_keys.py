"""Key parsing, decoding, naming and time formatting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakegate.functions import keys


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("out")).first()["out"]


def test_decode_key_plus_escapes_and_malformed_percent(spark):
    df = spark.createDataFrame(
        [("a+b%20c%2B.json",), ("caf%C3%A9",), ("100%.json",), ("x%zz%2",), ("plain.json",), (None,)], "k string"
    )
    got = [r["d"] for r in df.select(keys.decode_key("k").alias("d")).collect()]
    assert got == ["a b c+.json", "café", "100%.json", "x%zz%2", "plain.json", None]


def test_split_parts_of_keys(spark):
    rows = [
        ("DataLakeV1/ArrivalHub/Delivered/Tallyo/f.json",),
        ("DataLakeV1/ArrivalHub/Delivered/Tallyo/2024-02/f.json",),
        ("DataLakeV1/ArrivalHub/Delivered/Kartex/",),
        ("x/f.json",),
    ]
    df = spark.createDataFrame(rows, "k string").select(
        keys.segment_count("k").alias("n"),
        keys.key_root("k").alias("root"),
        keys.zone("k").alias("zone"),
        keys.source_id("k").alias("src"),
        keys.file_name("k").alias("name"),
        keys.is_folder("k").alias("folder"),
    )
    got = [tuple(r) for r in df.collect()]
    assert got[0] == (5, "DataLakeV1/ArrivalHub", "Delivered", "Tallyo", "f.json", False)
    # An extra folder level becomes the source, and the root keeps the zone.
    assert got[1] == (6, "DataLakeV1/ArrivalHub/Delivered", "Tallyo", "2024-02", "f.json", False)
    # A folder marker ends in an empty name.
    assert got[2] == (5, "DataLakeV1/ArrivalHub", "Delivered", "Kartex", "", True)
    assert got[3][0] == 2 and got[3][1] == ""


def test_extension_and_scope_checks(spark):
    df = spark.createDataFrame([("a.json",), (".json",), ("a.JSON",), ("a.json.gz",), ("a.csv",)], "k string")
    assert [r[0] for r in df.select(keys.has_json_extension("k")).collect()] == [True, True, False, False, False]


def test_iso_millis_truncates(spark):
    ts = dt.datetime(2024, 1, 2, 3, 4, 5, 999999)
    got = one(spark, keys.format_iso_millis(F.col("v")), ts, "v timestamp")
    assert got == "2024-01-02T03:04:05.999Z"


def test_object_uri(spark):
    df = spark.createDataFrame([("lake", "a/b c.json")], "b string, k string")
    assert df.select(keys.object_uri("b", "k")).first()[0] == "s3://lake/a/b c.json"
