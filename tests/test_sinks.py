"""Sinks: catalog tables that grow columns, JSON quarantine and the raw archive."""

from __future__ import annotations

import uuid

import pytest

from lakegate.sinks import files as file_sinks
from lakegate.sinks.tables import SchemaChangeError, append_to_table


def test_append_grows_columns_and_refuses_type_changes(spark, scratch):
    db = f"sinktest_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/catalog'")
    table = f"{db}.t"
    append_to_table(spark, spark.createDataFrame([("a", 1.0)], "k string, x double"), table, f"{scratch}/t")
    append_to_table(spark, spark.createDataFrame([("b", 2.0, "n")], "k string, x double, note string"), table, f"{scratch}/t")
    rows = sorted(map(tuple, spark.table(table).collect()))
    assert rows == [("a", 1.0, None), ("b", 2.0, "n")]
    with pytest.raises(SchemaChangeError):
        append_to_table(spark, spark.createDataFrame([("c", "oops")], "k string, x string"), table, f"{scratch}/t")
    assert spark.table(table).count() == 2


def test_quarantine_keeps_null_fields(spark, scratch):
    df = spark.createDataFrame([("k", None, ["seller"])], "object_key string, seller string, failed_rules array<string>")
    file_sinks.write_quarantine(df, f"{scratch}/q")
    text = spark.read.text(f"{scratch}/q").first()[0]
    assert '"seller":null' in text


def test_archive_keeps_lines_and_text_dates(spark, scratch):
    # Made-up lines for the test, including a blank one and a broken one.
    lines = spark.createDataFrame(
        [("Tallyo", "20240102", '{"a": 1}'), ("Tallyo", "20240102", ""), ("Kartex", "20240301", '{"b": ')],
        "source_id string, dlv_dt string, line string",
    )
    root = f"{scratch}/RawData"
    file_sinks.write_raw_archive(lines, root, ["Kartex", "Tallyo"])
    back = file_sinks.read_raw_archive(spark, root)
    assert dict(back.dtypes)["dlv_dt"] == "string"
    got = sorted(map(tuple, back.select("source_id", "dlv_dt", "line").collect()))
    assert got == [("Kartex", "20240301", '{"b": '), ("Tallyo", "20240102", ""), ("Tallyo", "20240102", '{"a": 1}')]


def test_txn_date_partitions_keep_a_null_partition(spark, scratch):
    df = spark.createDataFrame([("a", "20240101"), ("b", None)], "k string, txn_dt string")
    file_sinks.write_by_txn_date(df, f"{scratch}/by_dt")
    back = spark.read.schema("k string, txn_dt string").parquet(f"{scratch}/by_dt")
    assert sorted(back.collect(), key=lambda r: r["k"]) == [("a", "20240101"), ("b", None)]
