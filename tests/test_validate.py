"""Validation over small hand-built lines, including odd ones."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from lakegate.functions.rules import FieldRule
from lakegate.operators import validate as v
from lakegate.plans.validation import run_validation
from lakegate.sinks.tables import field_name
from lakegate.workspace import Lake

TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}.[0-9]{3}Z$"
NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
RULES = [
    FieldRule(1, "seller", "string"),
    FieldRule(2, "time", "timestamp", TIMESTAMP),
    FieldRule(3, "taxrecoverable", "range", min_value=0.0, max_value=1.0),
    FieldRule(4, "total", "number", NUMBER),
]
PREFIX = "lake/ArrivalHub/PendingValidations/Src/"

GOOD = {"_id": {"oid": "a1"}, "seller": "S", "time": "2024-01-02T03:04:05.678Z", "taxrecoverable": 0.5, "total": "12.5"}

# Made-up lines for the test: good, odd and broken records.
LINES = [
    json.dumps(GOOD),
    json.dumps(GOOD),  # an exact repeat counts twice
    json.dumps({**GOOD, "total": 12.5}),  # numeric total
    json.dumps({**GOOD, "seller": None, "taxrecoverable": 2}),  # two failures
    '{"_id": {"oid": "a1"}, "seller": "S", "seller": 5, "time": "2024-01-02T03:04:05.678Z", "taxrecoverable": 0, "total": "1"}',
    json.dumps({**GOOD, "time": "2024-01-02T03:04:05.678Z\n", "total": "+.5", "note": "extra"}),
    json.dumps({k: GOOD[k] for k in GOOD if k != "time"} | {"Time": GOOD["time"]}),  # wrong case
    '{"seller": "S", "time": "2024-01-02T03:04:05',  # truncated
    "[]",
    "null",
    "   ",
    "{'seller': 'S', 'time': '2024-01-02T03:04:05.678Z', 'taxrecoverable': 0.5, 'total': '1'}",  # not JSON
    '{"seller": "S", "time": "2024-01-02T03:04:05.678Z", "taxrecoverable": NaN, "total": "1"}',  # not JSON
]


def lines_df(spark):
    return spark.createDataFrame([(PREFIX + "f.json", line) for line in LINES] + [("other/f.json", LINES[0])], "object_key string, line string")


def test_verdicts_and_failed_rules(spark):
    out = v.validate(v.record_lines(lines_df(spark), PREFIX), RULES).select("raw_line", "verdict", "failed_rules", "oid").collect()
    got = [(r["verdict"], r["failed_rules"]) for r in out]
    assert got == [
        ("good", []),
        ("good", []),
        ("rejected", ["total"]),
        ("rejected", ["seller", "taxrecoverable"]),
        ("rejected", ["seller"]),  # the last of a repeated key counts
        ("good", []),
        ("rejected", ["time"]),
        ("rejected", ["_malformed"]),
        ("rejected", ["_malformed"]),
        ("rejected", ["_malformed"]),
        ("rejected", ["_malformed"]),
        ("rejected", ["_malformed"]),
    ]
    assert out[0]["oid"] == "a1" and out[7]["oid"] is None


def test_good_and_rejected_partition_the_input(spark):
    validated = v.validate(v.record_lines(lines_df(spark), PREFIX), RULES)
    total = validated.count()
    assert v.good_rows(validated).count() + v.rejected_rows(validated).count() == total == len(LINES) - 1


def test_typed_read_keeps_malformed_lines_visible(spark):
    rows = v.read_transactions(v.record_lines(lines_df(spark), PREFIX), RULES).collect()
    numeric = rows[2]
    assert numeric["total"] == "12.5" and numeric["taxrecoverable"] == 0.5
    broken = rows[7]
    assert broken["malformed"] and broken["seller"] is None and broken["raw_line"] == LINES[7]


def test_extra_fields_of_records(spark):
    df = v.parse_records(v.record_lines(lines_df(spark), PREFIX))
    extras = df.select(v.extra_fields("record", ["_id"] + [r.field for r in RULES]).alias("x")).collect()
    assert extras[5]["x"] == ["note"]
    assert extras[6]["x"] == ["Time"]


def test_validation_plan_stays_in_the_jvm_without_shuffles(spark):
    plan = v.validate(v.record_lines(lines_df(spark), PREFIX), RULES)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_prefix_filter_reaches_the_scan(spark, scratch):
    path = f"{scratch}/lines"
    lines_df(spark).write.parquet(path)
    plan = v.record_lines(spark.read.parquet(path), PREFIX)._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(object_key," in plan


def test_spread_only_fans_out_small_inputs(spark):
    from lakegate.operators.sizing import spread

    small = spark.range(10).coalesce(1)
    assert spread(small, min_partitions=64).rdd.getNumPartitions() == 8
    assert spread(small, min_partitions=4).rdd.getNumPartitions() == 4
    wide = spark.range(100).repartition(16)
    assert spread(wide, min_partitions=8) is wide


def test_text_after_a_record_makes_the_line_malformed(spark):
    good = json.dumps(GOOD)
    tails = [" x", "}", ",", "]", "{}", good, f",{good}]", ',"seller":"T"', '],"x":[1', ',"__end":7} x']
    lines = [good, f" {good}\t"] + [good + tail for tail in tails]
    df = spark.createDataFrame([(PREFIX + "f.json", line) for line in lines], "object_key string, line string")
    rows = v.validate(df, RULES).collect()
    assert [r["malformed"] for r in rows] == [False, False] + [True] * len(tails)
    assert {(r["oid"], r["seller"], r["total"]) for r in rows[2:]} == {(None, None, None)}
    assert [r["malformed"] for r in v.parse_records(df).collect()] == [r["malformed"] for r in rows]


def test_numbers_in_text_fields_keep_their_spelling(spark):
    template = r'{"a": {"n": [1.50, "2\\"]}, "seller": "x 1.0 \"7\"", "taxrecoverable": 0.50, "total": %s}'
    numbers = ["12.50", "1e3", "-0.10", "1E+2", "12345678901234567890123.0"]
    df = spark.createDataFrame([("k", template % n) for n in numbers], "object_key string, line string")
    rows = v.read_transactions(df, RULES).collect()
    assert [r["total"] for r in rows] == numbers
    assert {(r["seller"], r["taxrecoverable"]) for r in rows} == {('x 1.0 "7"', 0.5)}


def test_extra_fields_that_differ_in_case_get_their_own_columns(spark):
    extras = [{"Seller": "a"}, {"object_key": "b"}, {"note": "c"}, {"Note": "d"}, {"": "e"}]
    rules = [*RULES]
    lake = Lake.fresh(spark, "clashing_fields")
    df = spark.createDataFrame([("k", json.dumps(GOOD | extra)) for extra in extras], "object_key string, line string")
    for _ in range(2):
        run = run_validation(spark, df, rules, lake)
    table = spark.table(run.table)
    base = ["object_key", *[r.field for r in rules]]
    held = {field_name(c): c.name for c in table.schema if c.name not in base}
    assert sorted(held) == ["", "Note", "Seller", "note", "object_key"]
    for extra in extras:
        (name, value), = extra.items()
        found = [r[0] for r in table.select(F.col(f"`{held[name]}`").cast("string")).collect() if r[0] is not None]
        assert found == [value] * 2
