"""Field rules: kinds, bounds and Python-compatible pattern matching."""

from __future__ import annotations

import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakegate.functions import records
from lakegate.functions.rules import FieldRule, check_value, python_match_pattern
from lakegate.operators.validate import with_rule_fields

TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}.[0-9]{3}Z$"
NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def passes(spark, rule: FieldRule, values: list) -> list[bool]:
    """Evaluate one rule over records holding each value under the rule's field."""
    lines = [json.dumps({rule.field: v}) if v is not records else "{}" for v in values]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    fields = with_rule_fields(df, [rule])
    return [row[0] for row in fields.select(check_value(rule, "_value0", "_kind0")).collect()]


def test_string_rule_accepts_any_string_only(spark):
    rule = FieldRule(1, "seller", "string")
    missing = records  # sentinel: the field is absent
    assert passes(spark, rule, ["", "x", None, 12, True, {"a": 1}, ["a"], missing]) == [
        True, True, False, False, False, False, False, False,
    ]


def test_timestamp_rule_checks_shape_only(spark):
    rule = FieldRule(4, "createdat", "timestamp", TIMESTAMP)
    ok = ["2023-05-03T08:54:17.000Z", "2023-05-03T08:54:17,000Z", "2023-13-45T25:61:61.000Z", "2023-05-03T08:54:17.000Z\n"]
    bad = ["2023-05-03T08:54:17Z", "2023-05-03T08:54:17.000+00:00", None, 1704067200, "2023-05-03T08:54:17.000Z\n\n"]
    assert passes(spark, rule, ok) == [True] * len(ok)
    assert passes(spark, rule, bad) == [False] * len(bad)


def test_range_rule_needs_a_number_within_bounds(spark):
    rule = FieldRule(11, "taxrecoverable", "range", min_value=0.0, max_value=1.0)
    assert passes(spark, rule, [0, 0.5, 1, 1.0]) == [True] * 4
    assert passes(spark, rule, [-0.1, 1.5, None, "0.5", True]) == [False] * 5


def test_number_rule(spark):
    rule = FieldRule(13, "total", "number", NUMBER)
    ok = ["1.5", "-0", "+.5", "5.", "1.5\n", "1234567890123456789012345"]
    bad = ["", ".", "1e3", "1,5", " 1", "1.5\r\n", None, 1.5]
    assert passes(spark, rule, ok) == [True] * len(ok)
    assert passes(spark, rule, bad) == [False] * len(bad)


def test_unknown_kind_is_refused():
    with pytest.raises(ValueError):
        FieldRule(1, "x", "date")
    with pytest.raises(ValueError):
        FieldRule(1, "x", "number")


alphabet = st.sampled_from(list("0123456789.+-eZT:,\n\r x") + ["\u2028", "\u0085"])


@settings(max_examples=60, deadline=None)
@given(texts=st.lists(st.text(alphabet=alphabet, max_size=12), min_size=1, max_size=20))
def test_patterns_agree_with_python_re(spark, texts):
    df = spark.createDataFrame([(s,) for s in texts], "s string")
    got = df.select(
        F.col("s").rlike(python_match_pattern(NUMBER)).alias("n"),
        F.col("s").rlike(python_match_pattern(TIMESTAMP)).alias("t"),
    ).collect()
    for s, row in zip(texts, got):
        assert row["n"] == (re.match(NUMBER, s) is not None), repr(s)
        assert row["t"] == (re.match(TIMESTAMP, s) is not None), repr(s)
