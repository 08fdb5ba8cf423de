"""Properties of validation over generated lines (made up for the test, many of them broken)."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from lakegate.functions.rules import FieldRule
from lakegate.operators import validate as v
from tests import bruteforce as bf

TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}.[0-9]{3}Z$"
NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
RULES = [
    FieldRule(1, "seller", "string"),
    FieldRule(2, "time", "timestamp", TIMESTAMP),
    FieldRule(3, "taxrecoverable", "range", min_value=0.0, max_value=1.0),
    FieldRule(4, "total", "number", NUMBER),
]
RULE_ROWS = [
    {"field": r.field, "check_kind": r.check_kind, "pattern": r.pattern, "min_value": r.min_value, "max_value": r.max_value}
    for r in RULES
]
PREFIX = "L/ArrivalHub/PendingValidations/Tallyo/"

values = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-5, 5),
    st.floats(-2, 2, allow_nan=False),
    st.sampled_from(["", "1.5", "+.5", "5.", "1e3", " 1", "1.5\n", "2024-01-02T03:04:05.678Z", "2024-13-45T25:61:61.000Z"]),
    st.text(max_size=4),
    st.lists(st.integers(), max_size=2),
)
records = st.dictionaries(st.sampled_from(["seller", "time", "taxrecoverable", "total", "Seller", "note"]), values, max_size=5)
lines = st.one_of(
    records.map(json.dumps),
    records.map(lambda r: json.dumps(r)[:-1]),  # truncated
    st.sampled_from(["[]", "null", '"x"', "{}", "{", "   ", ""]),
)


@settings(max_examples=20, deadline=None)
@given(batch=st.lists(lines, min_size=1, max_size=30))
def test_good_and_rejected_partition_the_input_and_match_python(spark, batch):
    rows = [(PREFIX + "f.json", line) for line in batch]
    df = spark.createDataFrame(rows, "object_key string, line string")
    validated = v.validate(v.record_lines(df, PREFIX), RULES).collect()
    kept = [line for line in batch if not bf.is_blank(line)]
    assert len(validated) == len(kept)
    assert sum(r["verdict"] == "good" for r in validated) + sum(r["verdict"] == "rejected" for r in validated) == len(kept)
    got = sorted((r["raw_line"], tuple(r["failed_rules"])) for r in validated)
    expected = sorted((line, tuple(bf.failed_rules(line, RULE_ROWS))) for line in kept)
    assert got == expected
