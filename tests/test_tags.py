"""Tag lookup, upsert and conditional update over array<struct<key, value>> tags."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakegate.functions import tags as t

SCHEMA = "k string, tags array<struct<key:string,value:string>>"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def tags_after(df, change):
    return {r["k"]: r["v"] and [tuple(x) for x in r["v"]] for r in df.select("k", change.alias("v")).collect()}


def test_status_of_untagged_and_retagged_files(spark):
    df = frame(spark, [("none", None), ("twice", [("ProcessStatus", "Rejected"), ("ProcessStatus", "PendingSelection")])])
    got = {r["k"]: r["v"] for r in df.select("k", t.tag_get("tags", "ProcessStatus").alias("v")).collect()}
    assert got == {"none": None, "twice": "PendingSelection"}


def test_upsert_on_full_and_empty_tag_lists(spark):
    df = frame(spark, [("kept", [("retention", "90d"), ("ProcessStatus", "Rejected")]), ("bare", [])])
    got = tags_after(df, t.tag_upsert("tags", "ProcessStatus", F.lit("PendingValidations")))
    assert dict(got["kept"]) == {"retention": "90d", "ProcessStatus": "PendingValidations"}
    assert got["bare"] == [("ProcessStatus", "PendingValidations")]


def test_only_files_still_pending_are_moved_on(spark):
    df = frame(spark, [("due", [("ProcessStatus", "PendingSelection")]), ("done", [("ProcessStatus", "Rejected")])])
    got = tags_after(df, t.tag_update_if("tags", "ProcessStatus", F.lit("PendingValidations"), "PendingSelection"))
    assert got == {"due": [("ProcessStatus", "PendingValidations")], "done": [("ProcessStatus", "Rejected")]}


def test_update_if_is_case_sensitive(spark):
    df = frame(spark, [("a", [("ProcessStatus", "pendingselection")])])
    assert df.select(t.tag_matches("tags", "ProcessStatus", "PendingSelection")).first()[0] is False


tag_lists = st.one_of(
    st.none(),
    st.lists(st.tuples(st.sampled_from(["ProcessStatus", "retention", "owner", ""]), st.text(max_size=5)), max_size=5),
)


@settings(max_examples=25, deadline=None)
@given(rows=st.lists(tag_lists, min_size=1, max_size=6))
def test_upsert_twice_equals_once(spark, rows):
    df = frame(spark, [(str(i), r) for i, r in enumerate(rows)])
    once = df.select("k", t.tag_upsert("tags", "ProcessStatus", F.lit("Validated")).alias("tags"))
    twice = once.select("k", t.tag_upsert("tags", "ProcessStatus", F.lit("Validated")).alias("tags"))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
