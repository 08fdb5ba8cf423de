"""Manifest operators: scope, settling, triage outcomes and promotion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakegate.operators.manifest import effective_wait_minutes, filter_prefix_files, filter_settled
from lakegate.operators.promote import promote
from lakegate.operators.triage import triage

AS_OF = dt.datetime(2024, 3, 1, 0, 0, 0)
D = "DataLakeV1/ArrivalHub/Delivered/"
S = "DataLakeV1/ArrivalHub/PendingSelection/"


def allowlist(spark, ids=("Tallyo", "Kartex")):
    return spark.createDataFrame([(i,) for i in ids], "source_id string")


def files(spark, keys_and_times):
    return spark.createDataFrame(keys_and_times, "object_key string, last_modified timestamp")


def test_settled_cutoff_is_inclusive(spark):
    df = files(
        spark,
        [
            (S + "Tallyo/exact.json", AS_OF - dt.timedelta(seconds=120)),
            (S + "Tallyo/young.json", AS_OF - dt.timedelta(seconds=119, microseconds=999000)),
            (S + "Tallyo/old.json", AS_OF - dt.timedelta(days=3)),
        ],
    )
    kept = {r[0] for r in filter_settled(df, F.lit(AS_OF), 2).select("object_key").collect()}
    assert kept == {S + "Tallyo/exact.json", S + "Tallyo/old.json"}


def test_wait_defaults_to_five_minutes():
    assert effective_wait_minutes(None) == 5
    assert effective_wait_minutes(0) == 5
    assert effective_wait_minutes(2.5) == 5
    assert effective_wait_minutes(True) == 5
    assert effective_wait_minutes(2) == 2


def test_prefix_listing_drops_folder_markers(spark):
    df = files(spark, [(S, AS_OF), (S + "Tallyo/", AS_OF), (S + "Tallyo/a.json", AS_OF), (D + "Tallyo/b.json", AS_OF)])
    assert [r[0] for r in filter_prefix_files(df, S).select("object_key").collect()] == [S + "Tallyo/a.json"]


def test_triage_outcomes(spark):
    df = files(
        spark,
        [
            (D + "Tallyo/a.json", AS_OF),
            (D + "Tallyo/a.csv", AS_OF),
            (D + "tallyo/a.json", AS_OF),
            (D + "Tally/a.JSON", AS_OF),
            (D + "Tallyo/PlaceHolder_a.json", AS_OF),
        ],
    )
    out = triage(df, allowlist(spark), F.lit(AS_OF), uuid=F.lit("U")).orderBy("object_key").collect()
    got = {r["object_key"]: (r["status"], r["reason"], r["destination_key"], r["held"]) for r in out}
    assert got[D + "Tallyo/a.json"] == ("PendingSelection", None, "DataLakeV1/ArrivalHub/PendingSelection/Tallyo/20240301_000000_a.json", False)
    assert got[D + "Tallyo/a.csv"] == ("Rejected", "bad_extension", "DataLakeV1/ArrivalHub/Rejected/Tallyo/20240301_000000_a.csv", False)
    assert got[D + "tallyo/a.json"] == ("Rejected", "unknown_source", "DataLakeV1/ArrivalHub/Rejected//20240301_000000_U_a.json", False)
    assert got[D + "Tally/a.JSON"][1] == "unknown_source"
    assert got[D + "Tallyo/PlaceHolder_a.json"][3] is True


def test_substring_matching_reproduces_plain_in(spark):
    df = files(spark, [(D + "Card/a.json", AS_OF), (D + "/a.json", AS_OF), (D + "Acme/a.json", AS_OF)])
    allow = allowlist(spark, ("Tallyo", "CardFeed"))
    exact = {r["object_key"]: r["status"] for r in triage(df, allow, F.lit(AS_OF)).collect()}
    loose = {r["object_key"]: r["status"] for r in triage(df, allow, F.lit(AS_OF), match="substring").collect()}
    assert set(exact.values()) == {"Rejected"}
    assert loose[D + "Card/a.json"] == "PendingSelection" and loose[D + "/a.json"] == "PendingSelection"
    assert loose[D + "Acme/a.json"] == "Rejected"


def test_duplicate_allowlist_rows_do_not_duplicate_files(spark):
    df = files(spark, [(D + "Tallyo/a.json", AS_OF)])
    allow = allowlist(spark, ("Tallyo", "Tallyo", "Tallyo"))
    assert triage(df, allow, F.lit(AS_OF)).count() == 1


def test_promotion_rechecks_and_holds_placeholders(spark):
    old = AS_OF - dt.timedelta(hours=1)
    df = files(
        spark,
        [
            (S + "Tallyo/a.json", old),
            (S + "Tallyo/PlaceHolder_b.json", old),
            (S + "Acme/c.json", old),
            (S + "Tallyo/d.JSON", old),
            (S + "Tallyo/young.json", AS_OF - dt.timedelta(seconds=30)),
        ],
    )
    out = {r["object_key"]: (r["promoted"], r["destination_key"], r["moved"]) for r in promote(df, allowlist(spark), F.lit(AS_OF)).collect()}
    assert out[S + "Tallyo/a.json"] == (True, "DataLakeV1/ArrivalHub/PendingValidations/Tallyo/a.json", True)
    assert out[S + "Tallyo/PlaceHolder_b.json"] == (True, "DataLakeV1/ArrivalHub/PendingValidations/Tallyo/PlaceHolder_b.json", False)
    assert out[S + "Acme/c.json"] == (False, None, False)
    assert out[S + "Tallyo/d.JSON"][0] is False
    assert S + "Tallyo/young.json" not in out
