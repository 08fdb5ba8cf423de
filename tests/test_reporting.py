"""Report helpers on small hand-built rows."""

from __future__ import annotations

from decimal import Decimal

from lakegate.plans.reporting import seller_totals, total_summary


def test_total_without_good_rows_is_null_with_zero_rows(spark):
    empty = spark.createDataFrame([], "total string")
    row = total_summary(empty).first()
    assert (row["sum_total_amt"], row["sum_total_dec"], row["good_rows"]) == (None, None, 0)


def test_total_reads_amount_text_exactly(spark):
    df = spark.createDataFrame([("+.5",), ("5.",), ("1.005",), ("-0.004",), ("2.5\n",)], "total string")
    row = total_summary(df).first()
    # Each amount rounds half up to cents first: 0.50 + 5.00 + 1.01 + 0.00 + 2.50.
    assert row["sum_total_dec"] == Decimal("9.01") and row["good_rows"] == 5
    assert abs(row["sum_total_amt"] - 9.001) < 1e-4


def test_seller_totals_trim_and_skip_empty_sellers(spark):
    # Made-up sellers for the test, padded with ordinary and non-breaking spaces.
    df = spark.createDataFrame([(" Shop ", "1.00"), ("Shop\u00a0", "2.00"), ("  ", "3.00"), ("", "4.00"), ("shop", "5.00")], "seller string, total string")
    got = {r["seller"]: (r["spend"], r["good_rows"]) for r in seller_totals(df).collect()}
    assert got == {"Shop": (Decimal("3.00"), 2), "shop": (Decimal("5.00"), 1)}
