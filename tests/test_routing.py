"""Routing into overlapping named groups, by columns or by Python row functions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakegate.operators import routing
from lakegate.plans.routing import transaction_groups


def records(spark):
    return spark.createDataFrame([(1, "EUR", 5.0), (2, "USD", -1.0), (3, "EUR", None), (4, None, 2000.0)], "id int, cur string, amt double")


def test_groups_may_overlap_or_be_empty(spark):
    groups = {"eur": F.col("cur") == "EUR", "refund": F.col("amt") < 0, "big": F.col("amt") > 1000}
    rows = sorted(tuple(r) for r in routing.route_groups(records(spark), groups).select("id", "group_name").collect())
    assert rows == [(1, "eur"), (2, "refund"), (3, "eur"), (4, "big")]
    eur = routing.select_group(routing.route_groups(records(spark), groups), "eur")
    assert sorted(r["id"] for r in eur.collect()) == [1, 3]
    split = routing.split_groups(records(spark), groups)
    assert split["refund"].count() == 1 and "routes" not in split["refund"].columns


def test_python_row_functions(spark):
    def even(row):
        return row["id"] % 2 == 0

    def euro(row):
        return row["cur"] == "EUR"

    out = routing.route_with_python(records(spark), ["id", "cur"], {"even": even, "euro": euro})
    assert sorted(tuple(r) for r in out.select("id", "group_name").collect()) == [(1, "euro"), (2, "even"), (3, "euro"), (4, "even")]


def test_a_failing_row_function_fails_the_job(spark):
    def broken(row):
        raise KeyError("nope")

    with pytest.raises(Exception, match="broken"):
        routing.route_with_python(records(spark), ["id"], {"broken": broken}).collect()


def test_amount_groups_compare_exact_amounts(spark):
    groups = transaction_groups()
    rows = [("999.50",), ("1000",), ("-0.40",), ("0",), ("1" + "0" * 30,)]
    df = spark.createDataFrame(rows, "total string")
    got = df.select(groups["large"].alias("large"), groups["refund"].alias("refund")).collect()
    assert [tuple(r) for r in got] == [(False, False), (True, False), (False, True), (False, False), (True, False)]


def test_row_functions_see_nulls_and_whole_numbers(spark):
    df = spark.createDataFrame([(1, None), (2, 5)], "id int, x int")
    groups = {"missing": lambda row: row["x"] is None, "whole": lambda row: isinstance(row["x"], int)}
    out = routing.route_with_python(df, ["x"], groups)
    assert sorted(tuple(r) for r in out.select("id", "group_name").collect()) == [(1, "missing"), (2, "whole")]


def test_amount_groups_are_exact(spark):
    """Amounts of any length and precision fall into the groups of their exact value."""
    from decimal import Decimal

    from lakegate.plans.routing import transaction_groups

    totals = ["1000", "999.99999999999999", "0999.9", "+1000.", "001000", "1" + "0" * 40, "-" + "9" * 45, "-0.0000000000001", "-0.00", "-1000", ".5", "0", "1000\n", "-.5\n"]
    rows = spark.createDataFrame([(t, "EUR", "x") for t in totals], "total string, currency string, category string")
    groups = transaction_groups()
    for total, large, refund in rows.select("total", groups["large"], groups["refund"]).collect():
        assert (large, refund) == (Decimal(total.strip()) >= 1000, Decimal(total.strip()) < 0), total
