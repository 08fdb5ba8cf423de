"""Routing of transactions into named, possibly overlapping groups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.operators import routing
from lakegate.operators import validate as v
from lakegate.plans import inputs
from lakegate.plans.validation import good_records

# Amounts by their text, so that no length or precision is too much: at least 1000
# (four whole digits after leading zeros), and below 0 (a minus sign and any digit but 0).
LARGE_AMOUNT = r"^\+?0*[1-9][0-9]{3}"
REFUND = r"^-[0-9.]*[1-9]"


def folded_text(c: str) -> Column:
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def transaction_groups() -> Mapping[str, Column]:
    """The fixed groups: euro spend, large amounts, refunds and fuel."""
    return {
        "eur": F.col("currency") == "EUR",
        "large": F.col("total").rlike(LARGE_AMOUNT),
        "refund": F.col("total").rlike(REFUND),
        "fuel": folded_text("category") == "fuel",
    }


def route_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (good line occurrence, group it falls into)."""
    good = good_records(spark, data_dir).select("object_key", "oid", "currency", "total", "category")
    routed = routing.route_groups(good, transaction_groups())
    return routed.select("object_key", "oid", "group_name")


def select_route(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The rows of one group of ``route_records``."""
    return routing.select_group(route_records(spark, data_dir), name)


# Python row functions ------------------------------------------------------


def expense_checks() -> dict[str, routing.RowPredicate]:
    """Example row functions a user might route by.

    They are built inside this function so that Spark ships them to the
    executors by value, with everything they use, and the workers need no
    installed copy of this package.
    """
    import datetime as dt
    from decimal import Decimal, InvalidOperation

    def amount(text: object) -> Decimal | None:
        if not isinstance(text, str):
            return None
        t = text[:-1] if text.endswith("\n") else text
        try:
            return Decimal(t)
        except InvalidOperation:
            return None

    def weekend(row: Mapping[str, object]) -> bool:
        """The transaction time falls on a Saturday or Sunday (UTC)."""
        t = row.get("time")
        if not isinstance(t, str) or len(t) < 10:
            return False
        try:
            return dt.date.fromisoformat(t[:10]).weekday() >= 5
        except ValueError:
            return False

    def round_amount(row: Mapping[str, object]) -> bool:
        """The total is a whole number of currency units."""
        value = amount(row.get("total"))
        return value is not None and value.is_finite() and value == value.to_integral_value()

    def missing_tax_split(row: Mapping[str, object]) -> bool:
        """Total and total without tax are equal although tax is recoverable."""
        total, net = amount(row.get("total")), amount(row.get("totalwithouttax"))
        tax = row.get("taxrecoverable")
        return total is not None and total == net and isinstance(tax, float) and tax > 0

    return {"weekend": weekend, "round_amount": round_amount, "missing_tax_split": missing_tax_split}


USER_COLUMNS = ["time", "total", "totalwithouttax", "taxrecoverable"]


def route_by_user_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records routed by Python row functions; one row per (record, group)."""
    rules = inputs.txn_rules(spark, data_dir)
    records = v.read_transactions(inputs.pending_lines(spark, data_dir), rules).where(~F.col("malformed"))
    routed = routing.route_with_python(records.select("object_key", "oid", *USER_COLUMNS), USER_COLUMNS, expense_checks())
    return routed.select("object_key", "oid", "group_name")


# Jobs runnable from the command line.
JOBS = (
    "route_records",
    "route_by_user_predicate",
)
