"""The silver layer: transactions of all sources in one shape, and what is built on them.

``expense_fields`` and ``card_feed_fields`` declare how the fields of each source map
to the unified columns. Transactions whose time does not exist or whose amount does not fit
go to a table of their own. The card feed has its own rules and validated table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.functions import records
from lakegate.functions.amounts import MONEY, amount_decimal
from lakegate.functions.rules import FieldRule, load_rules
from lakegate.operators import validate as v
from lakegate.operators.manifest import PENDING_VALIDATIONS_PREFIX
from lakegate.plans import inputs
from lakegate.plans.reporting import DELETED, latest_events
from lakegate.plans.validation import good_records, run_validation, txn_time
from lakegate.sources import tables
from lakegate.workspace import Lake

CARD_FEED_SOURCE = "Kartex"
CARD_FEED_RULES = "kartex_v1"
EXPENSE_SOURCE = "Tallyo"
REVERSED = "REVERSED"
ALL_SOURCES = "All"


def trimmed(text: str) -> Column:
    """The text without white space (Unicode-aware) at both ends."""
    return F.regexp_replace(F.col(text), r"(?U)^\s+|\s+$", "")


def minor_units(line: str, field: str) -> Column:
    """A number of cents in a record, read from its text and rounded half up, as an amount."""
    text = F.from_json(records.quote_numbers(F.col(line)), f"{field} string")[field]
    cents = text.try_cast("decimal(38,0)").cast("string")
    cents = F.lpad(cents, F.greatest(F.length(cents), F.lit(3)), "0")
    return F.concat(F.left(cents, F.length(cents) - 2), F.lit("."), F.right(cents, F.lit(2))).try_cast(MONEY)


def expense_fields() -> dict[str, Column]:
    """Unified columns of an expense record."""
    return {
        "transaction_id": F.col("expenseid"),
        "card_txn_id": F.col("cardtransactionid"),
        "card_last4": F.right(trimmed("cardprivatepan"), F.lit(4)),
        "merchant": trimmed("seller"),
        "amount": amount_decimal("total"),
        "currency": F.upper(trimmed("currency")),
        "transacted_at": txn_time("time"),
        "state": F.col("state"),
    }


def card_feed_fields() -> dict[str, Column]:
    """Unified columns of a card-feed record."""
    return {
        "transaction_id": F.col("txn_ref"),
        "card_txn_id": F.col("txn_ref"),
        "card_last4": F.right(trimmed("pan_last4"), F.lit(4)),
        "merchant": trimmed("merchant"),
        "amount": minor_units("raw_line", "amount_minor"),
        "currency": F.upper(trimmed("currency")),
        "transacted_at": txn_time("posted_at"),
        "state": F.col("status"),
    }


def current_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest event of every expense that has not been deleted."""
    fields = ["oid", "eventtype", "cardtransactionid", "cardprivatepan", "seller", "total", "currency", "time", "state", "lastupdatedat"]
    latest = latest_events(good_records(spark, data_dir), fields)
    return latest.where(~F.col("eventtype").eqNullSafe(F.lit(DELETED)))


def card_feed_rules(spark: SparkSession, data_dir: str) -> list[FieldRule]:
    return load_rules(inputs.table(spark, data_dir, tables.RULE_SETS), CARD_FEED_RULES)


def card_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.pending_lines(spark, data_dir, f"{PENDING_VALIDATIONS_PREFIX}{CARD_FEED_SOURCE}/")


def current_card_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good card-feed records, the last posted one of each reference."""
    rules = card_feed_rules(spark, data_dir)
    good = v.good_rows(v.validate(card_feed_lines(spark, data_dir), rules))
    fields = [r.field for r in rules if r.field != "txn_ref"]
    latest = F.max_by(F.struct(*fields, "raw_line"), F.struct("posted_at", "raw_line"))
    return good.groupBy("txn_ref").agg(latest.alias("s")).select("txn_ref", "s.*")


def build_transactions(spark: SparkSession, data_dir: str, lake: Lake) -> DataFrame:
    """Write each source's standardized table, the unified table and the table of what fits neither; returns the unified one."""
    sources = {
        EXPENSE_SOURCE: (current_expenses, expense_fields),
        CARD_FEED_SOURCE: (current_card_payments, card_feed_fields),
    }
    standard = None
    for source, (records_of, fields) in sources.items():
        rows = records_of(spark, data_dir).select(F.lit(source).alias("source"), *[c.alias(name) for name, c in fields().items()])
        table = lake.table(f"standardized_{source.lower()}")
        rows.write.option("path", lake.path("Silver/standardized", source)).saveAsTable(table)
        written = spark.table(table)
        standard = written if standard is None else standard.unionByName(written)
    fits = F.col("amount").isNotNull() & F.col("transacted_at").isNotNull()
    for name, chosen in (("transactions", fits), ("rejected_transactions", ~fits)):
        standard.where(chosen).write.option("path", lake.path("Silver", name)).saveAsTable(lake.table(name))
    return spark.table(lake.table("transactions"))


def match_payments(expenses: DataFrame, payments: DataFrame) -> DataFrame:
    """Each expense beside the payment its ``card_txn_id`` names, and what is missing on either side.

    Both have the unified columns. An empty or null id matches nothing.
    """

    def side(rows: DataFrame, name: str) -> DataFrame:
        key = F.when(F.col("card_txn_id") != "", F.col("card_txn_id")).alias(f"{name}_key")
        own = [F.col(c).alias(f"{name}_{c}") for c in ("card_txn_id", "amount", "currency", "transaction_id")]
        return rows.select(key, *own, F.lit(True).alias(f"has_{name}"))

    both = side(expenses, "expense").join(side(payments, "payment"), F.col("expense_key") == F.col("payment_key"), "full")
    equal = F.col("expense_amount").eqNullSafe(F.col("payment_amount")) & F.col("expense_currency").eqNullSafe(F.col("payment_currency"))
    status = (
        F.when(F.col("has_payment").isNull(), "no_payment").when(F.col("has_expense").isNull(), "no_expense").when(equal, "matched").otherwise("differs")
    )
    return both.select(
        F.coalesce("expense_card_txn_id", "payment_card_txn_id").alias("card_txn_id"),
        F.col("expense_transaction_id").alias("expense_id"),
        "expense_amount",
        "expense_currency",
        "payment_amount",
        "payment_currency",
        status.alias("status"),
    )


def monthly_spend(transactions: DataFrame) -> DataFrame:
    """Spend per month, currency and source, and over all sources.

    Reversed transactions came back and do not count. A card payment that an
    expense names is the same payment and counts once, as the expense.
    """
    expenses = transactions.where(F.col("source") == EXPENSE_SOURCE).select(F.col("card_txn_id").alias("_named")).distinct()
    named = (F.col("source") == CARD_FEED_SOURCE) & (F.col("card_txn_id") == F.col("_named"))
    counted = transactions.where(~F.col("state").eqNullSafe(F.lit(REVERSED))).join(expenses, named, "left_anti")
    counted = counted.withColumn("month", F.date_format("transacted_at", "yyyy-MM"))
    month, currency, source = (F.col(c) for c in ("month", "currency", "source"))
    totals = counted.groupingSets([[month, currency, source], [month, currency]], month, currency, source).agg(
        F.grouping("source").alias("over_all"),
        F.count("*").alias("transactions"),
        F.sum("amount").cast(MONEY).alias("amount"),
        F.count_distinct("merchant").alias("merchants"),
    )
    label = F.when(F.col("over_all") == 1, ALL_SOURCES).otherwise(source)
    return totals.select("month", "currency", label.alias("source"), "transactions", "amount", "merchants")


# Queries -----------------------------------------------------------------


def validate_kartex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the pending card-feed lines against the feed's own rules, write both outputs, return the verdicts."""
    lake = Lake.fresh(spark, "card_feed")
    rules = card_feed_rules(spark, data_dir)
    run = run_validation(spark, card_feed_lines(spark, data_dir), rules, lake, CARD_FEED_SOURCE, "validated_card_feed")
    # A good line's reference is text; that of a rejected line may be missing or of another kind.
    written = F.when(~F.col("malformed"), records.string_value(records.parse_line("raw_line"), "txn_ref"))
    reference = F.when(F.col("verdict") == v.GOOD, F.col("txn_ref")).otherwise(written)
    return run.checked.select("object_key", reference.alias("txn_ref"), "verdict", "failed_rules")


def unify_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current transactions of both sources in one table."""
    unified = build_transactions(spark, data_dir, Lake.fresh(spark, "silver"))
    return unified.select("source", "transaction_id", "card_txn_id", "card_last4", "merchant", "amount", "currency", "transacted_at", "state")


def global_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend per currency over all sources, and each source's part in it."""
    lake = Lake.fresh(spark, "gold")
    report = monthly_spend(build_transactions(spark, data_dir, lake))
    report.write.option("path", lake.path("Gold/global_report")).saveAsTable(lake.table("global_report"))
    return spark.table(lake.table("global_report"))


# Jobs runnable from the command line.
JOBS = ("validate_kartex", "unify_transactions", "global_report")
