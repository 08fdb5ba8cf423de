"""Reports over validated transactions.

Amounts are cast explicitly: exact sums use ``decimal(38,2)`` with each value
rounded half up to cents; the classic total also goes through 32-bit floats.
Grouped reports rely on map-side partial aggregation, so a hot seller or
currency is combined inside each task before anything shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegate.functions.amounts import amount_decimal, amount_float, amount_text
from lakegate.operators.upsert import merge_rows
from lakegate.plans import inputs
from lakegate.plans.validation import good_records, run_validation, txn_date
from lakegate.workspace import Lake

PREVIEW_ROWS = 10
TOP_SELLERS_BY_SPEND = 20
TOP_SELLERS_BY_COUNT = 10

# Size of the distinct-count sketch (2^14 entries): exact below that many
# distinct values, about 0.8% relative error above. Rank accuracy of quantiles.
DISTINCT_LG_ENTRIES = 14
QUANTILE_ACCURACY = 10_000


def total_summary(validated_table: DataFrame) -> DataFrame:
    """Sum of ``total`` through 32-bit floats and as exact decimals, plus the row count."""
    return validated_table.agg(
        F.sum(amount_float("total")).alias("sum_total_amt"),
        F.sum(amount_decimal("total")).cast("decimal(38,2)").alias("sum_total_dec"),
        F.count(F.lit(1)).alias("good_rows"),
    )


def sum_valid_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount of all valid transactions, read from the validated table by its catalog name."""
    rules = inputs.txn_rules(spark, data_dir)
    lake = Lake.fresh(spark, "sum_total")
    run = run_validation(spark, inputs.pending_lines(spark, data_dir), rules, lake)
    return total_summary(spark.table(run.table))


def preview_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten rows of the validated table (all of them if fewer)."""
    rules = inputs.txn_rules(spark, data_dir)
    lake = Lake.fresh(spark, "preview")
    run = run_validation(spark, inputs.pending_lines(spark, data_dir), rules, lake)
    return spark.table(run.table).select(*[r.field for r in rules]).limit(PREVIEW_ROWS)


def valid_totals_by_currency_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per currency (as given), by transaction date; NULL dates kept."""
    good = good_records(spark, data_dir)
    return good.groupBy(txn_date().alias("txn_dt"), "currency").agg(
        F.count(F.lit(1)).alias("good_rows"),
        F.sum(amount_decimal("total")).cast("decimal(38,2)").alias("total_dec"),
        F.sum(amount_decimal("totalwithouttax")).cast("decimal(38,2)").alias("total_without_tax_dec"),
    )


def trimmed_seller() -> F.Column:
    """Seller with white space (Unicode-aware) trimmed at both ends; case kept."""
    return F.regexp_replace(F.col("seller"), r"(?U)^\s+|\s+$", "")


def seller_totals(good: DataFrame) -> DataFrame:
    sellers = good.select(trimmed_seller().alias("seller"), "total").where(F.col("seller") != "")
    return sellers.groupBy("seller").agg(
        F.sum(amount_decimal("total")).cast("decimal(38,2)").alias("spend"),
        F.count(F.lit(1)).alias("good_rows"),
    )


def top_sellers_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty sellers with the largest spend; ties by seller text."""
    totals = seller_totals(good_records(spark, data_dir))
    order = [F.col("spend").desc(), F.col("seller").asc()]
    top = totals.orderBy(*order).limit(TOP_SELLERS_BY_SPEND)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "seller", "spend", "good_rows")


def approx_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sellers with the most valid transactions.

    Counts are exact: a grouped count combines map-side, so the shuffle carries
    one row per seller and task, and the top ten come from a bounded top-k.
    """
    totals = seller_totals(good_records(spark, data_dir))
    return (
        totals.select("seller", "good_rows")
        .orderBy(F.col("good_rows").desc(), F.col("seller").asc())
        .limit(TOP_SELLERS_BY_COUNT)
    )


def approx_distinct_cards_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cards per transaction day, exact row counts.

    A theta sketch per day merges map-side like any partial aggregate; unlike
    HyperLogLog it stays exact for small days, where one lost card would
    already be a large relative error. Sketches skip empty texts, so each card
    text gets a character in front.
    """
    good = good_records(spark, data_dir)
    agg = good.groupBy(txn_date().alias("txn_dt")).agg(
        F.theta_sketch_agg(F.concat(F.lit("="), "cardprivatepan"), DISTINCT_LG_ENTRIES).alias("sketch"),
        F.count(F.lit(1)).alias("good_rows"),
    )
    return agg.select("txn_dt", F.theta_sketch_estimate("sketch").cast("bigint").alias("cards"), "good_rows")


def approx_amount_quantiles_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated quartiles and 99th percentile of amounts per currency."""
    good = good_records(spark, data_dir)
    amounts = good.select("currency", amount_text("total").try_cast("double").alias("value"))
    q = F.percentile_approx("value", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    agg = amounts.groupBy("currency").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "currency",
        "n",
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
        F.col("q")[3].alias("q99"),
    )


# Expense state ------------------------------------------------------------

EXPENSE_STATE_COLUMNS = ["oid", "eventtype", "state", "seller", "currency", "total", "lastupdatedat"]
DELETED = "DELETED"


def latest_events(events: DataFrame, columns: list[str] = EXPENSE_STATE_COLUMNS) -> DataFrame:
    """Latest event per expense id: greatest ``lastupdatedat`` text, then ``oid`` (NULL lowest), then line.

    Deleted expenses stay as tombstones, so that an older event arriving later
    cannot bring them back.
    """
    latest = F.max_by(
        F.struct(*columns, "raw_line"), F.struct("lastupdatedat", "oid", "raw_line")
    )
    agg = events.groupBy("expenseid").agg(latest.alias("s"))
    return agg.select("expenseid", *[F.col("s")[c].alias(c) for c in [*columns, "raw_line"]])


def upsert_expense_state(spark: SparkSession, events: DataFrame, state_table: str, lake: Lake) -> None:
    """Merge events into the current-state table keyed by ``expenseid``.

    Work and rewrites grow with the batch of events, not with the whole state
    (see ``operators.upsert``).
    """
    incoming = events.select("expenseid", *EXPENSE_STATE_COLUMNS, "raw_line")
    merge_rows(spark, incoming, state_table, "Silver/expense_state", "expenseid", latest_events, lake)


def expense_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every live expense, from CREATED, UPDATED and DELETED events."""
    lake = Lake.fresh(spark, "expense_state")
    good = good_records(spark, data_dir)
    table = lake.table("expense_state")
    upsert_expense_state(spark, good, table, lake)
    current = spark.table(table)
    return current.where(~F.col("eventtype").eqNullSafe(F.lit(DELETED))).select("expenseid", *EXPENSE_STATE_COLUMNS)


# Jobs runnable from the command line.
JOBS = (
    "sum_valid_total",
    "preview_valid",
    "valid_totals_by_currency_day",
    "top_sellers_by_total",
    "approx_top_sellers",
    "approx_distinct_cards_by_day",
    "approx_amount_quantiles_by_currency",
    "expense_latest_state",
)
