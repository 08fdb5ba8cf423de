"""Data-quality reports over validated transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.operators.validate import PENDING_VALIDATIONS_TALLYO
from lakegate.plans import inputs
from lakegate.plans.validation import good_records, txn_date
from lakegate.sources import tables

# A record is late when its transaction date lies more than this many days before its file's delivery date.
LATE_AFTER_DAYS = 30


def late_records_by_file(
    spark: SparkSession, data_dir: str, days: int = LATE_AFTER_DAYS, prefix: str = PENDING_VALIDATIONS_TALLYO
) -> DataFrame:
    """Per listed file awaiting validation: good records, how many are late, and the oldest transaction date.

    Good records are first counted per (file, transaction date), which bounds
    the rows that meet the listing to files times days; a file's delivery date
    is the UTC date of its listed time.
    """
    per_day = (
        good_records(spark, data_dir)
        .where(F.col("object_key").startswith(prefix))
        .groupBy("object_key", txn_date().alias("txn_dt"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    files = inputs.table(spark, data_dir, tables.OBJECT_INVENTORY).where(
        F.col("object_key").startswith(prefix) & ~F.col("object_key").endswith("/")
    ).select("object_key", F.to_date("last_modified").alias("delivered"))
    joined = per_day.join(files, "object_key", "inner")
    late = F.to_date(F.col("txn_dt"), "yyyyMMdd") < F.date_sub(F.col("delivered"), days)
    return joined.groupBy("object_key", "delivered").agg(
        F.sum("n").alias("good_rows"),
        F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).cast("bigint").alias("late_rows"),
        F.min("txn_dt").alias("oldest_txn_dt"),
    )


def currency_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency codes of good records as given, with the code they normalise to and whether they were already canonical."""
    good = good_records(spark, data_dir)
    normalised = F.upper(F.regexp_replace(F.col("currency"), r"(?U)^\s+|\s+$", ""))
    return good.groupBy("currency").agg(F.count(F.lit(1)).alias("good_rows")).select(
        "currency",
        normalised.alias("normalised"),
        (F.col("currency") == normalised).alias("canonical"),
        "good_rows",
    )


# Jobs runnable from the command line.
JOBS = (
    "late_records_by_file",
    "currency_variants",
)
