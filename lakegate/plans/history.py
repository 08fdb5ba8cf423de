"""The history of every expense: which version held from when to when.

The silver table keeps one event per expense and update time, deletions included.
Versions follow from it, each valid until the next event, so late events only need
to be merged into the table to take their place in the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegate.operators.upsert import merge_rows
from lakegate.plans.reporting import DELETED
from lakegate.plans.validation import good_records
from lakegate.workspace import Lake

EVENT = ["expenseid", "lastupdatedat"]
VALUES = ["oid", "eventtype", "state", "category", "seller", "currency", "total"]


def counting_events(events: DataFrame) -> DataFrame:
    """The last event of each expense and update time, by ``oid`` (null lowest), then line text."""
    last = F.max_by(F.struct(*VALUES, "raw_line"), F.struct("oid", "raw_line"))
    return events.groupBy(*EVENT).agg(last.alias("s")).select(*EVENT, "s.*")


def upsert_history(spark: SparkSession, events: DataFrame, table: str, lake: Lake) -> None:
    """Fit events into the stored history; those it holds already change nothing."""
    merge_rows(spark, events.select(*EVENT, *VALUES, "raw_line"), table, "Silver/expense_history", "expenseid", counting_events, lake)


def versions_of(history: DataFrame) -> DataFrame:
    """Each version of an expense with the time it was replaced or deleted, null while it holds."""
    following = F.lead("lastupdatedat").over(Window.partitionBy("expenseid").orderBy("lastupdatedat"))
    rows = history.withColumn("valid_to", following).where(~F.col("eventtype").eqNullSafe(F.lit(DELETED)))
    period = [F.col("lastupdatedat").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current")]
    return rows.select("expenseid", *period, *VALUES)


def as_of(history: DataFrame, time: str) -> DataFrame:
    """The version of each expense that held at ``time``, a text like the update times."""
    versions = versions_of(history)
    return versions.where((F.col("valid_from") <= time) & (F.col("is_current") | (F.col("valid_to") > time)))


def expense_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every expense, from its events among the good records."""
    lake = Lake.fresh(spark, "expense_history")
    table = lake.table("expense_history")
    upsert_history(spark, good_records(spark, data_dir), table, lake)
    return versions_of(spark.table(table))


# Jobs runnable from the command line.
JOBS = ("expense_history",)
