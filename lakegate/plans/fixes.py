"""What a source still has to fix: quarantined records that no good record has replaced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.operators import validate as v
from lakegate.plans import inputs
from lakegate.plans.validation import run_validation
from lakegate.sinks import files
from lakegate.workspace import Lake

FIX_REQUESTS_ZONE = "ArrivalHub/FixRequests"


def _spread_key(key: Column) -> Column:
    """A join key whose NULLs, which match nothing, are dealt by their line instead of all to one task."""
    return F.coalesce(key, F.col("raw_line"))


def open_requests(rejected: DataFrame, good: DataFrame) -> DataFrame:
    """One row per distinct rejected line that is still open.

    A line is settled by a good record with its ``oid``, or by a later one of its
    expense if both its expense id and its update time pass their rules. Copies of a
    line are counted before anything joins. The good side is one row per id.
    """
    same = [F.first(c).alias(c) for c in ("oid", "expenseid", "lastupdatedat", "failed_rules")]
    lines = rejected.groupBy("raw_line").agg(
        *same,
        F.count("*").alias("occurrences"),
        F.count_distinct("object_key").alias("files"),
        F.min("object_key").alias("first_file"),
    )
    ids = good.select(F.col("oid").alias("_oid")).where("_oid IS NOT NULL").distinct()
    latest = good.groupBy(F.col("expenseid").alias("_expense")).agg(F.max("lastupdatedat").alias("_last"))
    undated = F.arrays_overlap("failed_rules", F.array(F.lit("expenseid"), F.lit("lastupdatedat"), F.lit(v.MALFORMED)))
    expense = F.when(~undated, F.col("expenseid"))
    same_id = _spread_key(F.col("oid")) == F.col("_oid")
    replaced = (_spread_key(expense) == F.col("_expense")) & (F.col("_last") > F.col("lastupdatedat"))
    # Both sides grow with the deliveries, however small their columns look, so neither is ever broadcast.
    left = lines.join(ids.hint("merge"), same_id & F.col("oid").isNotNull(), "left_anti")
    left = left.join(latest.hint("merge"), replaced & expense.isNotNull(), "left_anti")
    return left.select("raw_line", "oid", "expenseid", "failed_rules", "occurrences", "files", "first_file")


def source_fix_requests(spark: SparkSession, data_dir: str, source_id: str = "Tallyo") -> DataFrame:
    """Validate the pending lines and write the open requests, as JSON, where the source can fetch them."""
    lake = Lake.fresh(spark, "fix_requests")
    run = run_validation(spark, inputs.pending_lines(spark, data_dir), inputs.txn_rules(spark, data_dir), lake, source_id)
    requests = open_requests(v.rejected_rows(run.checked), v.good_rows(run.checked))
    folder = lake.path(FIX_REQUESTS_ZONE, source_id)
    files.write_quarantine(requests, folder)
    return files.read_quarantine(spark, folder, requests.schema)


# Jobs runnable from the command line.
JOBS = ("source_fix_requests",)
