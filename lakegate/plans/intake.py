"""The intake flow over the bucket listing: triage, promotion, ledger, archive and the whole pipeline.

Each stage writes its output (ledger rows, tables) and the next stage reads it,
so a failed run can resume from the last written stage and lineage stays short.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.functions import keys
from lakegate.operators import ledger
from lakegate.operators.manifest import PENDING_VALIDATIONS_PREFIX
from lakegate.operators.promote import PROMOTION_WAIT_MINUTES, promote
from lakegate.operators.sizing import bounded_broadcast
from lakegate.operators.triage import PENDING_SELECTION, PENDING_VALIDATIONS, REJECTED, new_key, triage
from lakegate.operators.validate import PENDING_VALIDATIONS_TALLYO, record_lines
from lakegate.plans import inputs
from lakegate.plans.notices import RejectedDeliveries, write_error_report
from lakegate.plans.reporting import total_summary
from lakegate.plans.validation import run_validation
from lakegate.sinks import files as file_sinks
from lakegate.sources import tables
from lakegate.sources.allowlist import MAX_BROADCAST_SOURCES, allowed_ids
from lakegate.workspace import Lake

# Clock reading of the runs over the listing snapshot.
RUN_AT = "2024-03-01 00:00:00"

TRIAGE_COLUMNS = ["object_key", "source_id", "file_name", "status", "reason", "destination_key", "held"]
PROMOTE_COLUMNS = ["object_key", "source_id", "file_name", "promoted", "destination_key", "moved"]

# A file table joins to the lines by broadcast only below this many files.
MAX_BROADCAST_FILES = 200_000


def _ts(value: str) -> F.Column:
    return F.to_timestamp(F.lit(value))


def delivered_files(files: DataFrame) -> DataFrame:
    """Files (not folder markers) in a Delivered folder."""
    k = F.col("object_key")
    return files.where(keys.in_delivered_scope(k) & ~keys.is_folder(k))


def triage_state(
    spark: SparkSession,
    state: DataFrame,
    allowlist: DataFrame,
    lake: Lake,
    run_at: str = RUN_AT,
    fail_on_reject: bool = False,
) -> DataFrame:
    """Triage the delivered files of a file state and append one ledger row per file.

    ``state`` has ``file_id, path, object_key, tags, last_modified``. The triage
    result is written first and read back, so the ledger and the returned rows
    agree on every destination.
    """
    clock = _ts(run_at)
    triaged = triage(delivered_files(state), allowlist, clock)
    out = lake.path("_triage/inventory", uuid.uuid4().hex)
    triaged.write.parquet(out)
    result = spark.read.parquet(out)
    events = ledger.change_events(result, ledger.SEQ_TRIAGE, "triage", new_key(), F.col("status"), clock, F.col("reason"))
    ledger.append(events, lake.path("_ledger"))
    write_error_report(result.where(F.col("status") == REJECTED), lake)
    if fail_on_reject and result.where(F.col("status") == REJECTED).limit(1).count():
        raise RejectedDeliveries("some delivered files were rejected; see the delivery error report")
    return result


def promote_state(
    spark: SparkSession,
    state: DataFrame,
    allowlist: DataFrame,
    lake: Lake,
    as_of: F.Column,
    wait_minutes: object = PROMOTION_WAIT_MINUTES,
) -> DataFrame:
    """Promote settled files of a file state; promoted files get ledger rows, the others none."""
    promoted = promote(state, allowlist, as_of, wait_minutes)
    out = lake.path("_promotion", uuid.uuid4().hex)
    promoted.write.parquet(out)
    result = spark.read.parquet(out)
    moved_to = F.when(F.col("moved"), F.col("destination_key")).otherwise(F.col("object_key"))
    events = ledger.change_events(
        result.where(F.col("promoted")), ledger.SEQ_PROMOTION, "promotion", moved_to, F.lit(PENDING_VALIDATIONS), as_of
    )
    ledger.append(events, lake.path("_ledger"))
    return result


def listed_state(inventory: DataFrame) -> DataFrame:
    """The listing as a file state: identity and physical path are the listed key."""
    return ledger.listing_events(inventory).select("file_id", "path", "object_key", "tags", "last_modified")


def current_files(spark: SparkSession, lake: Lake) -> DataFrame:
    """The current state of every file in the lake's ledger."""
    return ledger.current_state(ledger.read(spark, lake.path("_ledger")))


# Queries -----------------------------------------------------------------


def triage_inventory(spark: SparkSession, data_dir: str, fail_on_reject: bool = False) -> DataFrame:
    """Triage every file listed in a Delivered folder, as a batch re-run of arrival triage."""
    lake = Lake.fresh(spark, "triage_inventory")
    inv = inputs.table(spark, data_dir, tables.OBJECT_INVENTORY)
    allow = inputs.table(spark, data_dir, tables.SOURCE_ALLOWLIST)
    result = triage_state(spark, listed_state(inv), allow, lake, fail_on_reject=fail_on_reject)
    return result.select(*TRIAGE_COLUMNS)


def promote_settled(
    spark: SparkSession, data_dir: str, as_of: str = RUN_AT, wait_minutes: object = PROMOTION_WAIT_MINUTES
) -> DataFrame:
    """Promote files that rested in PendingSelection for the wait, rechecking source and extension."""
    lake = Lake.fresh(spark, "promote_settled")
    inv = inputs.table(spark, data_dir, tables.OBJECT_INVENTORY)
    allow = inputs.table(spark, data_dir, tables.SOURCE_ALLOWLIST)
    result = promote_state(spark, listed_state(inv), allow, lake, _ts(as_of), wait_minutes)
    return result.select(*PROMOTE_COLUMNS)


def run_intake(spark: SparkSession, inventory: DataFrame, allowlist: DataFrame, lake: Lake, run_at: str = RUN_AT) -> tuple[DataFrame, DataFrame]:
    """Listing, then triage at ``run_at``, then promotion two minutes later over the state after triage.

    Every stage appends to the ledger and the next one reads the ledger's
    current state. Returns the triage and promotion results.
    """
    ledger.append(ledger.listing_events(inventory), lake.path("_ledger"))
    triaged = triage_state(spark, current_files(spark, lake), allowlist, lake, run_at)
    as_of = _ts(run_at) + F.make_dt_interval(mins=F.lit(PROMOTION_WAIT_MINUTES))
    promoted = promote_state(spark, current_files(spark, lake), allowlist, lake, as_of)
    return triaged, promoted


def file_status_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed file's current key, status and number of moves, derived from the ledger."""
    lake = Lake.fresh(spark, "file_ledger")
    inv = inputs.table(spark, data_dir, tables.OBJECT_INVENTORY)
    allow = inputs.table(spark, data_dir, tables.SOURCE_ALLOWLIST)
    run_intake(spark, inv, allow, lake)
    state = current_files(spark, lake)
    return state.select(
        F.col("file_id").alias("object_key"), F.col("object_key").alias("current_key"), "status", "moves"
    )


def lines_of_current_files(lines: DataFrame, state: DataFrame, prefix: str) -> DataFrame:
    """Lines of the listed files whose current key lies under ``prefix``, labelled with that key.

    Moves are logical: a file keeps its lines under its physical ``path``.
    Files that never moved are found by the prefix, a filter pushed into the
    scan, and a semi-join with the listed files (lines of unlisted files stay
    out). Files moved in join on their path and take their new key. Each file
    set joins by broadcast only below a checked size, else by shuffle.
    """
    key, path = F.col("object_key"), F.col("path")
    under = state.where(key.startswith(prefix))
    unchanged = under.where(key.eqNullSafe(path)).select(path.alias("_path"))
    moved_in = under.where(~key.eqNullSafe(path)).select(path.alias("_path"), key.alias("_current"))
    in_place = lines.where(F.col("object_key").startswith(prefix)).join(
        bounded_broadcast(unchanged, MAX_BROADCAST_FILES), F.col("object_key") == F.col("_path"), "left_semi"
    )
    arrived = lines.join(bounded_broadcast(moved_in, MAX_BROADCAST_FILES), F.col("object_key") == F.col("_path"), "inner")
    return in_place.select("object_key", "line").unionByName(
        arrived.select(F.col("_current").alias("object_key"), "line")
    )


def intake_end_to_end(spark: SparkSession, data_dir: str, run_at: str = RUN_AT) -> DataFrame:
    """Triage, promotion, validation and the total over the current bucket state, with counts per stage."""
    lake = Lake.fresh(spark, "intake")
    inv = inputs.table(spark, data_dir, tables.OBJECT_INVENTORY)
    allow = inputs.table(spark, data_dir, tables.SOURCE_ALLOWLIST)
    rules = inputs.txn_rules(spark, data_dir)
    triaged, promoted = run_intake(spark, inv, allow, lake, run_at)
    triage_counts = triaged.agg(
        F.count(F.lit(1)).alias("files_triaged"),
        F.count_if(F.col("status") == PENDING_SELECTION).alias("files_accepted"),
        F.count_if(F.col("status") == REJECTED).alias("files_rejected"),
    ).collect()[0]
    files_promoted = promoted.agg(F.count_if("promoted").alias("n")).collect()[0]["n"]
    state = current_files(spark, lake)
    lines = lines_of_current_files(
        inputs.table(spark, data_dir, tables.TXN_LINES), state, PENDING_VALIDATIONS_TALLYO
    )
    run = run_validation(spark, record_lines(lines, PENDING_VALIDATIONS_TALLYO), rules, lake)
    summary = total_summary(spark.table(run.table))
    return summary.select(
        F.lit(triage_counts["files_triaged"]).cast("bigint").alias("files_triaged"),
        F.lit(triage_counts["files_accepted"]).cast("bigint").alias("files_accepted"),
        F.lit(triage_counts["files_rejected"]).cast("bigint").alias("files_rejected"),
        F.lit(files_promoted).cast("bigint").alias("files_promoted"),
        F.lit(run.good_count).cast("bigint").alias("good_rows"),
        F.lit(run.rejected_count).cast("bigint").alias("rejected_rows"),
        "sum_total_amt",
        "sum_total_dec",
    )


def archive_raw_deliveries(spark: SparkSession, data_dir: str, prefix: str = PENDING_VALIDATIONS_PREFIX) -> DataFrame:
    """Archive the original lines of promoted deliveries by source and delivery date.

    Lines are written unchanged as text; returns one row per archived file and
    date with its line count (blank and malformed lines included).
    """
    lake = Lake.fresh(spark, "archive")
    inv = inputs.table(spark, data_dir, tables.OBJECT_INVENTORY)
    allow = inputs.table(spark, data_dir, tables.SOURCE_ALLOWLIST)
    k = F.col("object_key")
    files = inv.where(k.startswith(prefix)).select(
        "object_key", keys.source_id(k).alias("source_id"), F.date_format("last_modified", "yyyyMMdd").alias("dlv_dt")
    )
    files = files.join(allowed_ids(allow), "source_id", "left_semi")
    files = bounded_broadcast(files, MAX_BROADCAST_FILES)
    lines = inputs.table(spark, data_dir, tables.TXN_LINES).join(files, "object_key", "inner")
    found = files.select("source_id").distinct().limit(MAX_BROADCAST_SOURCES + 1).collect()
    if len(found) > MAX_BROADCAST_SOURCES:
        raise ValueError("more allowed sources than an allowlist may hold")
    sources = sorted(r["source_id"] for r in found)
    root = lake.path("Bronze/RawData")
    file_sinks.write_raw_archive(lines, root, sources)
    return lines.groupBy("source_id", "dlv_dt", "object_key").agg(F.count(F.lit(1)).alias("line_count"))


# Jobs runnable from the command line.
JOBS = (
    "triage_inventory",
    "promote_settled",
    "file_status_ledger",
    "intake_end_to_end",
    "archive_raw_deliveries",
)
