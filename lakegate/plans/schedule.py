"""Intake as a scheduler runs it: every run continues where the one before stopped.

Runs are due at fixed times. A run triages the files announced since the last one
and promotes those that have rested long enough. ``catch_up`` does all runs due by a
time in one pass, each file in the run that it falls to, so a lake that was left for
weeks costs no more jobs than one run. A pass reads the new notices, the files still waiting for promotion,
and only that part of the ledger whose event times the new notices fall in, so its
cost does not grow with history. It ends by publishing its ledger rows and the files
now waiting as one version (see ``sinks.versions``), numbered by its time. What
has been published already is not done again; a pass that stopped midway begins anew.
"""

from __future__ import annotations

import math
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampType

from lakegate.functions import keys
from lakegate.operators.promote import PROMOTION_WAIT_MINUTES, promote
from lakegate.operators.triage import PENDING_SELECTION, PENDING_VALIDATIONS, new_key, triage
from lakegate.plans import inputs
from lakegate.sinks import versions
from lakegate.sources import tables
from lakegate.sources.notices import parse_arrivals
from lakegate.workspace import Lake

LOG, RUNS = "_versions/schedule", "_runs"
LEDGER, WAITING = "ledger", "waiting"
TRIAGED, PROMOTED = "triaged", "promoted"
#: A file is known by where and when it was created, whatever its key is now.
FILE = ["bucket", "file_key", "event_time"]
ROWS = StructType(
    [
        StructField("bucket", StringType()),
        StructField("file_key", StringType()),
        StructField("event_time", TimestampType()),
        StructField("action", StringType()),
        StructField("object_key", StringType()),
        StructField("status", StringType()),
        StructField("moved", BooleanType()),
        StructField("last_modified", TimestampType()),
        StructField("run_at", TimestampType()),
    ]
)


def _rows(files: DataFrame, action: str, key: Column, status: Column | str, run_at: Column, changes: Column | None = None) -> DataFrame:
    """Ledger rows for files that take ``key`` and ``status`` in this run; a moved file counts as modified by it.

    Rows for which ``changes`` is false stay as they are.
    """
    moved = ~key.eqNullSafe(F.col("object_key"))
    modified = F.when(moved, run_at).otherwise(F.col("last_modified"))
    made = {"action": F.lit(action), "object_key": key, "status": F.lit(status), "moved": moved, "last_modified": modified, "run_at": run_at}
    if changes is not None:
        made = {name: F.when(changes, value).otherwise(F.col(name)) for name, value in made.items()}
    return files.select(*FILE, *[made[f.name].cast(f.dataType).alias(f.name) for f in ROWS if f.name in made])


def _read(spark: SparkSession, lake: Lake, folders: list[str], part: str) -> DataFrame:
    """Ledger rows, or waiting files, that runs have written to ``folders``."""
    if not folders:
        return spark.createDataFrame([], ROWS)
    schema = StructType([*ROWS.fields, StructField("run", StringType()), StructField("part", StringType())])
    written = spark.read.schema(schema).option("basePath", lake.path(RUNS)).parquet(*folders)
    return written.where(F.col("part") == part).select(*ROWS.names)


def _unseen(spark: SparkSession, notices: DataFrame, lake: Lake, ledger: list[str]) -> DataFrame:
    """Files that these notices announce and no earlier run has triaged."""
    scoped = parse_arrivals(notices).where(keys.in_delivered_scope("object_key"))
    files = scoped.groupBy("bucket", "object_key", "event_time").agg(F.min("received_at").alias("received_at"))
    files = files.withColumn("file_key", F.col("object_key")).withColumn("last_modified", F.col("event_time"))
    first, last = files.agg(F.min("event_time"), F.max("event_time")).first()
    known = _read(spark, lake, ledger, LEDGER).where(F.col("event_time").between(F.lit(first), F.lit(last)) | F.col("event_time").isNull())
    known = known.where(F.col("action") == TRIAGED).select(*[F.col(c).alias(f"_{c}") for c in FILE])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FILE]
    return files.join(known, same, "left_anti")


def catch_up(
    spark: SparkSession,
    notices: DataFrame,
    allowlist: DataFrame,
    lake: Lake,
    until: datetime,
    every: timedelta = timedelta(days=1),
    wait_minutes: int = PROMOTION_WAIT_MINUTES,
) -> None:
    """Do the runs due up to ``until``, one every ``every`` counted from 1970, that the lake has not seen.

    A file falls to the first run after its notice was received. It is promoted by
    the first later run that finds it rested for ``wait_minutes``.
    """
    step = int(every.total_seconds())
    number = int(until.timestamp()) // step * step
    since, folders = versions.latest(spark, lake.path(LOG))
    if number <= since:
        return
    received = F.col("received_at")
    new = notices.where((received >= F.timestamp_seconds(F.lit(since))) & (received < F.timestamp_seconds(F.lit(number))))
    due = F.timestamp_seconds((F.floor(F.unix_seconds("received_at") / step) + 1) * step)
    triaged = triage(_unseen(spark, new, lake, folders[LEDGER]).withColumn("due", due), allowlist, F.col("due"))
    triaged = _rows(triaged, TRIAGED, new_key(), F.col("status"), F.col("due"))
    waiting = _read(spark, lake, folders[WAITING], WAITING).unionByName(
        triaged.where((F.col("status") == PENDING_SELECTION) & F.col("moved"))
    )
    rested = F.unix_seconds("last_modified") + max(math.ceil(60 * wait_minutes / step), 1) * step
    waiting = waiting.drop("moved").withColumn("due", F.timestamp_seconds(rested))
    checked = promote(waiting, allowlist, F.col("due"), wait_minutes)
    now = F.col("promoted") & (F.col("due") <= F.timestamp_seconds(F.lit(number)))
    target = F.when(F.col("moved"), F.col("destination_key")).otherwise(F.col("object_key"))
    settled = _rows(checked, PROMOTED, target, PENDING_VALIDATIONS, F.col("due"), now)
    out = lake.path(RUNS, f"run={number}-{uuid.uuid4().hex}")
    rows = triaged.withColumn("part", F.lit(LEDGER)).unionByName(
        settled.withColumn("part", F.when(F.col("action") == PROMOTED, LEDGER).otherwise(WAITING))
    )
    rows.write.partitionBy("part").parquet(out)
    versions.publish(spark, lake.path(LOG), number, {LEDGER: [*folders[LEDGER], out], WAITING: [out]})


def is_waiting(spark: SparkSession, lake: Lake) -> bool:
    """Whether any file waits for promotion by a later run."""
    return not _read(spark, lake, versions.latest(spark, lake.path(LOG))[1][WAITING], WAITING).isEmpty()


def open_lake(spark: SparkSession, lake: Lake) -> None:
    """Publish the state of a lake before its first run: no files."""
    versions.publish(spark, lake.path(LOG), 0, {LEDGER: [], WAITING: []})


def files_of_lake(spark: SparkSession, lake: Lake) -> DataFrame:
    """One row per file: when it was triaged and promoted, its latest key and status, and how often its key changed."""
    ledger = _read(spark, lake, versions.latest(spark, lake.path(LOG))[1][LEDGER], LEDGER)
    latest = F.max_by(F.struct("object_key", "status"), "run_at")
    at = [F.max(F.when(F.col("action") == action, F.col("run_at"))).alias(f"{action}_at") for action in (TRIAGED, PROMOTED)]
    files = ledger.groupBy(*FILE).agg(*at, latest.alias("now"), F.count_if("moved").cast("int").alias("moves"))
    return files.select(
        "bucket",
        F.col("file_key").alias("object_key"),
        "event_time",
        "triaged_at",
        "promoted_at",
        F.col("now.object_key").alias("current_key"),
        F.col("now.status").alias("status"),
        "moves",
    )


def scheduled_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily runs at midnight over one lake, until no file is left to triage or promote; the lake is looked after every ten days."""
    notices = inputs.table(spark, data_dir, tables.ARRIVAL_NOTICES)
    allow = inputs.table(spark, data_dir, tables.SOURCE_ALLOWLIST)
    lake = Lake.fresh(spark, "schedule")
    open_lake(spark, lake)
    first, last = notices.agg(F.unix_seconds(F.min("received_at")), F.unix_seconds(F.max("received_at"))).first()
    if first is not None:
        until = datetime.fromtimestamp(first, timezone.utc)
        while until.timestamp() <= last + 86400 or is_waiting(spark, lake):
            until += timedelta(days=10)
            catch_up(spark, notices, allow, lake, until)
    return files_of_lake(spark, lake)


# Jobs runnable from the command line.
JOBS = ("scheduled_intake",)
