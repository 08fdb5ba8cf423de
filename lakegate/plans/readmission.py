"""Files that were rejected because their source was unknown, sent back once it is allowed.

A rejected file's key no longer tells its source. The announcements do: the sources
that delivered a file of its name while they were not on the allowlist. Only a file
with one possible source can go back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.functions import keys
from lakegate.operators import ledger
from lakegate.operators.triage import PENDING_SELECTION, UNKNOWN_SOURCE
from lakegate.plans import inputs
from lakegate.plans.notices import triage_announcements
from lakegate.sources import tables
from lakegate.sources.notices import parse_arrivals
from lakegate.workspace import Lake

RUN_AT = "2024-03-01 00:00:00"
NEW_SOURCE = "Acme"
ROOT = "DataLakeV1/ArrivalHub"
#: Stamp, UUID and name of a file rejected without a source folder.
REJECTED_KEY = rf"(?s)^{ROOT}/Rejected//[0-9]{{8}}_[0-9]{{6}}_[0-9a-fA-F]{{8}}(?:-[0-9a-fA-F]{{4}}){{3}}-[0-9a-fA-F]{{12}}_(.*)$"


def allow_source(spark: SparkSession, allowlist: DataFrame, source: str, added_at: str, path: str) -> DataFrame:
    """Write the allowlist to ``path`` with ``source`` on it, once; returns it."""
    new = spark.range(1).select(
        F.lit(source).alias("source_id"), F.lit("Allowed later").alias("description"), F.to_timestamp(F.lit(added_at)).alias("added_at")
    )
    new.join(allowlist, "source_id", "left_anti").unionByName(allowlist).write.parquet(path)
    return spark.read.parquet(path)


def readmit(spark: SparkSession, lake: Lake, triaged: DataFrame, source: str, run_at: str) -> DataFrame:
    """Send the rejected files of ``source`` back into the intake, by one ledger row each.

    ``triaged`` holds triaged announcements. Returns one row per rejected file that may
    come from ``source``. Files are looked up by their current key, so a file that has
    gone back is not found again and a second run changes nothing.
    """
    state = ledger.current_state(ledger.read(spark, lake.path("_ledger")))
    name = F.regexp_extract("object_key", REJECTED_KEY, 1).alias("file_name")
    waiting = state.where(F.col("object_key").rlike(REJECTED_KEY)).select("*", name)
    is_source = F.col("source_id").eqNullSafe(F.lit(source))
    origins = triaged.where(F.col("reason") == UNKNOWN_SOURCE).groupBy("file_name").agg(
        F.bool_or(is_source).alias("possible"), F.bool_and(is_source).alias("certain")
    )
    back = F.col("certain") & keys.has_json_extension("file_name")
    stamp = F.date_format(F.to_timestamp(F.lit(run_at)), "yyyyMMdd_HHmmss")
    target = F.concat(F.lit(f"{ROOT}/{PENDING_SELECTION}/{source}/"), stamp, F.lit("_"), F.col("file_name"))
    found = waiting.join(origins.where("possible"), "file_name").withColumn("readmitted", back)
    out = lake.path("_readmission", uuid.uuid4().hex)
    found.withColumn("destination_key", F.when(back, target)).write.parquet(out)
    result = spark.read.parquet(out)
    events = ledger.change_events(
        result.where("readmitted"),
        ledger.SEQ_TRIAGE,
        "readmitted",
        F.col("destination_key"),
        F.lit(PENDING_SELECTION),
        F.to_timestamp(F.lit(run_at)),
    )
    ledger.append(events, lake.path("_ledger"))
    return result.select("object_key", "file_name", "readmitted", "destination_key")


def readmit_rejected_files(spark: SparkSession, data_dir: str, source: str = NEW_SOURCE, run_at: str = RUN_AT) -> DataFrame:
    """Allow a new source and send its files among those rejected as unknown back into the intake."""
    lake = Lake.fresh(spark, "readmission")
    allowlist = inputs.table(spark, data_dir, tables.SOURCE_ALLOWLIST)
    announcements = parse_arrivals(inputs.table(spark, data_dir, tables.ARRIVAL_NOTICES))
    triaged = triage_announcements(announcements, allowlist, F.to_timestamp(F.lit(run_at)))
    ledger.append(ledger.listing_events(inputs.table(spark, data_dir, tables.OBJECT_INVENTORY)), lake.path("_ledger"))
    allow_source(spark, allowlist, source, run_at, lake.path("_allowlist"))
    return readmit(spark, lake, triaged, source, run_at)


# Jobs runnable from the command line.
JOBS = ("readmit_rejected_files",)
