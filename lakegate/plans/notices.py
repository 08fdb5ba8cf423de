"""Jobs and reports over object-created notifications.

Notifications arrive at least once and out of order. Each message id counts
once; each announced file, identified by ``(bucket, object_key, event_time)``,
is triaged once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.functions import keys
from lakegate.operators import ledger
from lakegate.operators.manifest import seconds_between
from lakegate.operators.triage import PENDING_SELECTION, REJECTED, new_key, triage
from lakegate.plans import inputs
from lakegate.sources import tables
from lakegate.sources.notices import parse_arrivals as parse_notices
from lakegate.workspace import Lake

# Clock reading of the triage run.
RUN_AT = "2024-03-01 00:00:00"

# Rank accuracy of the latency quantiles (error at most 1/accuracy of the rows).
QUANTILE_ACCURACY = 10_000

TRIAGE_COLUMNS = [
    "bucket",
    "object_key",
    "event_time",
    "source_id",
    "file_name",
    "status",
    "reason",
    "destination_key",
    "held",
    "object_uri",
]


class RejectedDeliveries(RuntimeError):
    """Raised when a run is asked to fail on rejected files and some were rejected."""


def notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, tables.ARRIVAL_NOTICES)


def parse_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per announced object, keys decoded, with their URIs."""
    cols = ["notice_id", "record_no", "bucket", "raw_key", "object_key", "event_time", "size", "object_uri"]
    return parse_notices(notices(spark, data_dir)).select(*cols)


def announced_files(announcements: DataFrame) -> DataFrame:
    """Announcements inside the delivery scope, one row per file (largest announced size)."""
    scoped = announcements.where(keys.in_delivered_scope("object_key"))
    return scoped.groupBy("bucket", "object_key", "event_time").agg(F.max("size").alias("size"))


def triage_announcements(announcements: DataFrame, allowlist: DataFrame, run_at: F.Column, **options) -> DataFrame:
    """Triage every announced file in scope."""
    files = announced_files(announcements)
    triaged = triage(files, allowlist, run_at, **options)
    return triaged.withColumn("object_uri", keys.object_uri("bucket", "object_key"))


def delivery_errors(triaged: DataFrame) -> DataFrame:
    """Rejected files with their reason and destination."""
    return triaged.where(F.col("status") == REJECTED)


ERROR_REPORT_ZONE = "ArrivalHub/DeliveryErrors"


def write_error_report(errors: DataFrame, lake: Lake) -> None:
    """Append rejected files, with reason and destination, to the lake's delivery error report (JSON)."""
    errors.write.mode("append").option("ignoreNullFields", "false").json(lake.path(ERROR_REPORT_ZONE))


def fail_if_rejected(triaged: DataFrame) -> None:
    """Raise when any file was rejected (opt-in: errors are rows by default)."""
    rejected = delivery_errors(triaged).limit(1).count()
    if rejected:
        raise RejectedDeliveries("some delivered files were rejected; see the delivery error report")


def arrival_file_id() -> F.Column:
    """Identity of an announced file: its key and creation time."""
    return F.concat_ws("@", F.col("object_key"), keys.format_iso_millis("event_time"))


def triage_arrivals_job(
    spark: SparkSession,
    announcements: DataFrame,
    allowlist: DataFrame,
    lake: Lake,
    run_at: str = RUN_AT,
    fail_on_reject: bool = False,
    **options,
) -> DataFrame:
    """Triage announced files, keep the result, append one ledger row per file, and read the result back.

    The result is written before the ledger rows are derived from it, so the
    random part of unknown-source destinations is drawn once.
    """
    clock = F.to_timestamp(F.lit(run_at))
    triaged = triage_announcements(announcements, allowlist, clock, **options)
    out = lake.path("_triage/arrivals", uuid.uuid4().hex)
    triaged.select(*TRIAGE_COLUMNS).write.parquet(out)
    result = spark.read.parquet(out)
    changes = result.select(
        arrival_file_id().alias("file_id"),
        F.col("object_key").alias("path"),
        "object_key",
        F.lit(None).cast("array<struct<key:string,value:string>>").alias("tags"),
        F.col("event_time").alias("last_modified"),
        "status",
        "reason",
        "held",
        "destination_key",
    )
    ledger.append(
        ledger.change_events(changes, ledger.SEQ_TRIAGE, "triage", new_key(), F.col("status"), clock, F.col("reason")),
        lake.path("_ledger"),
    )
    write_error_report(delivery_errors(result), lake)
    if fail_on_reject:
        fail_if_rejected(result)
    return result


def triage_arrivals(spark: SparkSession, data_dir: str, fail_on_reject: bool = False) -> DataFrame:
    """Triage every delivered file announced in the notifications."""
    lake = Lake.fresh(spark, "triage_arrivals")
    allow = inputs.table(spark, data_dir, tables.SOURCE_ALLOWLIST)
    announcements = parse_notices(notices(spark, data_dir))
    return triage_arrivals_job(spark, announcements, allow, lake, fail_on_reject=fail_on_reject)


def _triaged(spark: SparkSession, data_dir: str) -> DataFrame:
    allow = inputs.table(spark, data_dir, tables.SOURCE_ALLOWLIST)
    return triage_announcements(parse_notices(notices(spark, data_dir)), allow, F.to_timestamp(F.lit(RUN_AT)))


def delivery_error_report(spark: SparkSession, data_dir: str, fail_on_reject: bool = False) -> DataFrame:
    """Rejected deliveries per source and reason, with the first and last event time."""
    triaged = _triaged(spark, data_dir)
    if fail_on_reject:
        fail_if_rejected(triaged)
    return (
        delivery_errors(triaged)
        .groupBy("source_id", "reason")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )


def daily_intake_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes, accepted and rejected per delivery day and source."""
    triaged = _triaged(spark, data_dir)
    return triaged.groupBy(F.to_date("event_time").alias("dlv_dt"), "source_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size").alias("bytes"),
        F.count_if(F.col("status") == PENDING_SELECTION).alias("accepted"),
        F.count_if(F.col("status") == REJECTED).alias("rejected"),
    )


def notice_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message ids delivered more than once: copies, first and last receipt, and whether bodies agree.

    Bodies compare by two independent fingerprints plus their length, which
    keeps the aggregation hash-based and map-side combined.
    """
    fp = notices(spark, data_dir).select(
        "notice_id",
        "received_at",
        F.xxhash64("body").alias("h1"),
        F.crc32(F.encode("body", "UTF-8")).alias("h2"),
        F.length("body").alias("len"),
    )
    agg = fp.groupBy("notice_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        (
            (F.min("h1") == F.max("h1")) & (F.min("h2") == F.max("h2")) & (F.min("len") == F.max("len"))
        ).alias("same_body"),
    )
    return agg.where(F.col("copies") > 1)


def arrival_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: announcements, approximate median and 95th percentile of the notification delay, and the maximum."""
    rows = parse_notices(notices(spark, data_dir)).select(
        F.to_date("event_time").alias("day"),
        seconds_between("received_at", "event_time").alias("delay_seconds"),
    )
    q = F.percentile_approx("delay_seconds", [0.5, 0.95], QUANTILE_ACCURACY)
    agg = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"), q.alias("q"), F.max("delay_seconds").alias("max_delay")
    )
    return agg.select("day", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), "max_delay")


def name_suffixes(name: F.Column) -> F.Column:
    """Every ending of ``name`` that follows one of its '_' characters.

    ``L`` ends with ``'_' + F`` exactly when ``F`` is one of these, which turns
    a suffix match into an equi-join.
    """
    parts = F.split(name, "_", -1)
    n = F.size(parts)
    return F.transform(
        F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
        lambda i: F.when(i <= n, F.array_join(F.slice(parts, i, n - i + 1), "_")),
    )


def reconcile(announced: DataFrame, listed: DataFrame) -> DataFrame:
    """Whether each announced key is still listed, has moved on (a stamped copy exists) or is missing.

    Listed files are counted per name ending before they join, so many files that
    share a name meet as one row.
    """
    files = announced.select("object_key").distinct().withColumn("file_name", keys.file_name("object_key"))
    in_place = listed.groupBy("object_key").agg(F.count("*").alias("in_place"))
    endings = (
        listed.select(F.explode(name_suffixes(keys.file_name("object_key"))).alias("file_name"))
        .where(F.col("file_name").isNotNull())
        .groupBy("file_name")
        .agg(F.count("*").alias("moved"))
    )
    joined = files.join(in_place, "object_key", "left").join(endings, "file_name", "left").fillna(0, ["in_place", "moved"])
    status = F.when(F.col("in_place") > 0, "in_place").when(F.col("moved") > 0, "moved").otherwise("missing")
    return joined.select("object_key", status.alias("status"), (F.col("in_place") + F.col("moved")).alias("matches"))


def reconcile_notices_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced files still in place, moved on or missing from the listing."""
    announced = announced_files(parse_notices(notices(spark, data_dir)))
    return reconcile(announced, inputs.table(spark, data_dir, tables.OBJECT_INVENTORY))


def unannounced_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files in the listing that no notification announced."""
    k = F.col("object_key")
    listed = inputs.table(spark, data_dir, tables.OBJECT_INVENTORY).where(
        k.contains(keys.DELIVERED_MARKER) & ~keys.is_folder(k)
    )
    announced = parse_notices(notices(spark, data_dir)).select("object_key").distinct()
    return listed.join(announced, "object_key", "left_anti").select("object_key", "last_modified", "size")


# Jobs runnable from the command line.
JOBS = (
    "parse_arrivals",
    "triage_arrivals",
    "delivery_error_report",
    "daily_intake_by_source",
    "notice_redeliveries",
    "arrival_latency_quantiles",
    "reconcile_notices_inventory",
    "unannounced_files",
)
