"""Continuous triage of arrival notifications.

Notifications are read as a stream; every announced file in the delivery
scope is triaged once, however often or late its notification is redelivered.
Exact de-duplication keeps one state entry per file identity in the
checkpoint (no watermark, so late notices are never dropped). Each micro-batch
writes its triage rows, its ledger rows and its error report into its own
``batch_id`` folder, so a replay after a stop replaces rather than repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakegate.functions import keys
from lakegate.operators import ledger
from lakegate.operators.triage import REJECTED, new_key, triage
from lakegate.sources.notices import explode_records
from lakegate.streaming import sinks

FILE_IDENTITY = ["bucket", "object_key", "event_time"]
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


def announced_stream(notices: DataFrame) -> DataFrame:
    """In-scope announcements of a notification stream, one row per new file identity."""
    records = explode_records(notices).where(keys.in_delivered_scope("object_key"))
    return records.select(*FILE_IDENTITY, "size").dropDuplicates(FILE_IDENTITY)


def _triage_batch(allowlist: DataFrame, out_root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clock = F.current_timestamp()
        triaged = triage(batch, allowlist, clock).withColumn("object_uri", keys.object_uri("bucket", "object_key"))
        triage_root = f"{out_root}/triage"
        sinks.write_batch_parquet(triaged.select(*TRIAGE_COLUMNS), triage_root, batch_id)
        written = spark.read.parquet(sinks.batch_path(triage_root, batch_id))
        changes = written.select(
            F.concat_ws("@", "object_key", keys.format_iso_millis("event_time")).alias("file_id"),
            F.col("object_key").alias("path"),
            "object_key",
            F.lit(None).cast("array<struct<key:string,value:string>>").alias("tags"),
            F.col("event_time").alias("last_modified"),
            "status",
            "reason",
            "held",
            "destination_key",
        )
        events = ledger.change_events(
            changes, ledger.SEQ_TRIAGE, "triage", new_key(), F.col("status"), F.current_timestamp(), F.col("reason")
        )
        sinks.write_batch_parquet(events, f"{out_root}/ledger", batch_id)
        sinks.write_batch_json(written.where(F.col("status") == REJECTED), f"{out_root}/errors", batch_id)

    return handle


def start_stream_triage(
    notices: DataFrame, allowlist: DataFrame, out_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start triaging a notification stream into ``out_root`` (triage, ledger and error folders)."""
    writer = (
        announced_stream(notices)
        .writeStream.foreachBatch(_triage_batch(allowlist, out_root))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def triaged_files(spark: SparkSession, out_root: str) -> DataFrame:
    """Every file triaged so far by the stream."""
    schema = spark.read.parquet(f"{out_root}/triage").select(*TRIAGE_COLUMNS).schema
    return sinks.read_batches(spark, f"{out_root}/triage", schema)


def start_intake_counts(
    notices: DataFrame, allowlist: DataFrame, out_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running counts of triaged files per source and status, kept in the checkpoint's state.

    Each batch rewrites the whole (small) count table into its own folder; the
    newest folder is the current result.
    """
    files = announced_stream(notices)
    triaged = triage(files, allowlist, F.current_timestamp(), uuid=F.lit(""))
    counts = triaged.groupBy("source_id", "status").agg(F.count(F.lit(1)).alias("files"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch_parquet(batch, f"{out_root}/counts", batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_counts(spark: SparkSession, out_root: str) -> DataFrame:
    schema = spark.read.parquet(f"{out_root}/counts").select("source_id", "status", "files").schema
    return sinks.latest_batch(spark, f"{out_root}/counts", schema)
