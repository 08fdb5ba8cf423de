"""Streaming jobs run over a lake folder's tables as file streams, to completion.

A job's runs over one folder share a lake and its checkpoint: a run reads only the
files that earlier runs have not seen (``availableNow``), in batches of bounded size,
and the function returns what the sinks hold after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakegate.plans import inputs
from lakegate.session import prepare
from lakegate.sources import tables
from lakegate.streaming import sinks
from lakegate.streaming.state import prefer_rocksdb
from lakegate.streaming import triage as stream_triage_ops
from lakegate.streaming import validation as stream_validation
from lakegate.workspace import Lake


def stream_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage notifications as a stream; the result is every file the stream triaged."""
    prepare(spark)
    prefer_rocksdb(spark)
    lake = Lake.lasting(spark, "stream_triage", data_dir)
    notices = tables.stream_table(spark, data_dir, tables.ARRIVAL_NOTICES)
    allow = inputs.table(spark, data_dir, tables.SOURCE_ALLOWLIST)
    out = lake.path("stream")
    q = stream_triage_ops.start_stream_triage(notices, allow, out, lake.path("_checkpoints/triage"))
    sinks.run_available(q)
    return stream_triage_ops.triaged_files(spark, out)


def stream_intake_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of triaged files per source and status, after the whole stream."""
    prepare(spark)
    prefer_rocksdb(spark)
    lake = Lake.lasting(spark, "stream_counts", data_dir)
    notices = tables.stream_table(spark, data_dir, tables.ARRIVAL_NOTICES)
    allow = inputs.table(spark, data_dir, tables.SOURCE_ALLOWLIST)
    out = lake.path("stream")
    q = stream_triage_ops.start_intake_counts(notices, allow, out, lake.path("_checkpoints/counts"))
    sinks.run_available(q)
    return stream_triage_ops.current_counts(spark, out)


def stream_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-rule failure counts kept current over streamed lines, after the whole stream."""
    prepare(spark)
    prefer_rocksdb(spark)
    rules = inputs.txn_rules(spark, data_dir)
    lake = Lake.lasting(spark, "stream_failures", data_dir)
    lines = tables.stream_table(spark, data_dir, tables.TXN_LINES)
    out = lake.path("stream")
    q = stream_validation.start_rule_failure_counts(lines, rules, out, lake.path("_checkpoints/failures"))
    sinks.run_available(q)
    return stream_validation.failure_report(spark, out, rules)


def incremental_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate lines not seen by earlier runs; returns the verdict of every line written so far."""
    prepare(spark)
    rules = inputs.txn_rules(spark, data_dir)
    lake = Lake.lasting(spark, "incremental", data_dir)
    lines = tables.stream_table(spark, data_dir, tables.TXN_LINES)
    out = lake.path("stream")
    q = stream_validation.start_incremental_validate(lines, rules, out, lake.path("_checkpoints/validate"))
    sinks.run_available(q)
    return stream_validation.verdicts(spark, out)


# Jobs runnable from the command line.
JOBS = (
    "stream_triage",
    "stream_intake_counts",
    "stream_rule_failures",
    "incremental_validate",
)
