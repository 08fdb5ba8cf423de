"""Reports and tag jobs over the bucket listing (the object inventory).

Each is a filter, projection or grouped aggregate over the listing; joins with
the allowlist broadcast the (size-checked) dimension, and joins with the lines
table aggregate the lines per file first, so they shuffle one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.functions import keys
from lakegate.functions.common import is_blank
from lakegate.functions import tags as tagf
from lakegate.functions.tags import PROCESS_STATUS, tag_get
from lakegate.operators import ledger
from lakegate.operators.manifest import (
    ARRIVAL_HUB,
    PENDING_SELECTION_PREFIX,
    PENDING_VALIDATIONS_PREFIX,
    filter_prefix_files,
    filter_settled,
    iso_listing,
    seconds_between,
    split_keys,
)
from lakegate.operators.validate import PENDING_VALIDATIONS_TALLYO
from lakegate.plans import inputs
from lakegate.sources import tables
from lakegate.sources.allowlist import allowed_ids
from lakegate.workspace import Lake

# Time of the listing snapshot the reports are taken at.
SNAPSHOT_AT = "2024-03-01 00:00:00"


def _ts(value: str) -> F.Column:
    return F.to_timestamp(F.lit(value))


def inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, tables.OBJECT_INVENTORY)


def parse_object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed key split into root, zone, source and name, with its checks."""
    cols = ["object_key", "segments", "root", "zone", "source_id", "file_name", "depth_ok", "in_scope", "json_ext", "is_folder"]
    return split_keys(inventory(spark, data_dir)).select(*cols)


def list_prefix_files(spark: SparkSession, data_dir: str, prefix: str = PENDING_SELECTION_PREFIX) -> DataFrame:
    """Files under a prefix (folder markers left out) with ISO time, size and storage class."""
    return iso_listing(filter_prefix_files(inventory(spark, data_dir), prefix))


def settled_files(
    spark: SparkSession,
    data_dir: str,
    prefix: str = PENDING_SELECTION_PREFIX,
    as_of: str = SNAPSHOT_AT,
    minutes: object = 2,
) -> DataFrame:
    """Files under a prefix whose last change lies at least ``minutes`` before ``as_of``."""
    files = filter_settled(filter_prefix_files(inventory(spark, data_dir), prefix), _ts(as_of), minutes)
    return files.select("object_key", "last_modified", seconds_between(_ts(as_of), "last_modified").alias("age_seconds"))


def tag_lookup(spark: SparkSession, data_dir: str, tag_key: str = PROCESS_STATUS) -> DataFrame:
    """One tag's value for every listed object."""
    return inventory(spark, data_dir).select("object_key", tag_get("tags", tag_key).alias("tag_value"))


def _tag_ledger_events(changed: DataFrame, new_tags: F.Column, changed_at: F.Column) -> DataFrame:
    files = changed.select(
        F.col("object_key").alias("file_id"),
        F.col("object_key").alias("path"),
        "object_key",
        "tags",
        "last_modified",
        new_tags.alias("new_tags"),
    )
    return ledger.tag_events(files, ledger.SEQ_TAGGING, F.col("new_tags"), changed_at)


def tag_upsert_job(
    spark: SparkSession,
    files: DataFrame,
    tag_key: str,
    value: str,
    ledger_path: str,
    changed_at: F.Column,
) -> DataFrame:
    """Set one tag on every given object, record the new tags in the ledger, and read them back."""
    written = ledger.append(_tag_ledger_events(files, tagf.tag_upsert("tags", tag_key, F.lit(value)), changed_at), ledger_path)
    return written.select("object_key", "tags")


def tag_upsert(
    spark: SparkSession,
    data_dir: str,
    prefix: str = PENDING_VALIDATIONS_PREFIX,
    tag_key: str = PROCESS_STATUS,
    value: str = "Validated",
) -> DataFrame:
    """Add or replace one tag on every object under ``prefix``, keeping the other tags."""
    lake = Lake.fresh(spark, "tag_upsert")
    files = inventory(spark, data_dir).where(F.col("object_key").startswith(prefix))
    return tag_upsert_job(spark, files, tag_key, value, lake.path("_ledger"), _ts(SNAPSHOT_AT))


def tag_update_if(
    spark: SparkSession,
    data_dir: str,
    tag_key: str = PROCESS_STATUS,
    expected: str | None = "PendingSelection",
    value: str = "PendingValidations",
) -> DataFrame:
    """Replace a tag's value only where it holds ``expected``; changed tags go to the ledger."""
    lake = Lake.fresh(spark, "tag_update_if")
    inv = inventory(spark, data_dir)
    changed = tagf.tag_matches("tags", tag_key, expected)
    result = inv.select(
        "object_key",
        changed.alias("changed"),
        tagf.tag_update_if("tags", tag_key, F.lit(value), expected).alias("tags"),
    )
    to_record = inv.where(changed)
    ledger.append(
        _tag_ledger_events(to_record, tagf.tag_upsert("tags", tag_key, F.lit(value)), _ts(SNAPSHOT_AT)),
        lake.path("_ledger"),
    )
    return result


def held_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder files in Delivered or PendingSelection, with their status tag."""
    k = F.col("object_key")
    delivered = k.contains(keys.DELIVERED_MARKER)
    selection = k.contains(keys.PENDING_SELECTION_MARKER)
    files = inventory(spark, data_dir).where(
        keys.is_placeholder(k) & (delivered | selection) & ~keys.is_folder(k)
    )
    return files.select(
        "object_key",
        F.when(delivered, F.lit("Delivered")).otherwise(F.lit("PendingSelection")).alias("zone"),
        tag_get("tags", PROCESS_STATUS).alias("process_status"),
    )


def folded(c: F.Column) -> F.Column:
    """Trimmed (Unicode white space) and lower-cased, for near-miss comparisons."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def unknown_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered or pending files from sources not on the allowlist, flagging case or spacing near misses."""
    k = F.col("object_key")
    files = inventory(spark, data_dir).where(
        (k.contains(keys.DELIVERED_MARKER) | k.contains(keys.PENDING_SELECTION_MARKER)) & ~keys.is_folder(k)
    )
    allow = inputs.table(spark, data_dir, tables.SOURCE_ALLOWLIST)
    with_source = files.select("object_key", keys.source_id(k).alias("source_id"))
    ids = allowed_ids(allow)
    unknown = with_source.join(ids, "source_id", "left_anti")
    near = allowed_ids(allow.select(folded(F.col("source_id")).alias("source_id"))).select(
        F.col("source_id").alias("_near")
    )
    flagged = unknown.join(near, folded(F.col("source_id")) == F.col("_near"), "left")
    return flagged.select("object_key", "source_id", F.col("_near").isNotNull().alias("near_match"))


def stuck_deliveries(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AT, hours: int = 24) -> DataFrame:
    """Delivered files older than ``hours`` at ``as_of`` (strictly), with their status tag."""
    k = F.col("object_key")
    cutoff = _ts(as_of) - F.make_dt_interval(hours=F.lit(hours))
    files = inventory(spark, data_dir).where(
        k.contains(keys.DELIVERED_MARKER) & ~keys.is_folder(k) & (F.col("last_modified") < cutoff)
    )
    return files.select(
        "object_key",
        (seconds_between(_ts(as_of), "last_modified") / F.lit(3600.0)).alias("age_hours"),
        tag_get("tags", PROCESS_STATUS).alias("process_status"),
    )


def pending_backlog_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files per intake zone and source: count, bytes, oldest and newest."""
    k = F.col("object_key")
    files = inventory(spark, data_dir).where(k.contains(ARRIVAL_HUB) & ~keys.is_folder(k) & keys.depth_ok(k))
    return (
        files.select(keys.zone(k).alias("zone"), keys.source_id(k).alias("source_id"), "size", "last_modified")
        .groupBy("zone", "source_id")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("size").alias("bytes"),
            F.min("last_modified").alias("oldest"),
            F.max("last_modified").alias("newest"),
        )
    )


def line_counts(lines: DataFrame) -> DataFrame:
    """Per file: all lines and non-blank lines (map-side combined)."""
    return lines.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~is_blank("line")).alias("non_blank"),
    )


def empty_deliveries(spark: SparkSession, data_dir: str, prefix: str = PENDING_VALIDATIONS_TALLYO) -> DataFrame:
    """Files awaiting validation that hold no record at all (no lines, or only blank ones)."""
    files = filter_prefix_files(inventory(spark, data_dir), prefix).select("object_key", "size")
    counts = line_counts(inputs.pending_lines_with_blanks(spark, data_dir, prefix))
    joined = files.join(counts, "object_key", "left")
    return joined.where(F.coalesce(F.col("non_blank"), F.lit(0)) == 0).select(
        "object_key", "size", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines")
    )


def orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that have lines but are missing from the listing."""
    counts = line_counts(inputs.table(spark, data_dir, tables.TXN_LINES))
    listed = inventory(spark, data_dir).select("object_key")
    return counts.join(listed, "object_key", "left_anti").select("object_key", "lines")


# Jobs runnable from the command line.
JOBS = (
    "parse_object_keys",
    "list_prefix_files",
    "settled_files",
    "tag_lookup",
    "tag_upsert",
    "tag_update_if",
    "held_placeholders",
    "unknown_source_files",
    "stuck_deliveries",
    "pending_backlog_by_zone",
    "empty_deliveries",
    "orphan_lines",
)
