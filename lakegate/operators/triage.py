"""Triage of delivered files: check source and extension, then set status and destination.

Outcomes, with ``stamp`` the run time as ``yyyyMMdd_HHmmss`` (UTC):

* allowed source, ``.json`` key: ``PendingSelection``, to ``<root>/PendingSelection/<source>/<stamp>_<name>``
* allowed source, other extension: ``Rejected`` (``bad_extension``), to ``<root>/Rejected/<source>/<stamp>_<name>``
* unknown source: ``Rejected`` (``unknown_source``), to ``<root>/Rejected/<unknown_folder>/<stamp>_<uuid>_<name>``

Files whose key holds the placeholder marker are ``held``: they get the status
but keep their key. The allowlist joins as a broadcast dimension, so triage
never shuffles the manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.functions import keys
from lakegate.functions.common import ColumnLike, as_col
from lakegate.sources.allowlist import MAX_BROADCAST_SOURCES, allowed_ids

PENDING_SELECTION = "PendingSelection"
PENDING_VALIDATIONS = "PendingValidations"
REJECTED = "Rejected"
BAD_EXTENSION = "bad_extension"
UNKNOWN_SOURCE = "unknown_source"


def with_allowed(files: DataFrame, allowlist: DataFrame, match: str = "exact", source_col: str = "source_id") -> DataFrame:
    """Add ``source_allowed``.

    ``match="exact"`` compares ids exactly (case-sensitive, no trimming), through
    a broadcast left join against the distinct allowed ids. ``match="substring"``
    reproduces a plain ``in`` test against the comma-joined allowlist text, so
    'Card' or '' pass when 'CardFeed' is allowed.
    """
    if match == "exact":
        ids = allowed_ids(allowlist).select(F.col("source_id").alias("_allowed_id"))
        joined = files.join(ids, F.col(source_col) == F.col("_allowed_id"), "left")
        return joined.withColumn("source_allowed", F.col("_allowed_id").isNotNull()).drop("_allowed_id")
    if match == "substring":
        rows = allowlist.select("source_id").limit(MAX_BROADCAST_SOURCES + 1).collect()
        if len(rows) > MAX_BROADCAST_SOURCES:
            raise ValueError("allowlist too large for substring matching")
        text = ",".join(r["source_id"] for r in rows if r["source_id"] is not None)
        return files.withColumn("source_allowed", F.coalesce(F.lit(text).contains(F.col(source_col)), F.lit(False)))
    raise ValueError(f"unknown match mode {match!r}")


def allowlist_semi(files: DataFrame, allowlist: DataFrame, source_col: str = "source_id") -> DataFrame:
    """Files whose source is allowed (exact match), by a broadcast semi join."""
    ids = allowed_ids(allowlist).select(F.col("source_id").alias("_allowed_id"))
    return files.join(ids, F.col(source_col) == F.col("_allowed_id"), "left_semi")


def allowlist_anti(files: DataFrame, allowlist: DataFrame, source_col: str = "source_id") -> DataFrame:
    """Files whose source is not allowed (exact match), by a broadcast anti join."""
    ids = allowed_ids(allowlist).select(F.col("source_id").alias("_allowed_id"))
    return files.join(ids, F.col(source_col) == F.col("_allowed_id"), "left_anti")


def triage(
    files: DataFrame,
    allowlist: DataFrame,
    run_at: ColumnLike,
    match: str = "exact",
    unknown_folder: str = "",
    uuid: ColumnLike | None = None,
    key: str = "object_key",
) -> DataFrame:
    """Add ``source_id, file_name, root, status, reason, destination_key, held``.

    ``run_at`` is one clock reading for the whole run; ``uuid`` defaults to a
    random UUID per file. A random UUID changes on every evaluation, so write
    the result before reading it twice.
    """
    k = F.col(key)
    clock = as_col(run_at)
    stamp = F.date_format(clock, "yyyyMMdd_HHmmss")
    uid = F.expr("uuid()") if uuid is None else as_col(uuid)
    parts = files.withColumns(
        {"source_id": keys.source_id(k), "file_name": keys.file_name(k), "root": keys.key_root(k)}
    )
    checked = with_allowed(parts, allowlist, match)
    allowed = F.col("source_allowed")
    json_ext = keys.has_json_extension(k)
    status = F.when(allowed & json_ext, F.lit(PENDING_SELECTION)).otherwise(F.lit(REJECTED))
    reason = F.when(~allowed, F.lit(UNKNOWN_SOURCE)).when(~json_ext, F.lit(BAD_EXTENSION))
    root, src, name = F.col("root"), F.col("source_id"), F.col("file_name")
    destination = (
        F.when(allowed & json_ext, F.concat_ws("/", root, F.lit(PENDING_SELECTION), src, F.concat_ws("_", stamp, name)))
        .when(allowed, F.concat_ws("/", root, F.lit(REJECTED), src, F.concat_ws("_", stamp, name)))
        .otherwise(F.concat_ws("/", root, F.lit(REJECTED), F.lit(unknown_folder), F.concat_ws("_", stamp, uid, name)))
    )
    return checked.withColumns(
        {
            "status": status,
            "reason": reason,
            "destination_key": destination,
            "held": keys.is_placeholder(k),
        }
    ).drop("source_allowed")


def new_key(key: ColumnLike = "object_key") -> Column:
    """The key a triaged file ends up with: held files stay where they are."""
    return F.when(F.col("held"), as_col(key)).otherwise(F.col("destination_key"))
