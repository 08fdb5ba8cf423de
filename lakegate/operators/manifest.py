"""Operators over a file manifest: one row per object with its key, time, size and tags.

File handling that a single process would do file by file (list, age-check,
classify, rename) becomes filters and projections over the whole manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.functions import keys
from lakegate.functions.common import ColumnLike, as_col

# Zone folders of the intake area.
ARRIVAL_HUB = "/ArrivalHub/"
PENDING_SELECTION_PREFIX = "DataLakeV1/ArrivalHub/PendingSelection/"
PENDING_VALIDATIONS_PREFIX = "DataLakeV1/ArrivalHub/PendingValidations/"

# Wait applied when none (or an unusable one) is given.
DEFAULT_WAIT_MINUTES = 5


def filter_scope(files: DataFrame, marker: str = keys.DELIVERED_MARKER, key: str = "object_key") -> DataFrame:
    """Keep keys that contain the delivery marker."""
    return files.where(keys.in_delivered_scope(key, marker))


def filter_prefix_files(files: DataFrame, prefix: str, key: str = "object_key") -> DataFrame:
    """Keep keys under ``prefix`` (case-sensitive) and drop folder markers."""
    k = F.col(key)
    return files.where(k.startswith(prefix) & ~keys.is_folder(k))


def effective_wait_minutes(minutes: object) -> int:
    """The wait in minutes: a positive integer as given, anything else means the default."""
    if isinstance(minutes, bool) or not isinstance(minutes, int) or minutes <= 0:
        return DEFAULT_WAIT_MINUTES
    return minutes


def settled_cutoff(as_of: ColumnLike, minutes: object) -> Column:
    """``as_of`` minus the wait; files modified at or before it have settled."""
    wait = effective_wait_minutes(minutes)
    return as_col(as_of) - F.make_dt_interval(mins=F.lit(wait))


def filter_settled(
    files: DataFrame, as_of: ColumnLike, minutes: object = None, time_col: str = "last_modified"
) -> DataFrame:
    """Keep files whose last change is at or before ``as_of`` minus the wait (inclusive)."""
    return files.where(F.col(time_col) <= settled_cutoff(as_of, minutes))


def seconds_between(later: ColumnLike, earlier: ColumnLike) -> Column:
    """``later - earlier`` in seconds, with the fraction kept (microseconds)."""
    micros = F.unix_micros(as_col(later).cast("timestamp")) - F.unix_micros(as_col(earlier).cast("timestamp"))
    return micros.cast("double") / F.lit(1_000_000.0)


def iso_listing(files: DataFrame) -> DataFrame:
    """Key, ISO time text (truncated to milliseconds), size and storage class."""
    return files.select(
        "object_key",
        keys.format_iso_millis("last_modified").alias("last_modified_iso"),
        "size",
        "storage_class",
    )


def split_keys(files: DataFrame, key: str = "object_key") -> DataFrame:
    """Add the parts of each key and the checks on them.

    ``root``, ``zone``, ``source_id`` and ``file_name`` are NULL when the key has
    fewer than four parts.
    """
    k = F.col(key)
    deep = keys.depth_ok(k)
    return files.withColumns(
        {
            "segments": keys.segment_count(k).cast("int"),
            "root": F.when(deep, keys.key_root(k)),
            "zone": F.when(deep, keys.zone(k)),
            "source_id": F.when(deep, keys.source_id(k)),
            "file_name": F.when(deep, keys.file_name(k)),
            "depth_ok": deep,
            "in_scope": keys.in_delivered_scope(k),
            "json_ext": keys.has_json_extension(k),
            "is_folder": keys.is_folder(k),
        }
    )
