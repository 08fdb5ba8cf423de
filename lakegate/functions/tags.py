"""Object tags as an ``array<struct<key:string, value:string>>`` column.

This is the shape a bucket listing delivers. Tags are read and rewritten as
column expressions over whole tables: no per-object calls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from lakegate.functions.common import ColumnLike, as_col

TAG_TYPE = StructType([StructField("key", StringType()), StructField("value", StringType())])
TAGS_TYPE = ArrayType(TAG_TYPE)

# Tag that records where a file stands in the intake flow.
PROCESS_STATUS = "ProcessStatus"


def tag_get(tags: ColumnLike, tag_key: str) -> Column:
    """Value of the tag named ``tag_key`` (exact case); the last one wins if repeated.

    NULL when the tags are NULL, empty or lack the key.
    """
    matching = F.filter(as_col(tags), lambda t: t["key"] == F.lit(tag_key))
    return F.try_element_at(matching, F.lit(-1))["value"]


def sort_tags(tags: ColumnLike) -> Column:
    """Tags ordered by key, then value; NULL stays NULL."""
    return F.array_sort(as_col(tags))


def tag_upsert(tags: ColumnLike, tag_key: str, value: ColumnLike) -> Column:
    """Drop every tag named ``tag_key`` and add ``(tag_key, value)``; keep the others.

    NULL tags count as empty. The result is sorted, so applying it twice gives
    the same tags.
    """
    t = F.coalesce(as_col(tags), F.array().cast(TAGS_TYPE))
    others = F.filter(t, lambda e: ~e["key"].eqNullSafe(F.lit(tag_key)))
    new = F.array(F.struct(F.lit(tag_key).alias("key"), as_col(value).cast("string").alias("value")))
    return F.array_sort(F.concat(others, new))


def tag_matches(tags: ColumnLike, tag_key: str, expected: str | None) -> Column:
    """True when the tag currently holds ``expected`` exactly.

    An empty or missing ``expected`` means no condition; a missing tag never
    matches a real expected value.
    """
    if expected is None or expected == "":
        return F.lit(True)
    return F.coalesce(tag_get(tags, tag_key) == F.lit(expected), F.lit(False))


def tag_update_if(tags: ColumnLike, tag_key: str, value: ColumnLike, expected: str | None) -> Column:
    """Upsert the tag only where it holds ``expected``; otherwise keep the tags (sorted)."""
    return F.when(tag_matches(tags, tag_key, expected), tag_upsert(tags, tag_key, value)).otherwise(
        sort_tags(tags)
    )
