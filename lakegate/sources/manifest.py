"""File manifests: one row per stored file with its key, time and size.

A manifest is either listed from storage with Spark's ``binaryFile`` source
(only the path, time and length columns are selected, so no file content is
read) or taken from a bucket inventory table. Both give the same columns, so
the manifest operators work on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.functions.tags import TAGS_TYPE

MANIFEST_COLUMNS = ["bucket", "object_key", "last_modified", "size", "storage_class", "tags"]


def scan_manifest(spark: SparkSession, root: str, bucket: str, prefix: str = "") -> DataFrame:
    """List every file under ``root/prefix``; keys are relative to ``root``.

    An empty folder gives an empty manifest. ``binaryFile`` leaves out empty
    files and names starting with '_' or '.'; use an inventory table when the
    manifest must hold them too. Storage class and tags are unknown here (NULL).
    """
    base = root.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(f"{base}/{prefix}".rstrip("/"))
        .select("path", "modificationTime", "length")
    )
    # binaryFile reports raw paths (no percent-escapes), so keys need no decoding.
    relative = F.regexp_replace(F.col("path"), r"^.*?" + _escape(_strip_scheme(base)) + "/", "")
    return files.select(
        F.lit(bucket).alias("bucket"),
        relative.alias("object_key"),
        F.col("modificationTime").alias("last_modified"),
        F.col("length").alias("size"),
        F.lit(None).cast("string").alias("storage_class"),
        F.lit(None).cast(TAGS_TYPE).alias("tags"),
    )


def _strip_scheme(path: str) -> str:
    return path.split(":", 1)[1] if ":" in path.split("/", 1)[0] else path


def _escape(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?()[]{}|\\" else c for c in text)


def manifest_from_inventory(inventory: DataFrame) -> DataFrame:
    """A bucket inventory table in manifest form."""
    return inventory.select(*MANIFEST_COLUMNS)
