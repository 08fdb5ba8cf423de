"""Upserts into tables that are partitioned by a hash bucket of their key.

Parquet tables cannot update rows in place. An upsert combines the new rows with the
old ones of the buckets they fall in, stages the result, and overwrites just those
partitions. The first load sizes the buckets to its data and stores their number
with the table, so that a small batch rewrites a small part of a large table.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.workspace import Lake

#: Rows a bucket of a newly loaded table holds, the most buckets, and the table property with their number.
BUCKET_ROWS, MAX_BUCKETS = 500_000, 1 << 16
BUCKETS_PROPERTY = "lakegate.buckets"


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def table_buckets(spark: SparkSession, table: str) -> int:
    """The number of buckets that ``table`` was created with."""
    stored = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return int(stored[BUCKETS_PROPERTY])


def merge_rows(
    spark: SparkSession,
    incoming: DataFrame,
    table: str,
    folder: str,
    key: str,
    combine: Callable[[DataFrame], DataFrame],
    lake: Lake,
    buckets: int | None = None,
) -> None:
    """Merge rows into ``table``, stored under ``folder`` of the lake and created if missing.

    ``combine`` reduces old and new rows together to those the table should hold.
    It must give the same for rows it has seen before, which makes a repeated
    upsert harmless, and must keep all rows of a ``key`` apart from other keys.
    ``buckets`` overrides the number of buckets of a new table.
    """
    staged = lake.path("_staging", folder, uuid.uuid4().hex)
    if not spark.catalog.tableExists(table):
        combine(incoming).write.option("compression", "snappy").parquet(staged)
        rows = spark.read.parquet(staged)
        buckets = buckets or min(max(math.ceil(rows.count() / BUCKET_ROWS), 1), MAX_BUCKETS)
        rows = rows.withColumn("bucket", bucket_of(key, buckets)).hint("rebalance", "bucket")
        rows.write.partitionBy("bucket").option("compression", "snappy").option("path", lake.path(folder)).saveAsTable(table)
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{BUCKETS_PROPERTY}' = '{buckets}')")
        return
    buckets = table_buckets(spark, table)
    columns = spark.table(table).columns
    incoming = incoming.withColumn("bucket", bucket_of(key, buckets))
    touched = F.broadcast(incoming.select("bucket").distinct())
    old = spark.table(table).join(touched, "bucket", "left_semi")
    merged = combine(old.drop("bucket").unionByName(incoming.drop("bucket")))
    merged.write.option("compression", "snappy").parquet(staged)
    merged = spark.read.parquet(staged).withColumn("bucket", bucket_of(key, buckets)).hint("rebalance", "bucket")
    mode = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        merged.select(*columns).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(mode, previous)
    spark.catalog.refreshTable(table)
