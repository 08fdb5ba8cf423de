"""Idempotent micro-batch sinks for ``foreachBatch``.

``foreachBatch`` is at-least-once: after a failure the last batch runs again.
Every batch therefore writes into its own ``batch_id=<n>`` folder with
overwrite, so a replay replaces that batch's earlier output instead of adding
to it, in every sink the batch writes. Readers see the union of all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch_parquet(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").option("compression", "snappy").parquet(batch_path(root, batch_id))


def write_batch_json(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """All batches written under ``root`` (without the ``batch_id`` column)."""
    reader = spark.read.schema(schema)
    df = reader.parquet(root) if fmt == "parquet" else reader.json(root)
    return df.select(*schema.fieldNames())


def latest_batch(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Rows of the newest batch folder under ``root`` (for sinks that rewrite a whole result each batch)."""
    with_batch = StructType(schema.fields + [StructField("batch_id", LongType())])
    df = spark.read.schema(with_batch).parquet(root)
    newest = df.agg(F.max("batch_id").alias("m")).collect()[0]["m"]
    return df.where(F.col("batch_id") == F.lit(newest)).select(*schema.fieldNames())


def run_available(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream {query.name} did not finish in {timeout_seconds} s")
    if query.exception() is not None:
        raise query.exception()
