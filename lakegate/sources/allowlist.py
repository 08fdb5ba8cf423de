"""The allowlist of source folders that may deliver files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.operators.sizing import bounded_broadcast

# An allowlist is a dimension table of source ids; it is broadcast when it stays below this.
MAX_BROADCAST_SOURCES = 100_000


def allowlist_from_string(spark: SparkSession, value: str, sep: str = ",") -> DataFrame:
    """Allowlist from one delimited setting, such as ``"Tallyo,Kartex"``."""
    df = spark.createDataFrame([(value,)], "value string")
    return df.select(F.explode(F.split("value", sep, -1)).alias("source_id"))


def allowed_ids(allowlist: DataFrame) -> DataFrame:
    """Distinct source ids, broadcast when the table is proven small."""
    ids = allowlist.select("source_id").where(F.col("source_id").isNotNull()).distinct()
    return bounded_broadcast(ids, MAX_BROADCAST_SOURCES)
