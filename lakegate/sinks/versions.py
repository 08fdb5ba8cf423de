"""Tables that change together.

A version names the folders whose files make up each of several tables. Publishing
it is one small write, and readers look up the latest version first, so they see
either all of a change or none of it. A job that moves rows between tables writes
the new folders, then publishes. If it stops before that, its folders belong to no
version and a restart begins again from the same tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RECORD = "version long, tables map<string, array<string>>"


def publish(spark: SparkSession, log: str, version: int, tables: Mapping[str, list[str]]) -> None:
    """Make ``version`` the latest; fails if another job has published it already."""
    record = spark.createDataFrame([(version, dict(tables))], RECORD).coalesce(1)
    record.write.mode("error").json(f"{log}/{version:012d}")


def latest(spark: SparkSession, log: str) -> tuple[int, dict[str, list[str]]]:
    """The latest version's number and the folders of each table."""
    records = spark.read.schema(RECORD).option("recursiveFileLookup", "true").json(log)
    newest = records.agg(F.max_by(F.struct("version", "tables"), "version").alias("r")).first()["r"]
    if newest is None:
        raise ValueError(f"no version has been published under {log}")
    return newest["version"], newest["tables"]


def read(spark: SparkSession, log: str, table: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """One table as of the latest version; columns that older files lack are null."""
    return spark.read.schema(schema).format(fmt).load(latest(spark, log)[1][table])
