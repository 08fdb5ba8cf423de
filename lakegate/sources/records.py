"""Reading raw JSON Lines records with an explicit schema, from a folder or a catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def scan_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines under ``path`` with ``schema`` (no inference); lines split on '\\n' only."""
    return spark.read.schema(schema).option("lineSep", "\n").json(path)


def scan_json_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a cataloged JSON table, such as one registered by the schema crawler."""
    return spark.table(table)


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines with the key of the file each comes from (``object_key, line``)."""
    from pyspark.sql import functions as F

    from lakegate.functions.keys import decode_file_path

    df = spark.read.option("lineSep", "\n").text(path)
    return df.select(decode_file_path(F.col("_metadata.file_path")).alias("object_key"), F.col("value").alias("line"))
