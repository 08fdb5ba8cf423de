"""Reading the intake tables of a lake folder.

Each table is Parquet under ``<folder>/<name>.parquet`` (a file or a folder of
files). Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables the intake jobs read.
SOURCE_ALLOWLIST = "source_allowlist"
FIELD_RULES = "field_rules"
RULE_SETS = "rule_sets"
OBJECT_INVENTORY = "object_inventory"
ARRIVAL_NOTICES = "arrival_notices"
TXN_LINES = "txn_lines"

#: Input of one micro-batch: a backlog is worked off in steps that a cluster can repeat after a failure.
BATCH_BYTES = 64 << 30


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Read a table as a stream of its files, each new file once, in batches of about ``batch_bytes``.

    The path is given as a glob so that a table stored as a single file also
    works as a file stream source.
    """
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(table_path(folder, name) + "*")
