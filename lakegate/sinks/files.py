"""File sinks of the intake flow: record quarantine and partitioned archives.

* Quarantine: rejected records as JSON Lines with their failed rules, every
  field written even when NULL, kept apart from rejected whole files.
* Raw archive: original lines unchanged, as text, under
  ``RawData/<source_id>/dlv_dt=<yyyyMMdd>``.
* By transaction date: validated rows as Parquet under ``txn_dt=<yyyyMMdd>``;
  impossible dates land in the NULL partition.

Writes cluster rows by partition value with a ``rebalance`` hint: adaptive
execution splits a hot partition (one date or source may hold a third of all
rows) across several tasks instead of sending it to one.

Partition values are written as text; readers pass an explicit schema (or turn
off type inference) so that ``20240301`` stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakegate.functions.keys import decode_file_path


def write_quarantine(rejected: DataFrame, path: str, mode: str = "append") -> None:
    """Write rejected rows as JSON, keeping NULL fields."""
    rejected.write.mode(mode).option("ignoreNullFields", "false").option("compression", "gzip").json(path)


def read_quarantine(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_raw_archive(lines: DataFrame, archive_root: str, sources: list[str]) -> None:
    """Archive raw lines under ``<archive_root>/<source_id>/dlv_dt=<yyyyMMdd>/``.

    ``lines`` has ``source_id, dlv_dt, line``; lines are written unchanged as
    text. ``sources`` is the (allowlisted, hence bounded) set of sources to
    write: one write per source folder, each reading only that source's rows.
    """
    for source in sources:
        (
            lines.where(F.col("source_id") == source)
            .select("dlv_dt", "line")
            .hint("rebalance", "dlv_dt")
            .write.mode("append")
            .partitionBy("dlv_dt")
            .option("lineSep", "\n")
            .text(f"{archive_root.rstrip('/')}/{source}")
        )


def read_raw_archive(spark: SparkSession, archive_root: str) -> DataFrame:
    """Read the archive back: ``line, source_id, dlv_dt``, with ``dlv_dt`` as text.

    Source folders are plain names rather than ``key=value`` partitions, so
    both values are taken from each file's path.
    """
    df = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(archive_root)
    path = F.col("_metadata.file_path")
    source = decode_file_path(F.element_at(F.split(path, "/"), -3))
    dlv_dt = decode_file_path(F.regexp_extract(path, r"/dlv_dt=([^/]*)/", 1))
    return df.select(F.col("value").alias("line"), source.alias("source_id"), dlv_dt.alias("dlv_dt"))


def write_by_txn_date(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write rows partitioned by ``txn_dt`` as Snappy Parquet."""
    (
        rows.hint("rebalance", "txn_dt")
        .write.mode(mode)
        .option("compression", "snappy")
        .partitionBy("txn_dt")
        .parquet(path)
    )
