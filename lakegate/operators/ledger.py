"""Append-only ledger of file moves and tag changes.

Object stores and Parquet tables do not update rows in place, so every change
to a file (a new key, a new status tag) is one appended row. A file's current
state is its latest row, found with one hash aggregation on the file identity;
replaying the same events changes nothing, because duplicates carry the same
sequence number and content.

Identity (``file_id``) is the key under which the file was first listed; ``path``
keeps that physical location, since a move here renames the file logically.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lakegate.functions.common import ColumnLike, as_col
from lakegate.functions.tags import PROCESS_STATUS, TAGS_TYPE, tag_get, tag_upsert

LEDGER_SCHEMA = StructType(
    [
        StructField("file_id", StringType(), False),
        StructField("seq", LongType(), False),
        StructField("action", StringType()),
        StructField("path", StringType()),
        StructField("object_key", StringType()),
        StructField("moved", BooleanType()),
        StructField("status", StringType()),
        StructField("reason", StringType()),
        StructField("tags", TAGS_TYPE),
        StructField("last_modified", TimestampType()),
        StructField("changed_at", TimestampType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

# Stages of the intake flow, in the order their events apply.
SEQ_LISTED = 0
SEQ_TRIAGE = 1
SEQ_PROMOTION = 2
SEQ_TAGGING = 3


def _event(df: DataFrame, **cols: Column) -> DataFrame:
    return df.select(*[cols[name].cast(LEDGER_SCHEMA[name].dataType).alias(name) for name in LEDGER_COLUMNS])


def listing_events(inventory: DataFrame, seq: int = SEQ_LISTED) -> DataFrame:
    """One row per listed file (folder markers left out), as found in the listing."""
    files = inventory.where(~F.col("object_key").endswith("/"))
    return _event(
        files,
        file_id=F.col("object_key"),
        seq=F.lit(seq),
        action=F.lit("listed"),
        path=F.col("object_key"),
        object_key=F.col("object_key"),
        moved=F.lit(False),
        status=tag_get("tags", PROCESS_STATUS),
        reason=F.lit(None),
        tags=F.col("tags"),
        last_modified=F.col("last_modified"),
        changed_at=F.col("last_modified"),
    )


def change_events(
    changed: DataFrame,
    seq: int,
    action: str,
    new_key: ColumnLike,
    status: ColumnLike,
    changed_at: ColumnLike,
    reason: ColumnLike | None = None,
) -> DataFrame:
    """Rows for files that get a status (and possibly a new key) at ``changed_at``.

    ``changed`` carries the file's current ``file_id, path, object_key, tags,
    last_modified``. A moved file takes ``changed_at`` as its modification time.
    """
    key = as_col(new_key)
    moved = ~key.eqNullSafe(F.col("object_key"))
    return _event(
        changed,
        file_id=F.col("file_id"),
        seq=F.lit(seq),
        action=F.lit(action),
        path=F.col("path"),
        object_key=key,
        moved=moved,
        status=as_col(status),
        reason=F.lit(None) if reason is None else as_col(reason),
        tags=tag_upsert("tags", PROCESS_STATUS, as_col(status)),
        last_modified=F.when(moved, as_col(changed_at)).otherwise(F.col("last_modified")),
        changed_at=as_col(changed_at),
    )


def tag_events(changed: DataFrame, seq: int, new_tags: ColumnLike, changed_at: ColumnLike) -> DataFrame:
    """Rows for files whose tags change while the key stays."""
    return _event(
        changed,
        file_id=F.col("file_id"),
        seq=F.lit(seq),
        action=F.lit("tagged"),
        path=F.col("path"),
        object_key=F.col("object_key"),
        moved=F.lit(False),
        status=tag_get(new_tags, PROCESS_STATUS),
        reason=F.lit(None),
        tags=as_col(new_tags),
        last_modified=F.col("last_modified"),
        changed_at=as_col(changed_at),
    )


def append(events: DataFrame, ledger_path: str) -> DataFrame:
    """Add events to the ledger in a folder of their own (Parquet); returns them as written."""
    own = f"{ledger_path}/{uuid.uuid4().hex}"
    events.select(*LEDGER_COLUMNS).write.option("compression", "snappy").parquet(own)
    return read(events.sparkSession, own)


def read(spark: SparkSession, ledger_path: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).option("recursiveFileLookup", "true").parquet(ledger_path)


def current_state(ledger: DataFrame) -> DataFrame:
    """Latest row per file, plus ``moves``: how many events changed its key.

    What a listing says comes before every change, so listing a moved file again
    does not undo the move. Changes order by ``(changed_at, seq)``; ``seq`` orders
    the stages of one run.

    One aggregation on ``file_id`` with map-side partial aggregation, so the
    shuffle carries one row per file and partition. Moves count distinct
    events, so replayed copies of an event count once.
    """
    latest = F.max_by(
        F.struct("object_key", "status", "reason", "tags", "last_modified", "changed_at", "path"),
        F.struct((F.col("seq") != SEQ_LISTED).alias("change"), "changed_at", "seq"),
    )
    agg = ledger.groupBy("file_id").agg(
        latest.alias("s"),
        F.size(F.collect_set(F.when(F.col("moved"), F.struct("changed_at", "seq")))).cast("int").alias("moves"),
    )
    return agg.select(
        "file_id",
        F.col("s.path").alias("path"),
        F.col("s.object_key").alias("object_key"),
        F.col("s.status").alias("status"),
        F.col("s.reason").alias("reason"),
        F.col("s.tags").alias("tags"),
        F.col("s.last_modified").alias("last_modified"),
        F.col("s.changed_at").alias("changed_at"),
        "moves",
    )
