"""Object-created notifications: one JSON body per message, any number of records.

The body is parsed with an explicit nested schema. A message may be delivered
more than once (same id and body); each message id counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from lakegate.functions import keys

_OBJECT = StructType(
    [
        StructField("key", StringType()),
        StructField("size", LongType()),
        StructField("eTag", StringType()),
        StructField("sequencer", StringType()),
    ]
)
_S3 = StructType(
    [
        StructField("bucket", StructType([StructField("name", StringType())])),
        StructField("object", _OBJECT),
    ]
)
NOTICE_RECORD = StructType(
    [
        StructField("eventTime", StringType()),
        StructField("eventName", StringType()),
        StructField("s3", _S3),
    ]
)
NOTICE_BODY = StructType([StructField("Records", ArrayType(NOTICE_RECORD))])


def first_receipts(notices: DataFrame) -> DataFrame:
    """One row per message id: its first receipt time and its body.

    Redelivered copies carry the same body, so the body of the first receipt
    stands for all of them. This is one shuffle on ``notice_id``.
    """
    return notices.groupBy("notice_id").agg(
        F.min("received_at").alias("received_at"),
        F.min_by("body", "received_at").alias("body"),
    )


def explode_records(notices: DataFrame) -> DataFrame:
    """One row per record of each body, with its 1-based position ``record_no``.

    Test messages and bodies without ``Records`` give no rows.
    """
    parsed = notices.select(
        "notice_id", "received_at", F.from_json("body", NOTICE_BODY)["Records"].alias("records")
    )
    rec = F.col("rec")
    return parsed.select(
        "notice_id",
        "received_at",
        F.posexplode("records").alias("pos", "rec"),
    ).select(
        "notice_id",
        "received_at",
        (F.col("pos") + 1).cast("int").alias("record_no"),
        rec["s3"]["bucket"]["name"].alias("bucket"),
        rec["s3"]["object"]["key"].alias("raw_key"),
        keys.decode_key(rec["s3"]["object"]["key"]).alias("object_key"),
        rec["eventTime"].try_cast("timestamp").alias("event_time"),
        rec["s3"]["object"]["size"].alias("size"),
        rec["eventName"].alias("event_name"),
    )


def parse_arrivals(notices: DataFrame) -> DataFrame:
    """Announced objects: one row per (message, record), keys decoded, with URIs."""
    return explode_records(first_receipts(notices)).select(
        "notice_id",
        "record_no",
        "bucket",
        "raw_key",
        "object_key",
        "event_time",
        "size",
        keys.object_uri("bucket", "object_key").alias("object_uri"),
        "received_at",
    )
