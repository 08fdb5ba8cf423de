"""State store choice for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider.

    De-duplication keeps one entry per file identity, which grows with the
    lake; RocksDB holds it on local disk and checkpoints it incrementally
    instead of keeping it all in executor memory. A checkpoint remembers the
    provider it was created with, so this affects new checkpoints only.
    """
    current = spark.conf.get(PROVIDER_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(PROVIDER_KEY, ROCKSDB)
