"""Session settings the intake jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

from lakegate.functions.records import enable_last_key_wins


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and let JSON records repeat keys (last value wins).

    All times in the intake flow are UTC; dates, stamps and ISO texts are
    rendered in the session time zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    enable_last_key_wins(spark)
    return spark


def local_session(cores: int = 8, app: str = "lakegate") -> SparkSession:
    """A local session for trying the jobs on one machine."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    return prepare(spark)
