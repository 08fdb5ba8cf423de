"""Size checks that guard broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it holds at most ``max_rows`` rows.

    Beyond the bound the plain DataFrame is returned and Spark shuffles both
    sides of the join instead.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def spread(df: DataFrame, min_partitions: int | None = None, max_fanout: int = 8) -> DataFrame:
    """Give CPU-heavy work more partitions when the input scans as very few splits.

    A small input stored in few files scans as a few splits, which would leave
    most cores idle while records are parsed. Below ``min_partitions`` (default:
    the cluster's default parallelism) rows are spread round-robin over at most
    ``max_fanout`` times as many partitions, so a small increment on a large
    cluster does not turn into thousands of tiny tasks. A large input already
    scans as many splits and is left as it is, with no shuffle. Where the
    partition count cannot be inspected, the input is left as it is.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        return df
    if current < target:
        return df.repartition(min(target, current * max_fanout))
    return df
