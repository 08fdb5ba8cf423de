"""Connected components of links between ids, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.llm.texts import saved


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each id's larger (or smaller) neighbours to the least id around it."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.unionByName(turned) if larger else links
    least = around.groupBy(F.col("a").alias("of")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
    near = around.join(least, around["a"] == least["of"])
    if larger:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("of").alias("a"), F.col("least").alias("b"))
        )
    return moved.where("a > b").distinct()


def components(links: DataFrame, folder: str) -> DataFrame:
    """For each linked id but the least of its component: (a, b), with b the least id.

    ``links`` holds ids a > b. Alternates large-star and small-star steps until
    nothing changes; each step is written to ``folder``, so a lost executor
    costs one step. Only two numbers per step come to the driver.
    """
    state, step = None, 0
    while True:
        sums = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums == state or not sums[0]:
            return links
        state = sums
        for larger in (True, False):
            links = saved(_star(links, larger), f"{folder}/step-{step:03d}")
            step += 1
