"""Routing records into named groups.

Groups are independent filters, so a record may fall into several groups or
none. All predicates are evaluated in one projection that lists the groups a
record satisfies; exploding that list gives one row per (record, group), and
selecting a group is a filter on its name. Column predicates stay in the JVM;
arbitrary Python row functions run in one Arrow-batched UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

ROUTES = "routes"
GROUP = "group_name"


def with_routes(df: DataFrame, groups: Mapping[str, Column]) -> DataFrame:
    """Add ``routes``: the names of the groups whose predicate holds (NULL counts as false)."""
    if not groups:
        raise ValueError("routing needs at least one group")
    hits = [F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in groups.items()]
    return df.withColumn(ROUTES, F.array_compact(F.array(*hits)))


def route_groups(df: DataFrame, groups: Mapping[str, Column]) -> DataFrame:
    """One row per (record, group it satisfies), the group in ``group_name``."""
    routed = with_routes(df, groups)
    return routed.select(*df.columns, F.explode(ROUTES).alias(GROUP))


def select_group(routed: DataFrame, name: str) -> DataFrame:
    """The rows of one group, from ``route_groups`` or ``with_routes`` output."""
    if GROUP in routed.columns:
        return routed.where(F.col(GROUP) == name)
    return routed.where(F.array_contains(ROUTES, name))


def split_groups(df: DataFrame, groups: Mapping[str, Column]) -> dict[str, DataFrame]:
    """A lazily evaluated frame per group name, sharing one routing projection."""
    routed = with_routes(df, groups)
    return {name: select_group(routed, name).drop(ROUTES) for name in groups}


RowPredicate = Callable[[Mapping[str, object]], bool]


def python_routes(columns: list[str], groups: Mapping[str, RowPredicate]) -> Column:
    """``routes`` from Python functions of a row (a mapping of column name to value, None where null).

    A function that raises fails the job, naming its group, rather than
    silently dropping the group.
    """
    names = list(groups)
    funcs = [groups[n] for n in names]

    def route_batch(batch: pa.Array) -> pa.Array:
        out = []
        for rec in batch.to_pylist():
            hit = []
            for name, fn in zip(names, funcs):
                try:
                    ok = fn(rec)
                except Exception as exc:
                    raise RuntimeError(f"group {name!r} predicate failed") from exc
                if ok:
                    hit.append(name)
            out.append(hit)
        return pa.array(out, pa.list_(pa.string()))

    udf = F.arrow_udf(route_batch, ArrayType(StringType()))
    return udf(F.struct(*[F.col(c) for c in columns]))


def route_with_python(df: DataFrame, columns: list[str], groups: Mapping[str, RowPredicate]) -> DataFrame:
    """One row per (record, group) for groups defined by Python row functions."""
    routed = df.withColumn(ROUTES, python_routes(columns, groups))
    return routed.select(*df.columns, F.explode(ROUTES).alias(GROUP))
