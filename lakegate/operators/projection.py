"""Projections and filters on record sets."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.operators import routing


def drop_fields(df: DataFrame, paths: list[str]) -> DataFrame:
    """Drop top-level columns and nested struct fields named by dotted paths.

    A path whose parent is dropped too is covered by the parent (``_id`` and
    ``_id.oid`` drop ``_id``). Dropping the last field of a struct drops the
    struct. Unknown paths are ignored.
    """
    wanted = sorted(set(paths), key=lambda p: p.count("."))
    kept: list[str] = []
    for p in wanted:
        if not any(p == q or p.startswith(q + ".") for q in kept):
            kept.append(p)
    out = df
    for p in kept:
        parts = p.split(".")
        if len(parts) == 1:
            out = out.drop(p)
            continue
        parent_path, leaf = ".".join(parts[:-1]), parts[-1]
        parent = _field_type(out, parts[:-1])
        if parent is None or leaf not in parent.fieldNames():
            continue
        if len(parent.fieldNames()) == 1:
            out = drop_fields(out, [parent_path])
            continue
        top = parts[0]
        nested = ".".join(parts[1:])
        out = out.withColumn(top, F.col(f"`{top}`").dropFields(nested))
    return out


def _field_type(df: DataFrame, parts: list[str]):
    from pyspark.sql.types import StructType

    dtype = df.schema
    for part in parts:
        if not isinstance(dtype, StructType) or part not in dtype.fieldNames():
            return None
        dtype = dtype[part].dataType
    return dtype if isinstance(dtype, StructType) else None


RowPredicate = Callable[[Mapping[str, object]], bool]


def filter_rows(df: DataFrame, predicate: Column | RowPredicate, columns: list[str] | None = None) -> DataFrame:
    """Keep rows that satisfy a predicate: a Column (preferred, stays in the JVM) or a
    Python function of a row (run in Arrow batches over ``columns``, default all)."""
    if isinstance(predicate, Column):
        return df.where(F.coalesce(predicate, F.lit(False)))
    cols = columns or df.columns
    routed = df.withColumn("_routes", routing.python_routes(cols, {"keep": predicate}))
    return routed.where(F.array_contains("_routes", "keep")).drop("_routes")
