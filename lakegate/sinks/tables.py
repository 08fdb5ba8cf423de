"""Cataloged Parquet tables: create on first write, grow columns on later appends.

A validated table is an external Snappy Parquet table in the session catalog.
An append whose rows carry new columns first adds those columns to the table
(earlier rows read NULL in them); a column whose type would change is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


class SchemaChangeError(ValueError):
    """An append would change the type of an existing column."""


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def evolve_schema(spark: SparkSession, table: str, incoming: StructType) -> list[str]:
    """Add the incoming columns the table lacks; refuse type changes. Returns added names."""
    current = spark.table(table).schema
    existing = {f.name.lower(): f for f in current.fields}
    added: dict[str, str] = {}
    for f in incoming.fields:
        old = existing.get(f.name.lower())
        if old is None:
            note = f.metadata.get("comment", f.name).replace("\\", "\\\\").replace("'", "\\'")
            added[f.name] = f"{_quote(f.name)} {f.dataType.simpleString()} COMMENT '{note}'"
        elif old.dataType != f.dataType:
            raise SchemaChangeError(
                f"column {f.name!r} of {table} is {old.dataType.simpleString()}, "
                f"refusing {f.dataType.simpleString()}"
            )
    if added:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(added.values())})")
        spark.catalog.refreshTable(table)
    return list(added)


def field_name(column: StructField) -> str:
    """The record field that a column holds: its comment, or else its own name."""
    return column.metadata.get("comment", column.name)


def columns_for_fields(table: StructType, base: list[str], fields: list[str]) -> dict[str, str]:
    """The column of each record field beyond the table's ``base`` columns.

    Column names ignore case, and field names do not. A field whose name is
    taken gets a numbered column, which keeps the exact name as its comment.
    """
    known = {field_name(c): c.name for c in table.fields if c.name not in base}
    taken = {c.name.lower() for c in table.fields}
    found = {}
    for field in sorted(fields):
        column, number = known.get(field), 1
        if column is None:
            column = field or "unnamed"
            while column.lower() in taken:
                number += 1
                column = f"{field}_{number}"
            taken.add(column.lower())
        found[field] = column
    return found


def append_to_table(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    path: str,
    partition_by: list[str] | None = None,
) -> None:
    """Append ``df`` to a cataloged Snappy Parquet table stored at ``path``.

    The first write creates the table. Later writes add new columns first, then
    align the rows to the table's columns by name, filling missing ones with NULL.
    """
    partition_by = partition_by or []
    if not table_exists(spark, table):
        writer = df.write.format("parquet").option("compression", "snappy").option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.mode("append").saveAsTable(table)
        return
    evolve_schema(spark, table, df.schema)
    target = spark.table(table).schema
    have = {c.lower(): c for c in df.columns}
    aligned = df.select(
        *[
            (F.col(have[f.name.lower()]) if f.name.lower() in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields
        ]
    )
    aligned.write.option("compression", "snappy").insertInto(table)
    spark.catalog.refreshTable(table)
