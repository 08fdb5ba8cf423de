"""Schema discovery over a folder of JSON Lines files, as a crawler does before any job runs.

Every line is read (no sampling). For each top-level field name, exact case,
the crawler reports the JSON kinds of its non-null values and how many records
hold it, then registers a catalog table over the folder with the discovered
schema. Discovery is one pass with map-side combined aggregation: the shuffle
carries one row per field name and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from lakegate.functions import records
from lakegate.functions.common import is_blank
from lakegate.operators.validate import parse_records

_KIND_TYPES: dict[str, DataType] = {
    records.KIND_STRING: StringType(),
    records.KIND_NUMBER: DoubleType(),
    records.KIND_BOOLEAN: BooleanType(),
}


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of every file under a folder (or of the given files), split on '\\n' only."""
    return spark.read.option("lineSep", "\n").text(paths).select(F.col("value").alias("line"))


def field_kinds(lines: DataFrame) -> DataFrame:
    """``field_name, kinds, lines_with_field`` over the records among ``lines`` (blank and malformed lines skipped)."""
    parsed = parse_records(lines.where(~is_blank("line"))).where(~F.col("malformed"))
    fields = parsed.select(F.explode(records.top_level_fields("record")).alias("field_name", "value"))
    kinds = fields.select("field_name", records.json_kind("value").alias("kind"))
    return kinds.groupBy("field_name").agg(
        F.array_sort(F.collect_set(F.when(F.col("kind") != records.KIND_NULL, F.col("kind")))).alias("kinds"),
        F.count(F.lit(1)).alias("lines_with_field"),
    )


def discovered_schema(kinds: DataFrame) -> StructType:
    """A read schema from discovered kinds: one kind maps to its type, anything else to VARIANT.

    Field names that differ only in case cannot both be catalog columns; the
    spelling held by more records wins.
    """
    chosen: dict[str, tuple[int, str, DataType]] = {}
    for r in kinds.collect():
        ks = r["kinds"] or []
        dtype = _KIND_TYPES.get(ks[0], VariantType()) if len(ks) == 1 else (StringType() if not ks else VariantType())
        key = r["field_name"].lower()
        cand = (r["lines_with_field"], r["field_name"], dtype)
        if key not in chosen or (cand[0], cand[1]) > (chosen[key][0], chosen[key][1]):
            chosen[key] = cand
    fields = sorted(chosen.values(), key=lambda c: c[1])
    return StructType([StructField(name, dtype) for _, name, dtype in fields])


def register_json_table(spark: SparkSession, table: str, folder: str, schema: StructType) -> None:
    """Register (or replace) a JSON Lines table over ``folder`` with ``schema``."""
    if spark.catalog.tableExists(table):
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=folder, source="json", schema=schema)


def sample_files(spark: SparkSession, folder: str, count: int) -> list[str]:
    """Paths of up to ``count`` files under ``folder`` (the first ones by path), listed without reading content."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path")
        .orderBy("path")
        .limit(count)
    )
    return [r["path"] for r in listing.collect()]


def crawl_folder(spark: SparkSession, folder: str, table: str, sample: int | None = None) -> DataFrame:
    """Discover the record schema under ``folder``, register ``table`` over it, and report the fields.

    By default every line of every file is read. ``sample`` limits discovery
    to that many files, as a crawler that samples files does (``samplingRatio``
    would sample rows instead); the table still covers the whole folder.
    """
    source = folder if sample is None else sample_files(spark, folder, sample)
    kinds = field_kinds(read_lines(spark, source)).persist()
    register_json_table(spark, table, folder, discovered_schema(kinds))
    return kinds
