"""Validation jobs over the lines of files awaiting validation.

``run_validation`` is the job: parse every line once, apply the rule set, write
good rows to the cataloged Snappy Parquet table (growing its columns for fields
no rule names) and rejected rows, with the rules they fail, to a JSON
quarantine kept apart from rejected whole files. The other functions are the
reports built on the same verdicts.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from lakegate.functions import records
from lakegate.functions.common import is_blank
from lakegate.functions.rules import FieldRule
from lakegate.operators import validate as v
from lakegate.operators.sizing import spread
from lakegate.plans import inputs
from lakegate.sinks import files as file_sinks
from lakegate.sinks.tables import append_to_table, columns_for_fields, field_name, table_exists
from lakegate.workspace import Lake

VALIDATED_TABLE = "validated_txn"
VALIDATED_ZONE = "Bronze/ValidatedData"
QUARANTINE_ZONE = "ArrivalHub/RejectedRecords"

# Columns that carry lineage rather than record content.
LINEAGE_COLUMNS = ("object_key",)


@dataclass(frozen=True)
class ValidationRun:
    """Where a validation run wrote, and the verdict of every line."""

    verdicts: DataFrame
    table: str
    quarantine_path: str
    good_count: int
    rejected_count: int
    #: Every line's typed fields and verdict, with the raw text of rejected lines.
    checked: DataFrame


def record_schema(rules: list[FieldRule]) -> StructType:
    """Typed schema of the rule fields, as written to the validated table."""
    return StructType([StructField(r.field, DoubleType() if r.column_type == "double" else StringType()) for r in rules])


def quarantine_schema(rules: list[FieldRule]) -> StructType:
    return StructType(
        [StructField("object_key", StringType()), StructField("oid", StringType())]
        + record_schema(rules).fields
        + [StructField("failed_rules", ArrayType(StringType())), StructField("raw_line", StringType())]
    )


def known_fields(rules: list[FieldRule]) -> list[str]:
    return [v.ID_FIELD] + [r.field for r in rules]


def ensure_validated_table(
    spark: SparkSession, lake: Lake, rules: list[FieldRule], source_id: str, name: str = VALIDATED_TABLE
) -> str:
    """Create the validated table with its base columns if it does not exist yet."""
    table = lake.table(name)
    if not table_exists(spark, table):
        schema = StructType([StructField("object_key", StringType())] + record_schema(rules).fields)
        spark.catalog.createTable(table, path=lake.path(VALIDATED_ZONE, source_id), source="parquet", schema=schema)
    return table


def run_validation(
    spark: SparkSession,
    lines: DataFrame,
    rules: list[FieldRule],
    lake: Lake,
    source_id: str = "Tallyo",
    table_name: str = VALIDATED_TABLE,
) -> ValidationRun:
    """Validate ``lines`` (``object_key, line``, blank lines already left out) and write both outputs.

    Every line is parsed once: the verdicts go to a staging table partitioned
    by verdict (with the fields no rule names for good lines, the raw text for
    rejected ones). The validated table, the quarantine and the returned
    verdicts are all read from that staging table, which also cuts the lineage
    so that a lost executor never forces a second parse of the input.
    """
    table = ensure_validated_table(spark, lake, rules, source_id, table_name)
    fields = [r.field for r in rules]
    validated = v.validate(spread(lines), rules, keep_extras=True)
    is_good = F.col("verdict") == v.GOOD
    staged_path = lake.path("_staging/validation", uuid.uuid4().hex)
    (
        validated.select(
            "object_key",
            "oid",
            *fields,
            "failed_rules",
            "malformed",
            F.when(~is_good, F.col("raw_line")).alias("raw_line"),
            "extras",
            "verdict",
        )
        .write.partitionBy("verdict")
        .option("compression", "snappy")
        .parquet(staged_path)
    )
    staged = spark.read.parquet(staged_path)
    good = staged.where(is_good)
    names = good.select(F.explode(F.map_keys("extras")).alias("name")).distinct().collect()
    columns = columns_for_fields(spark.table(table).schema, [*LINEAGE_COLUMNS, *fields], [r["name"] for r in names])
    extras = [
        F.col("extras")[F.lit(name)].alias(column, metadata={"comment": name})
        for name, column in columns.items()
    ]
    good_out = good.select("object_key", *fields, *extras)
    append_to_table(spark, good_out, table, lake.path(VALIDATED_ZONE, source_id))
    quarantine_path = lake.path(QUARANTINE_ZONE, source_id)
    rejected = staged.where(F.col("verdict") == v.REJECTED)
    file_sinks.write_quarantine(rejected.select(*[f.name for f in quarantine_schema(rules).fields]), quarantine_path)
    by_verdict = {r["verdict"]: r["count"] for r in staged.groupBy("verdict").count().collect()}
    return ValidationRun(
        verdicts=staged.select("object_key", "oid", "verdict", "failed_rules"),
        table=table,
        quarantine_path=quarantine_path,
        good_count=by_verdict.get(v.GOOD, 0),
        rejected_count=by_verdict.get(v.REJECTED, 0),
        checked=staged,
    )


def validated_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[FieldRule]]:
    """Verdicts of the pending lines, computed without writing (for reports)."""
    rules = inputs.txn_rules(spark, data_dir)
    return v.validate(inputs.pending_lines(spark, data_dir), rules), rules


def good_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good records of the pending lines, each line occurrence counted."""
    validated, _ = validated_rows(spark, data_dir)
    return v.good_rows(validated)


# Queries -----------------------------------------------------------------


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the pending lines, write both outputs, and return one verdict per line."""
    rules = inputs.txn_rules(spark, data_dir)
    lake = Lake.fresh(spark, "validate")
    return run_validation(spark, inputs.pending_lines(spark, data_dir), rules, lake).verdicts


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows with an explicit schema; malformed lines stay visible."""
    rules = inputs.txn_rules(spark, data_dir)
    return v.read_transactions(inputs.pending_lines(spark, data_dir), rules)


def valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good rows as written to the validated table, read back by catalog name."""
    rules = inputs.txn_rules(spark, data_dir)
    lake = Lake.fresh(spark, "valid_records")
    run = run_validation(spark, inputs.pending_lines(spark, data_dir), rules, lake)
    return spark.table(run.table).select("object_key", *[r.field for r in rules])


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines with their failed rules, read back from the JSON quarantine."""
    rules = inputs.txn_rules(spark, data_dir)
    lake = Lake.fresh(spark, "rejected_records")
    run = run_validation(spark, inputs.pending_lines(spark, data_dir), rules, lake)
    return file_sinks.read_quarantine(spark, run.quarantine_path, quarantine_schema(rules))


def rule_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per rule, one row per rule; malformed lines count in no rule."""
    validated, rules = validated_rows(spark, data_dir)
    return failure_counts(validated, rules)


def failure_counts(validated: DataFrame, rules: list[FieldRule]) -> DataFrame:
    """One pass with one counter per rule, then one row per rule."""
    counters = [
        F.count_if(~F.col("malformed") & F.array_contains("failed_rules", r.field)).alias(f"f{i}")
        for i, r in enumerate(rules)
    ]
    totals = validated.agg(*counters, F.count_if("malformed").alias("malformed_lines"))
    rows = F.array(
        *[
            F.struct(
                F.lit(r.rule_id).cast("int").alias("rule_id"),
                F.lit(r.field).alias("field"),
                F.lit(r.check_kind).alias("check_kind"),
                F.col(f"f{i}").alias("failed_lines"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return totals.select(F.inline(rows), "malformed_lines")


def reject_reasons_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pending file: good, rejected, malformed and blank line counts."""
    rules = inputs.txn_rules(spark, data_dir)
    lines = inputs.pending_lines_with_blanks(spark, data_dir).withColumn("blank", is_blank("line"))
    validated = v.validate(lines, rules).withColumn("blank", is_blank("raw_line"))
    counted = ~F.col("blank")
    return validated.groupBy("object_key").agg(
        F.count_if(counted & (F.col("verdict") == v.GOOD)).alias("good_lines"),
        F.count_if(counted & (F.col("verdict") == v.REJECTED)).alias("rejected_lines"),
        F.count_if(counted & F.col("malformed")).alias("malformed_lines"),
        F.count_if("blank").alias("blank_lines"),
    )


def schema_drift_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, top-level fields outside the known record schema and how many records hold them."""
    rules = inputs.txn_rules(spark, data_dir)
    parsed = v.parse_records(inputs.pending_lines(spark, data_dir)).where(~F.col("malformed"))
    known = known_fields(rules)
    names = F.filter(F.map_keys(records.top_level_fields("record")), lambda k: ~k.isin(*known))
    return (
        parsed.select("object_key", F.explode(names).alias("field_name"))
        .groupBy("object_key", "field_name")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids delivered more than once, with copies, files and whether all copies are identical.

    Two hash aggregations with map-side combine, first per (oid, file), then per
    oid, so a hot id never lands whole in one task. Lines compare by two
    independent 64-bit and 32-bit fingerprints plus their length.
    """
    parsed = v.parse_records(inputs.pending_lines(spark, data_dir)).where(~F.col("malformed"))
    ids = parsed.select("object_key", v.record_oid().alias("oid"), "line").where(F.col("oid").isNotNull())
    fp = ids.select(
        "oid",
        "object_key",
        F.xxhash64("line").alias("h1"),
        F.crc32(F.encode("line", "UTF-8")).alias("h2"),
        F.length("line").alias("len"),
    )
    per_file = fp.groupBy("oid", "object_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("h1").alias("h1_lo"),
        F.max("h1").alias("h1_hi"),
        F.min("h2").alias("h2_lo"),
        F.max("h2").alias("h2_hi"),
        F.min("len").alias("len_lo"),
        F.max("len").alias("len_hi"),
    )
    per_oid = per_file.groupBy("oid").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("files"),
        (
            (F.min("h1_lo") == F.max("h1_hi"))
            & (F.min("h2_lo") == F.max("h2_hi"))
            & (F.min("len_lo") == F.max("len_hi"))
        ).alias("identical"),
    )
    return per_oid.where(F.col("copies") >= 2)


def evolve_valid_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the validated table after appending all good rows, extra fields included.

    The table starts with the rule fields; the append adds a column for every
    extra field that holds a value in some good record.
    """
    rules = inputs.txn_rules(spark, data_dir)
    lake = Lake.fresh(spark, "evolve")
    run = run_validation(spark, inputs.pending_lines(spark, data_dir), rules, lake)
    columns = [field_name(c) for c in spark.table(run.table).schema if c.name not in LINEAGE_COLUMNS]
    return spark.createDataFrame([(c,) for c in columns], "column_name string")


def txn_time(time_text: str = "time") -> F.Column:
    """A record time with its milliseconds; NULL when the date or time does not exist.

    The text (less one final newline) reads as ``yyyy-MM-dd'T'HH:mm:ss``, any
    one character, three digits of milliseconds and 'Z', in UTC.
    """
    t = F.col(time_text)
    t = F.when(t.endswith("\n"), t.substr(F.lit(1), F.length(t) - 1)).otherwise(t)
    shape = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}.[0-9]{3}Z$")
    parsed = F.try_to_timestamp(t.substr(1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    millis = F.when(shape, t.substr(21, 3).cast("int"))
    return F.timestamp_millis(F.unix_millis(parsed) + millis)


def txn_date(time_text: str = "time") -> F.Column:
    """Calendar date of a record time as 'yyyyMMdd', read as by ``txn_time``."""
    return F.date_format(txn_time(time_text), "yyyyMMdd")


def partition_by_txn_date(spark: SparkSession, data_dir: str, copy_rejected: bool = False) -> DataFrame:
    """Write good rows partitioned by transaction date; count rows per date from what was written."""
    validated, rules = validated_rows(spark, data_dir)
    lake = Lake.fresh(spark, "by_txn_date")
    fields = [r.field for r in rules]
    good = v.good_rows(validated).select("object_key", *fields).withColumn("txn_dt", txn_date())
    target = lake.path("Bronze/ValidatedData/by_txn_date")
    file_sinks.write_by_txn_date(good, target)
    if copy_rejected:
        rejected = v.rejected_rows(validated).select("object_key", *fields, "failed_rules").withColumn("txn_dt", txn_date())
        file_sinks.write_by_txn_date(rejected, lake.path("Bronze/RejectedData/by_txn_date"))
    schema = StructType(good.schema.fields)
    written = spark.read.schema(schema).parquet(target)
    return written.groupBy("txn_dt").agg(F.count(F.lit(1)).alias("good_rows"))


# Jobs runnable from the command line.
JOBS = (
    "read_transactions",
    "validate_deliveries",
    "valid_records",
    "rejected_records",
    "rule_failure_report",
    "reject_reasons_by_file",
    "schema_drift_by_file",
    "duplicate_records",
    "evolve_valid_table",
    "partition_by_txn_date",
)
