"""Incremental validation and live rule-failure counts over streamed delivery lines.

The line source is a file stream: each new file of lines is read once, and the
checkpoint records which files have been processed. Per batch, validation is
the same single projection as the batch job. The incremental job writes three
sinks per batch (the verdict and typed fields of every line, good Parquet, and
rejected JSON), each into its own ``batch_id`` folder with overwrite, so a batch
replayed after a stop between two writes replaces its earlier output in all of
them. The good and rejected rows are read from the written verdicts: no line is
parsed twice, and no executor holds a batch in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from lakegate.functions.rules import FieldRule
from lakegate.operators import validate as v
from lakegate.streaming import sinks

VERDICT_SCHEMA = StructType(
    [
        StructField("object_key", StringType()),
        StructField("oid", StringType()),
        StructField("verdict", StringType()),
        StructField("failed_rules", ArrayType(StringType())),
    ]
)


def _validate_batch(rules: list[FieldRule], prefix: str, out_root: str):
    fields = [r.field for r in rules]

    def handle(batch: DataFrame, batch_id: int) -> None:
        validated = v.validate(v.record_lines(batch, prefix), rules)
        raw_line = F.when(F.col("verdict") == v.REJECTED, F.col("raw_line")).alias("raw_line")
        checked = validated.select(*VERDICT_SCHEMA.fieldNames(), *fields, raw_line)
        sinks.write_batch_parquet(checked, f"{out_root}/verdicts", batch_id)
        written = batch.sparkSession.read.schema(checked.schema).parquet(sinks.batch_path(f"{out_root}/verdicts", batch_id))
        sinks.write_batch_parquet(v.good_rows(written).select("object_key", *fields), f"{out_root}/good", batch_id)
        rejected = v.rejected_rows(written).select("object_key", "oid", *fields, "failed_rules", "raw_line")
        sinks.write_batch_json(rejected, f"{out_root}/rejected", batch_id)

    return handle


def start_incremental_validate(
    lines: DataFrame,
    rules: list[FieldRule],
    out_root: str,
    checkpoint: str,
    prefix: str = v.PENDING_VALIDATIONS_TALLYO,
    available_now: bool = True,
) -> StreamingQuery:
    """Validate only lines that earlier runs have not seen, writing good and rejected rows."""
    writer = (
        lines.select("object_key", "line")
        .writeStream.foreachBatch(_validate_batch(rules, prefix, out_root))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def verdicts(spark: SparkSession, out_root: str) -> DataFrame:
    return sinks.read_batches(spark, f"{out_root}/verdicts", VERDICT_SCHEMA)


def start_rule_failure_counts(
    lines: DataFrame,
    rules: list[FieldRule],
    out_root: str,
    checkpoint: str,
    prefix: str = v.PENDING_VALIDATIONS_TALLYO,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-rule failure counts current; state lives in the checkpoint.

    Each line contributes one row per failed rule (malformed lines one
    ``_malformed`` row); a streaming count per name folds them in.
    """
    validated = v.validate(v.record_lines(lines, prefix), rules)
    failures = validated.select(F.explode("failed_rules").alias("name"))
    counts = failures.groupBy("name").agg(F.count(F.lit(1)).alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch_parquet(batch, f"{out_root}/failures", batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def failure_report(spark: SparkSession, out_root: str, rules: list[FieldRule]) -> DataFrame:
    """One row per rule with its failed lines, and the malformed lines, from the newest counts."""
    schema = StructType([StructField("name", StringType()), StructField("n", LongType())])
    counts = {r["name"]: r["n"] for r in sinks.latest_batch(spark, f"{out_root}/failures", schema).collect()}
    malformed = counts.get(v.MALFORMED, 0)
    rows = [(r.rule_id, r.field, r.check_kind, counts.get(r.field, 0), malformed) for r in rules]
    return spark.createDataFrame(
        rows, "rule_id int, field string, check_kind string, failed_lines bigint, malformed_lines bigint"
    )
