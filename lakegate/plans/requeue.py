"""Second chance for quarantined records after their rules have changed.

The validated table and the quarantine are read through published versions (see
``sinks.versions``), which makes the move exactly-once: rows leave the quarantine
and enter the validated table by the same small write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lakegate.functions.rules import FieldRule, load_rules
from lakegate.operators import validate as v
from lakegate.operators.projection import drop_fields, filter_rows
from lakegate.operators.sizing import spread
from lakegate.plans import inputs
from lakegate.plans.validation import VALIDATED_ZONE, quarantine_schema, record_schema, run_validation
from lakegate.sinks import files, versions
from lakegate.sources import tables
from lakegate.workspace import Lake

#: Rules that replace those the records were first validated against.
CHANGED_RULE_SET = "txn_v2"
LOG = "_versions/records"
VALIDATED, QUARANTINE = "validated", "quarantine"


def publish_validation(spark: SparkSession, lake: Lake, quarantine_path: str, source_id: str = "Tallyo") -> None:
    """Publish what validation runs have written as the first version of both tables."""
    versions.publish(
        spark, lake.path(LOG), 0, {VALIDATED: [lake.path(VALIDATED_ZONE, source_id)], QUARANTINE: [quarantine_path]}
    )


def validated_records(spark: SparkSession, lake: Lake, rules: list[FieldRule]) -> DataFrame:
    """The validated table: ``object_key`` and the rule fields, moved records included."""
    schema = StructType([quarantine_schema(rules)["object_key"], *record_schema(rules).fields])
    return versions.read(spark, lake.path(LOG), VALIDATED, schema)


def quarantined_records(spark: SparkSession, lake: Lake, rules: list[FieldRule]) -> DataFrame:
    """The quarantine, without the records that have moved."""
    return versions.read(spark, lake.path(LOG), QUARANTINE, quarantine_schema(rules), "json")


def requeue(spark: SparkSession, lake: Lake, rules: list[FieldRule]) -> DataFrame:
    """Check every quarantined line against ``rules`` and move those that pass.

    Lines that still fail stay, with the rules they fail now. Returns one row per
    line. A run in which nothing passes publishes nothing.
    """
    version, folders = versions.latest(spark, lake.path(LOG))
    waiting = quarantined_records(spark, lake, rules).select("object_key", F.col("raw_line").alias("line"))
    out = lake.path("_requeue", f"{version + 1}-{uuid.uuid4().hex}")
    checked = v.validate(spread(waiting), rules).withColumn("moved", F.col("verdict") == v.GOOD)
    checked.write.partitionBy("moved").parquet(f"{out}/checked")
    schema = StructType([f for f in checked.schema if f.name != "moved"] + [StructField("moved", checked.schema["moved"].dataType)])
    checked = spark.read.schema(schema).parquet(f"{out}/checked")
    passing = filter_rows(checked, F.col("moved"))
    if not passing.isEmpty():
        judged = ["oid", "failed_rules", "verdict", "malformed", "raw_line", "moved"]
        drop_fields(passing, judged).write.option("compression", "snappy").parquet(f"{out}/{VALIDATED}")
        staying = filter_rows(checked, ~F.col("moved"))
        files.write_quarantine(staying.select(*quarantine_schema(rules).names), f"{out}/{QUARANTINE}")
        versions.publish(
            spark,
            lake.path(LOG),
            version + 1,
            {VALIDATED: [*folders[VALIDATED], f"{out}/{VALIDATED}"], QUARANTINE: [f"{out}/{QUARANTINE}"]},
        )
    return checked.select("object_key", "oid", "raw_line", "moved", "failed_rules")


def requeue_quarantine(spark: SparkSession, data_dir: str, rule_set: str = CHANGED_RULE_SET) -> DataFrame:
    """Validate the pending lines, then check the rejected ones against changed rules and move those that pass."""
    lake = Lake.fresh(spark, "requeue")
    run = run_validation(spark, inputs.pending_lines(spark, data_dir), inputs.txn_rules(spark, data_dir), lake)
    publish_validation(spark, lake, run.quarantine_path)
    return requeue(spark, lake, load_rules(inputs.table(spark, data_dir, tables.RULE_SETS), rule_set))


# Jobs runnable from the command line.
JOBS = ("requeue_quarantine",)
