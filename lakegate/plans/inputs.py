"""Loading the inputs of the intake jobs from a lake folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakegate.functions.rules import FieldRule, load_rules
from lakegate.operators.sizing import spread
from lakegate.operators.validate import PENDING_VALIDATIONS_TALLYO, lines_under, record_lines
from lakegate.session import prepare
from lakegate.sources import tables

# Rule set of the expense records.
TXN_RULE_SET = "txn_v1"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return tables.read_table(spark, data_dir, name)


def txn_rules(spark: SparkSession, data_dir: str, rule_set: str = TXN_RULE_SET) -> list[FieldRule]:
    return load_rules(table(spark, data_dir, tables.FIELD_RULES), rule_set)


def pending_lines(spark: SparkSession, data_dir: str, prefix: str = PENDING_VALIDATIONS_TALLYO) -> DataFrame:
    """Non-blank lines of the files awaiting validation under ``prefix``, spread over the cores."""
    return spread(record_lines(table(spark, data_dir, tables.TXN_LINES), prefix))


def pending_lines_with_blanks(
    spark: SparkSession, data_dir: str, prefix: str = PENDING_VALIDATIONS_TALLYO
) -> DataFrame:
    return spread(lines_under(table(spark, data_dir, tables.TXN_LINES), prefix))
