"""Record validation: parse JSON Lines, apply a rule set, split good from rejected.

Every rule is a JVM-side column expression, evaluated once per line; nothing
shuffles. Parsed and validated columns pass an optimizer fence, so that later
filters (on the verdict, say) do not re-parse. The verdict of a line depends
only on its text, so good and rejected rows always partition the input,
repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.functions import records
from lakegate.functions.common import is_blank
from lakegate.functions.rules import FieldRule, check_value, typed_text
from lakegate.operators.fence import fence

# Folder of files awaiting validation for the expense source.
PENDING_VALIDATIONS_TALLYO = "DataLakeV1/ArrivalHub/PendingValidations/Tallyo/"

# Name given in ``failed_rules`` to a line that is not one JSON object.
MALFORMED = "_malformed"
GOOD = "good"
REJECTED = "rejected"

# The record's own identifier, a nested object that validated rows drop.
ID_FIELD = "_id"


def lines_under(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of files whose key starts with ``prefix``, blank lines included."""
    return lines.where(F.col("object_key").startswith(prefix))


def record_lines(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of files under ``prefix``, without blank lines; every occurrence stays."""
    return lines_under(lines, prefix).where(~is_blank("line"))


def parse_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``record`` (a VARIANT, NULL unless the line is one JSON object) and ``malformed``."""
    parsed = lines.withColumn("_parsed", records.parse_line(line_col))
    is_object = records.is_json_object(line_col, "_parsed")
    out = parsed.withColumns({"record": F.when(is_object, F.col("_parsed")), "malformed": ~is_object}).drop("_parsed")
    return fence(out)


def record_oid(record: str | Column = "record") -> Column:
    """``_id.oid`` when it is a JSON string."""
    return records.string_value(record, ID_FIELD, "oid")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


# Strict JSON: Spark's reader would otherwise accept single-quoted strings and NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
CORRUPT = "_corrupt_record"


def with_rule_fields(lines: DataFrame, rules: list[FieldRule], line_col: str = "line") -> DataFrame:
    """Add ``malformed`` and, per rule, the field's JSON kind ``_kind<i>`` and typed value ``_value<i>``.

    Two streaming JSON passes read only the named fields (exact names, the last
    value of a repeated key): one keeps each field as a VARIANT, which tells its
    JSON kind, and one reads each as text, which gives its value. A number in a
    text field keeps its spelling. A line that is not one JSON object, or has
    text after it, is malformed and has no values. Kinds and values are computed
    once, in their own projections, and shared by the rule checks and the typed
    columns.
    """
    names = list(dict.fromkeys([ID_FIELD] + [r.field for r in rules]))
    variant_schema = "struct<" + ", ".join(f"{_quoted(n)}: variant" for n in names) + f", {CORRUPT}: string>"
    text_schema = "struct<" + ", ".join(f"{_quoted(r.field)}: string" for r in rules) + ">"
    line = F.col(line_col)
    parsed = fence(
        lines.select(
            "*",
            F.from_json(line, variant_schema, {**STRICT_JSON, "columnNameOfCorruptRecord": CORRUPT}).alias("_fields"),
            records.is_single_value(line).alias("_single"),
        )
    )
    oid = F.when(F.col("_single"), F.try_variant_get(F.col("_fields")[ID_FIELD], "$['oid']", "variant"))
    flagged = parsed.select(
        "*",
        (~F.col("_single") | F.col("_fields").isNull() | F.col(f"_fields.{CORRUPT}").isNotNull()).alias("malformed"),
        oid.alias("_oid_value"),
    )
    schemas = flagged.select(
        "*",
        F.schema_of_variant("_oid_value").alias("_oid_schema"),
        *[F.schema_of_variant(F.col("_fields")[r.field]).alias(f"_schema{i}") for i, r in enumerate(rules)],
    )
    kinds = schemas.select(
        "*", *[records.kind_of_schema(f"_schema{i}").alias(f"_kind{i}") for i in range(len(rules))]
    )
    text_kinds = F.array(F.lit(""), *[F.col(f"_kind{i}") for i, r in enumerate(rules) if r.column_type == "string"])
    source = (
        F.when(F.col("malformed"), F.lit(None))
        .when(F.array_contains(text_kinds, records.KIND_NUMBER), records.quote_numbers(line))
        .otherwise(line)
    )
    texts = kinds.select("*", F.from_json(source, text_schema, STRICT_JSON).alias("_texts"))
    values = [typed_text(r, F.col("_texts")[r.field], f"_kind{i}").alias(f"_value{i}") for i, r in enumerate(rules)]
    return texts.select("*", *values)


def failed_rules(rules: list[FieldRule], malformed: str = "malformed") -> Column:
    """Fields whose rule fails, in rule order; ``['_malformed']`` for a malformed line.

    Needs the columns added by ``with_rule_fields``.
    """
    none = F.array().cast("array<string>")
    misses = [
        F.when(check_value(r, f"_value{i}", f"_kind{i}"), none).otherwise(F.array(F.lit(r.field)))
        for i, r in enumerate(rules)
    ]
    return F.when(F.col(malformed), F.array(F.lit(MALFORMED))).otherwise(F.concat(*misses))


def typed_fields(rules: list[FieldRule]) -> list[Column]:
    """One column per rule field, typed by its rule; needs ``with_rule_fields``."""
    return [F.col(f"_value{i}").cast(r.column_type).alias(r.field) for i, r in enumerate(rules)]


def _oid() -> Column:
    """``_id.oid`` when it is a JSON string; needs ``with_rule_fields``."""
    return F.when(F.col("_oid_schema") == "STRING", F.try_variant_get("_oid_value", "$", "string"))


def read_transactions(lines: DataFrame, rules: list[FieldRule]) -> DataFrame:
    """Typed rows with an explicit schema, one per line; malformed lines stay visible.

    Columns: ``object_key, oid, <rule fields>, malformed, raw_line``.
    """
    parsed = with_rule_fields(lines, rules)
    return fence(
        parsed.select(
            "object_key",
            _oid().alias("oid"),
            *typed_fields(rules),
            "malformed",
            F.col("line").alias("raw_line"),
        )
    )


def validate(lines: DataFrame, rules: list[FieldRule], keep_extras: bool = False) -> DataFrame:
    """Apply the rules to every line.

    Columns: ``object_key, oid, <rule fields>, failed_rules, verdict, malformed,
    raw_line`` and, with ``keep_extras``, ``extras``: the good record's fields
    that no rule names, with a non-null value (a ``map<string, variant>``).
    Only good lines are parsed a second time for that.
    """
    parsed = with_rule_fields(lines, rules).withColumn("failed_rules", failed_rules(rules))
    verdict = F.when(F.size("failed_rules") == 0, F.lit(GOOD)).otherwise(F.lit(REJECTED))
    cols = [
        "object_key",
        _oid().alias("oid"),
        *typed_fields(rules),
        "failed_rules",
        verdict.alias("verdict"),
        "malformed",
        F.col("line").alias("raw_line"),
    ]
    if keep_extras:
        known = [ID_FIELD] + [r.field for r in rules]
        other_keys = F.array_except(F.json_object_keys("line"), F.array(*[F.lit(k) for k in known]))
        fields = records.top_level_fields(records.parse_line("line"))
        extras = F.map_filter(fields, lambda k, x: ~k.isin(*known) & ~F.is_variant_null(x))
        # Key names are cheap to list; only records that carry other fields are parsed whole.
        cols.append(F.when((verdict == GOOD) & (F.size(other_keys) > 0), extras).alias("extras"))
    return fence(parsed.select(*cols))


def good_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("verdict") == GOOD)


def rejected_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("verdict") == REJECTED)


def extra_fields(record: str | Column, known: list[str]) -> Column:
    """Top-level field names outside ``known`` that hold a non-null value."""
    names = records.non_null_keys(record)
    return F.filter(names, lambda k: ~k.isin(*known))
