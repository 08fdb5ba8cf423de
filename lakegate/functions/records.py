"""Column expressions over raw JSON Lines records.

A whole line parses into a ``VARIANT`` value, and a single field's value can
be kept as one. That keeps the JSON kind of every field (string, number,
boolean, object, array, null), matches field names exactly (case matters), and
lets a repeated key take its last value. Nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lakegate.functions.common import ColumnLike, as_col

# Names of JSON kinds, as reported by ``json_kind``.
KIND_STRING = "string"
KIND_NUMBER = "number"
KIND_BOOLEAN = "boolean"
KIND_OBJECT = "object"
KIND_ARRAY = "array"
KIND_NULL = "null"


def enable_last_key_wins(spark: SparkSession) -> None:
    """Let a JSON object with a repeated key parse, keeping the key's last value.

    Without this setting Spark refuses such objects, and valid JSON Lines
    records would be reported as malformed.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_line(line: ColumnLike) -> Column:
    """Parse one line of text as JSON; NULL when it is not valid JSON."""
    return F.try_parse_json(as_col(line))


def is_single_value(line: ColumnLike) -> Column:
    """True when the line is one JSON value and nothing else.

    Spark's JSON readers stop at the end of the first value. Set into an array,
    any text after that value breaks the array or changes its length.
    """
    text = as_col(line)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.coalesce((alone == 1) & (followed == 2), F.lit(False))


# What precedes a number outside of JSON strings, and the number.
NUMBER_TOKEN = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def quote_numbers(line: ColumnLike) -> Column:
    """The JSON text with each number turned into a string, which keeps its spelling (``12.50``, ``1e3``)."""
    return F.regexp_replace(as_col(line), NUMBER_TOKEN, '$1"$2"')


def is_json_object(line: ColumnLike, parsed: ColumnLike) -> Column:
    """True when the line parses and its value is a JSON object.

    A valid JSON text whose first non-blank character is '{' is an object, so
    this needs no second walk over the parsed value.
    """
    return as_col(parsed).isNotNull() & as_col(line).rlike(r"^[ \t\r\n]*\{") & is_single_value(line)


def _path(*names: str) -> str:
    parts = []
    for name in names:
        quote = "'" if "'" not in name else '"'
        parts.append(f"[{quote}{name}{quote}]")
    return "$" + "".join(parts)


def field(record: ColumnLike, *names: str) -> Column:
    """The value at a (nested) field path as a VARIANT; SQL NULL when missing."""
    return F.try_variant_get(as_col(record), _path(*names), "variant")


def kind_of_schema(schema: ColumnLike) -> Column:
    """JSON kind from a value's ``schema_of_variant`` text; NULL stays NULL.

    Keeping the schema text in its own column lets Spark compute it once per
    value: expressions repeated inside CASE branches are not shared.
    """
    kind = as_col(schema)
    return (
        F.when(kind.isNull(), F.lit(None).cast("string"))
        .when(kind == "VOID", F.lit(KIND_NULL))
        .when(kind == "STRING", F.lit(KIND_STRING))
        .when(kind == "BOOLEAN", F.lit(KIND_BOOLEAN))
        .when(kind.startswith("OBJECT"), F.lit(KIND_OBJECT))
        .when(kind.startswith("ARRAY"), F.lit(KIND_ARRAY))
        .otherwise(F.lit(KIND_NUMBER))
    )


def json_kind(value: ColumnLike) -> Column:
    """JSON kind of a VARIANT value; SQL NULL for a missing field."""
    return kind_of_schema(F.schema_of_variant(as_col(value)))


def string_value(record: ColumnLike, *names: str) -> Column:
    """The field's value when it is a JSON string, else NULL."""
    v = field(record, *names)
    return F.when(json_kind(v) == KIND_STRING, F.try_variant_get(v, "$", "string"))


def top_level_fields(record: ColumnLike) -> Column:
    """The object's fields as ``map<string, variant>`` (NULL unless an object)."""
    return F.try_variant_get(as_col(record), "$", "map<string,variant>")


def non_null_keys(record: ColumnLike) -> Column:
    """Names of top-level fields whose value is not JSON null."""
    fields = top_level_fields(record)
    return F.map_keys(F.map_filter(fields, lambda k, v: ~F.is_variant_null(v)))
