"""Declarative field rules for JSON records, compiled to Spark column predicates.

A rule set is a small table (``rule_id, rule_set, field, check_kind, pattern,
min_value, max_value``). Each rule becomes one boolean column that is never
NULL, so that ``where(ok)`` and ``where(~ok)`` split a table without losing
rows. Kinds:

* ``string``: the value is a JSON string, any string, even an empty one.
* ``timestamp``, ``number`` and ``code``: a JSON string that ``pattern`` matches.
* ``range``: a JSON number in ``[min_value, max_value]``, both ends included; null
  means no bound on that side.

A missing field, a JSON null or a value of another JSON kind fails the rule.

Patterns follow Python's ``re.match``: anchored at the start only, ``$`` also
matches before one final newline and ``.`` matches anything but a newline.
Java's regex engine behaves the same with the ``(?d)`` (UNIX_LINES) flag.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.functions import records
from lakegate.functions.common import ColumnLike, as_col

PATTERN_KINDS = ("timestamp", "number", "code")
RULE_KINDS = ("string", *PATTERN_KINDS, "range")


@dataclass(frozen=True)
class FieldRule:
    rule_id: int
    field: str
    check_kind: str
    pattern: str | None = None
    min_value: float | None = None
    max_value: float | None = None

    def __post_init__(self) -> None:
        if self.check_kind not in RULE_KINDS:
            raise ValueError(f"rule {self.rule_id}: unknown check_kind {self.check_kind!r}")
        if self.check_kind in PATTERN_KINDS and not self.pattern:
            raise ValueError(f"rule {self.rule_id}: check_kind {self.check_kind!r} needs a pattern")

    @property
    def column_type(self) -> str:
        """Spark type of the field once read: a double for ranges, else text."""
        return "double" if self.check_kind == "range" else "string"


def python_match_pattern(pattern: str) -> str:
    """Java regex that, used with ``rlike``, matches like Python's ``re.match``."""
    return "(?d)^(?:" + pattern + ")"


def load_rules(rules_df: DataFrame, rule_set: str | None = None) -> list[FieldRule]:
    """Read a rule set into the planner, ordered by ``rule_id``.

    Reading the rule table lets Catalyst compile all rules into one projection.
    """
    df = rules_df
    if rule_set is not None:
        df = df.where(F.col("rule_set") == rule_set)
    rows = (
        df.select("rule_id", "field", "check_kind", "pattern", "min_value", "max_value")
        .orderBy("rule_id")
        .collect()
    )
    if not rows:
        raise ValueError(f"rule set {rule_set!r} is empty")
    rules = [
        FieldRule(
            rule_id=int(r["rule_id"]),
            field=r["field"],
            check_kind=r["check_kind"],
            pattern=r["pattern"],
            min_value=None if r["min_value"] is None else float(r["min_value"]),
            max_value=None if r["max_value"] is None else float(r["max_value"]),
        )
        for r in rows
    ]
    fields = [r.field for r in rules]
    if len(set(fields)) != len(fields):
        raise ValueError("a rule set names each field once")
    return rules


def check_value(rule: FieldRule, typed_value: ColumnLike, kind: ColumnLike) -> Column:
    """Boolean column, never NULL: does a field pass the rule?

    ``typed_value`` is the field's value (see ``typed_text``) and ``kind`` its
    JSON kind (see ``records.json_kind``), computed once per field.
    """
    kind = as_col(kind)
    value = as_col(typed_value)
    if rule.check_kind == "string":
        ok = kind == records.KIND_STRING
    elif rule.check_kind in PATTERN_KINDS:
        ok = (kind == records.KIND_STRING) & value.rlike(python_match_pattern(rule.pattern))
    else:
        ok = kind == records.KIND_NUMBER
        if rule.min_value is not None:
            ok = ok & (value >= F.lit(rule.min_value))
        if rule.max_value is not None:
            ok = ok & (value <= F.lit(rule.max_value))
    return F.coalesce(ok, F.lit(False))


def typed_text(rule: FieldRule, text: ColumnLike, kind: ColumnLike) -> Column:
    """The field read with the type its rule implies: text (strings, and the text of
    numbers and booleans), or a double for ranges (JSON numbers only).

    ``text`` is a JSON string's value, or the text of any other value.
    """
    kind = as_col(kind)
    text = as_col(text)
    if rule.check_kind == "range":
        return F.when(kind == records.KIND_NUMBER, text.try_cast("double"))
    return F.when(kind.isin(records.KIND_STRING, records.KIND_NUMBER, records.KIND_BOOLEAN), text)
