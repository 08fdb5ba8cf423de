"""Amounts written as decimal text, such as ``total`` and ``totalwithouttax``.

An amount's value is its text, less one final newline, read as a signed
decimal ('+.5' is 0.5 and '5.' is 5). Casts are explicit: money is summed as
``decimal(38,2)`` (each value rounded half up to cents) or, as the original
report did, through 32-bit floats.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakegate.functions.common import ColumnLike, as_col

MONEY = "decimal(38,2)"


def amount_text(text: ColumnLike) -> Column:
    """Drop one final newline, which the amount pattern allows."""
    t = as_col(text)
    return F.when(t.endswith("\n"), t.substr(F.lit(1), F.length(t) - 1)).otherwise(t)


def amount_decimal(text: ColumnLike) -> Column:
    """The amount rounded half up to cents; NULL if it does not fit ``decimal(38,2)``."""
    return amount_text(text).try_cast(MONEY)


def amount_float(text: ColumnLike) -> Column:
    """The amount converted to the nearest 32-bit float, widened to double for summing."""
    return amount_text(text).try_cast("float").cast("double")
