"""Small shared helpers for building columns."""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Union[Column, str]


def as_col(c: ColumnLike) -> Column:
    """Accept a column or a column name."""
    return F.col(c) if isinstance(c, str) else c


def is_blank(text: ColumnLike) -> Column:
    """True for an empty line or one holding only white space."""
    return as_col(text).rlike(r"^\s*$")
