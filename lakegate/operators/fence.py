"""An optimizer fence that keeps expensive columns computed once.

Catalyst pushes a filter below the projections that define its columns and
substitutes their expressions into the condition. For a cheap column that is a
win; for a parsed JSON record it means every rule in the filter re-parses the
line, and the projection above parses it again. Emitting the columns through a
one-row generator stops that: a filter on generated columns stays above the
generator, and each expression below it is evaluated once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """The same rows and columns, with filters kept from being pushed into their expressions."""
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
