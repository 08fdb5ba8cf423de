"""Promotion of settled files from PendingSelection to PendingValidations.

A file qualifies once it has rested for the wait (inclusive cutoff). Source and
extension are checked again; files that fail stay where they are, untouched.
Promoted files get the ``PendingValidations`` status and move, unless they are
held placeholders, which keep their key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.functions import keys
from lakegate.functions.common import ColumnLike
from lakegate.operators.manifest import (
    PENDING_SELECTION_PREFIX,
    PENDING_VALIDATIONS_PREFIX,
    filter_prefix_files,
    filter_settled,
)
from lakegate.operators.triage import with_allowed

PROMOTION_WAIT_MINUTES = 2


def promote(
    files: DataFrame,
    allowlist: DataFrame,
    as_of: ColumnLike,
    wait_minutes: object = PROMOTION_WAIT_MINUTES,
    prefix: str = PENDING_SELECTION_PREFIX,
    destination_prefix: str = PENDING_VALIDATIONS_PREFIX,
    match: str = "exact",
) -> DataFrame:
    """Settled files under ``prefix`` with ``source_id, file_name, promoted, destination_key, moved``."""
    settled = filter_settled(filter_prefix_files(files, prefix), as_of, wait_minutes)
    k = F.col("object_key")
    parts = settled.withColumns({"source_id": keys.source_id(k), "file_name": keys.file_name(k)})
    checked = with_allowed(parts, allowlist, match)
    promoted = F.col("source_allowed") & keys.has_json_extension(k)
    destination = F.when(
        promoted, F.concat(F.lit(destination_prefix), F.col("source_id"), F.lit("/"), F.col("file_name"))
    )
    return checked.withColumns(
        {
            "promoted": promoted,
            "destination_key": destination,
            "moved": promoted & ~keys.is_placeholder(k),
        }
    ).drop("source_allowed")
