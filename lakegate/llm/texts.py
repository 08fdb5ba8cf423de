"""Shared plumbing of the text operators: per-text Arrow functions and run folders."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lakegate.workspace import shared_root

#: Rows whose results a task holds as Python objects at a time.
AT_ONCE = 500


def map_texts(
    docs: DataFrame,
    keep: list[str],
    inputs: list[str],
    fields: str,
    make: Callable[[], Callable[..., tuple]],
) -> DataFrame:
    """Apply a function to the ``inputs`` of every row, beside the columns in ``keep``.

    ``make`` runs once per task and returns the function from a row's inputs
    (None where null) to one value per field of the DDL string ``fields``. Only
    the kept columns and the inputs are read; other columns, whatever their
    names, play no part.
    """
    source = docs.select(*[docs[c] for c in keep], *[docs[c].alias(f"__in{i}") for i, c in enumerate(inputs)])
    added = StructType.fromDDL(fields)
    types = [to_arrow_type(f.dataType) for f in added]
    names = [*keep, *added.names]

    def applied(apply: Callable[..., tuple], batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [apply(*[v.as_py() for v in row]) for row in zip(*batch.columns[len(keep) :], strict=True)]
        made = [pa.array([row[i] for row in rows], type=kind) for i, kind in enumerate(types)]
        return pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *made], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for start in range(0, batch.num_rows, AT_ONCE):
                yield applied(apply, batch.slice(start, AT_ONCE))
            del batch
        # Idle Python workers stay beside the executor: what this one no longer needs goes back.
        pa.default_memory_pool().release_unused()

    return source.mapInArrow(run, StructType([*source.schema.fields[: len(keep)], *added.fields]))


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder name for one run of ``job`` under the cluster's shared work folder."""
    return f"{shared_root(spark)}/corpus/{job}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, so that later steps start from files."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
