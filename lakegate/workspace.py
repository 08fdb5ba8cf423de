"""Where jobs write: a lake root and a catalog database per lake.

Outputs go under the shared folder the cluster names in ``spark.checkpoint.dir``
(falling back to the catalog's warehouse folder), never a machine-local
temporary folder, so that they survive the loss of any executor.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared work folder: ``spark.checkpoint.dir``, else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


@dataclass(frozen=True)
class Lake:
    """A lake root folder plus the catalog database that names its tables."""

    root: str
    database: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *[p.strip("/") for p in parts]])

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def ensure_database(self, spark: SparkSession) -> None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.path('_catalog')}'")

    @classmethod
    def _named(cls, spark: SparkSession, job: str, run: str) -> "Lake":
        name = re.sub(r"[^a-z0-9_]", "_", job.lower())
        lake = cls(root=f"{shared_root(spark)}/lakegate/{name}-{run}", database=f"lakegate_{name}_{run}")
        lake.ensure_database(spark)
        return lake

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "Lake":
        """A new, empty lake for one run of ``job``, under the shared work folder."""
        return cls._named(spark, job, uuid.uuid4().hex[:12])

    @classmethod
    def lasting(cls, spark: SparkSession, job: str, source: str) -> "Lake":
        """The lake that all runs of ``job`` over the same source folder share, so that each continues the last."""
        return cls._named(spark, job, hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:12])
