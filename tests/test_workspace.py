"""Where jobs write: the shared checkpoint folder, else the warehouse."""

from __future__ import annotations

from lakegate.workspace import Lake, shared_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Session:
    def __init__(self, values):
        self.conf = _Conf(values)


def test_shared_root_prefers_the_checkpoint_folder():
    both = _Session({"spark.checkpoint.dir": "hdfs://nn/shared/ckpt/", "spark.sql.warehouse.dir": "hdfs://nn/wh"})
    assert shared_root(both) == "hdfs://nn/shared/ckpt"
    only_warehouse = _Session({"spark.sql.warehouse.dir": "s3a://lake/warehouse"})
    assert shared_root(only_warehouse) == "s3a://lake/warehouse"


def test_fresh_lakes_do_not_collide(spark):
    a, b = Lake.fresh(spark, "x"), Lake.fresh(spark, "x")
    assert a.root != b.root and a.database != b.database
    assert a.path("ArrivalHub", "/Rejected/") == a.root + "/ArrivalHub/Rejected"
