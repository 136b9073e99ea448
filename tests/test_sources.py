"""Readers and writers: path lists, Avro, partition-only replacement, keyed snapshots."""

from __future__ import annotations

import os
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from clickpath.sources import storage
from clickpath.sources.tables import read_training_paths, table_path


def test_path_list_keeps_duplicates(spark, sf0001):
    path = table_path(sf0001, "install_training")
    once = read_training_paths(spark, path).count()
    assert read_training_paths(spark, f"{path},{path}").count() == 2 * once


def test_missing_path_fails_before_reading(spark, sf0001):
    path = table_path(sf0001, "install_training")
    with pytest.raises(FileNotFoundError, match="do not exist"):
        read_training_paths(spark, f"{path}, {path}")


def test_avro_paths(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="avro-"), "training")
    src = spark.read.parquet(table_path(sf0001, "install_training"))
    src.write.format("org.apache.spark.sql.avro.AvroFileFormat").save(out)
    back = read_training_paths(spark, out, fmt="avro")
    assert sorted(back.collect()) == sorted(src.collect())


def test_partition_only_replacement(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="parts-"), "t")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "g long, v string")
    storage.write_table(first, out, partition_by=["g"], replace_partitions_only=True)
    storage.write_table(spark.createDataFrame([(2, "c")], "g long, v string"), out,
                        partition_by=["g"], replace_partitions_only=True)
    got = sorted((r["g"], r["v"]) for r in spark.read.parquet(out).collect())
    assert got == [(1, "a"), (2, "c")]


def test_keyed_snapshot_upsert_is_repeatable(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="snap-"), "s")
    rows = spark.createDataFrame([(1, 5), (2, 7)], "k long, score long")
    storage.upsert_snapshot(rows, out, ["k"], [F.asc("score")], version=0)
    better = spark.createDataFrame([(1, 3), (2, 9), (3, 1)], "k long, score long")
    storage.upsert_snapshot(better, out, ["k"], [F.asc("score")], version=1)
    # re-running version 1 (as after a stop) gives the same table
    storage.upsert_snapshot(better, out, ["k"], [F.asc("score")], version=1)
    got = sorted(tuple(r) for r in storage.read_snapshot(spark, out).collect())
    assert got == [(1, 3), (2, 7), (3, 1)]
    assert storage.committed_versions(spark, out) == [0, 1]


@pytest.mark.parametrize("master, warehouse, root", [
    ("local[8]", "file:/home/me/spark-warehouse", "file:/home/me/spark-warehouse/clickpath"),
    ("yarn", "hdfs://store/warehouse", "hdfs://store/warehouse/clickpath"),
    ("yarn", "file:/home/me/spark-warehouse", None),
])
def test_cluster_needs_a_shared_output_folder(master, warehouse, root):
    conf = {"spark.sql.warehouse.dir": warehouse}
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: conf.get(key, default)),
                              sparkContext=SimpleNamespace(master=master))
    if root is None:
        with pytest.raises(ValueError):
            storage.output_root(session)
    else:
        assert storage.output_root(session) == root


def test_tables_go_beside_shared_checkpoints_when_the_warehouse_is_local():
    conf = {"spark.sql.warehouse.dir": "file:/home/me/spark-warehouse", "spark.checkpoint.dir": "hdfs://store/checkpoints/"}
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: conf.get(key, default)),
                              sparkContext=SimpleNamespace(master="spark://head:7077"))
    assert storage.output_root(session) == "hdfs://store/checkpoints/clickpath"
