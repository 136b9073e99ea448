"""Where jobs write their tables, checkpoints and snapshots.

Output locations come from the session, never from a machine-local temp
folder, so the same code runs on a laptop and on a cluster with shared storage:

* tables go under ``spark.clickpath.outputRoot`` when set, else under
  ``<spark.sql.warehouse.dir>/clickpath``; on a cluster that leaves the warehouse
  at Spark's own default, a folder on the local disk, they go under
  ``<spark.checkpoint.dir>/clickpath``, and one of the three must be set;
* lineage cuts and streaming checkpoints go under ``spark.checkpoint.dir`` when
  the cluster names one, else under ``<output root>/_checkpoints``.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

OUTPUT_ROOT_CONF = "spark.clickpath.outputRoot"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        unset = warehouse.startswith("file:") and warehouse.endswith("/spark-warehouse")
        if unset and not spark.sparkContext.master.startswith("local"):
            warehouse = (spark.conf.get("spark.checkpoint.dir", None) or "").rstrip("/")
            if not warehouse:
                raise ValueError(f"name a shared folder in {OUTPUT_ROOT_CONF}, spark.sql.warehouse.dir or spark.checkpoint.dir")
        root = f"{warehouse}/clickpath"
    return root.rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext if it was unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = output_path(spark, "_checkpoints")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def checkpoint_path(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/{name}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    The result depends only on the written files, so later stages neither
    recompute ``df`` nor lose it with an executor; one job writes it (an RDD
    checkpoint would run the plan twice unless it was cached).
    """
    spark = df.sparkSession
    target = path or scratch_path(spark, "lineage")
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def remove_own(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders this run created itself (never call it with caller-given paths)."""
    for p in paths:
        fs, hpath = _fs_and_path(spark, p)
        if fs.exists(hpath):
            fs.delete(hpath, True)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    replace_partitions_only: bool = False,
    fmt: str = "parquet",
) -> DataFrame:
    """Overwrite a table (Parquet by default) and return a reader over what was written.

    With ``replace_partitions_only`` only the partitions present in ``df`` are
    replaced and every other partition is left as it was.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)


def _table_name(name: str) -> str:
    return "clickpath_" + re.sub(r"[^0-9a-zA-Z_]", "_", name)


def write_keyed_table(df: DataFrame, name: str, key: str, buckets: int | None = None) -> DataFrame:
    """Write a table bucketed and sorted by ``key`` and return it.

    Later joins and aggregations on ``key`` read the buckets in place instead
    of shuffling the table again.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = _table_name(name)
    (
        df.write.mode("overwrite")
        .bucketBy(n, key)
        .sortBy(key)
        .option("path", output_path(spark, name))
        .saveAsTable(table)
    )
    return spark.table(table)


# ---------------------------------------------------------------------------
# Keyed snapshots: a table that is replaced key by key (upsert), stored as
# numbered immutable versions. Writing version N never touches version N-1, so
# a job stopped half-way leaves the last complete version readable, and
# re-running the step that wrote version N writes the same content again.
# ---------------------------------------------------------------------------

_VERSION_DIR = "version="


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers under ``path`` whose write completed (has ``_SUCCESS``)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION_DIR):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(_VERSION_DIR):]))
    return sorted(out)


def read_snapshot(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The latest committed version (strictly below ``before`` if given), or None."""
    versions = [v for v in committed_versions(spark, path) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{path}/{_VERSION_DIR}{versions[-1]}")


def upsert_snapshot(
    updates: DataFrame,
    path: str,
    key: list[str],
    prefer: list,
    version: int | None = None,
) -> DataFrame:
    """Merge ``updates`` into the keyed snapshot at ``path`` as a new version.

    For each key the row that sorts first by ``prefer`` (a list of sort
    columns) is kept, whether it was already stored or is new. Returns the new
    version as a DataFrame.
    """
    spark = updates.sparkSession
    versions = committed_versions(spark, path)
    if version is None:
        version = (versions[-1] + 1) if versions else 0
    previous = read_snapshot(spark, path, before=version)
    merged = updates if previous is None else previous.unionByName(updates)
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*prefer))
    current = merged.withColumn("_rank", rank).where("_rank = 1").drop("_rank")
    target = f"{path}/{_VERSION_DIR}{version}"
    current.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def replace_in_snapshot(rows: DataFrame, path: str, key: str, replaced: DataFrame) -> None:
    """Write a new version with ``rows`` in place of everything stored for the keys in ``replaced``."""
    spark = rows.sparkSession
    versions = committed_versions(spark, path)
    if versions:
        stored = spark.read.parquet(f"{path}/{_VERSION_DIR}{versions[-1]}")
        rows = stored.join(replaced, key, "left_anti").unionByName(rows)
    rows.write.mode("overwrite").parquet(f"{path}/{_VERSION_DIR}{versions[-1] + 1 if versions else 0}")


# ---------------------------------------------------------------------------
# Keyed logs: each micro-batch appends its rows under its own batch folder
# (rewritten whole if the batch is replayed), and readers merge the log into
# one row per key. Writing costs the size of the batch, not of the table.
# ---------------------------------------------------------------------------

BATCH_COLUMN = "batch"


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``<path>/batch=<id>``, replacing a replayed attempt."""
    rows.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={int(batch_id)}")


def append_groups(rows: DataFrame, path: str, groups: list[str], batch_id: int) -> None:
    """Write one micro-batch's rows into the folders of their ``groups``, replacing a replayed attempt."""
    (rows.withColumn(BATCH_COLUMN, F.lit(int(batch_id))).hint("rebalance", *groups)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*groups, BATCH_COLUMN).parquet(path))


def read_groups(spark: SparkSession, path: str, group: str, values: list, schema: str, before: int) -> DataFrame:
    """Rows that batches below ``before`` stored for some values of ``group``; no other folder is read or listed."""
    folders = []
    for value in values:
        fs, hpath = _fs_and_path(spark, f"{path}/{group}={value}")
        if fs.exists(hpath):
            folders.append(f"{path}/{group}={value}")
    if not folders:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(f"{schema}, {BATCH_COLUMN} int").option("basePath", path).parquet(*folders)
    return stored.where(F.col(BATCH_COLUMN) < before).drop(BATCH_COLUMN, group)


def read_merged(spark: SparkSession, path: str, key: list[str], prefer: list,
                schema: str) -> DataFrame:
    """One row per key from a keyed log: the row that sorts first by ``prefer``.

    ``prefer`` may use the ``batch`` column (later batches carry newer values).
    """
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(path)
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*prefer))
    return log.withColumn("_rank", rank).where("_rank = 1").drop("_rank")
