"""Readers for the input tables.

Every table lives as ``<data_dir>/<name>.parquet`` (a file or a folder of
files) and is read with its declared schema from :mod:`clickpath.sources.schemas`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.sources import schemas

# Spark ships the Avro reader under this class name; the short name needs the
# external spark-avro package registered.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.globStatus(hpath))


def read_training_paths(
    spark: SparkSession, paths: str, fmt: str = "parquet", schema=schemas.INSTALL_TRAINING
) -> DataFrame:
    """Read a comma-separated list of training paths as one table, keeping duplicates.

    The list is split at each comma without trimming, so a space becomes part
    of a path. A path listed twice is read twice. Missing paths raise
    ``FileNotFoundError`` naming every one of them before any job starts.
    """
    parts = paths.split(",")
    missing = [p for p in parts if not p or not path_exists(spark, p)]
    if missing:
        raise FileNotFoundError(f"training input paths do not exist: {missing!r}")
    reader = spark.read.schema(schema)
    source = AVRO_FORMAT if fmt == "avro" else fmt
    frames = [reader.format(source).load(p) for p in parts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
