"""Jobs over the training table and the model configs that drive training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators import configs as cfg
from clickpath.operators import training_data as td
from clickpath.sources import schemas, storage
from clickpath.sources.tables import read_table, read_training_paths as read_paths, table_path

ACTIVE_CONFIG_ID = 1
GROUP = td.GROUP


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "install_training")


def active_config(spark: SparkSession, data_dir: str, strict: bool = False,
                  config_id: int = ACTIVE_CONFIG_ID) -> cfg.TrainingConfig:
    configs = read_table(spark, data_dir, "model_configs")
    return cfg.resolve_config(configs, config_id, schemas.INSTALL_TRAINING.names, strict)


def distinct_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advertiser ids present in the training data, null included."""
    return _training(spark, data_dir).select(GROUP).distinct()


def advertiser_slice(spark: SparkSession, data_dir: str, advertiser_id=None) -> DataFrame:
    """One advertiser's training rows; by default the advertiser with the most rows."""
    training = _training(spark, data_dir)
    if advertiser_id is None:
        top = td.largest_groups(training, 1)
        advertiser_id = top[0] if top else None
    return td.group_slice(training, advertiser_id)


def advertiser_training_status(spark: SparkSession, data_dir: str) -> DataFrame:
    conf = active_config(spark, data_dir)
    return td.training_status(_training(spark, data_dir), conf.features, conf.label)


def feature_summary_by_advertiser(spark: SparkSession, data_dir: str) -> DataFrame:
    return td.feature_summary(_training(spark, data_dir), schemas.FEATURE_COLUMNS)


def validate_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split training rows into a clean table and a quarantine table with the first reason.

    Fails before reading any row when a configured column is missing. Returns
    the quarantined rows.
    """
    conf = active_config(spark, data_dir)
    training = _training(spark, data_dir)
    td.require_columns(training, [*conf.features, conf.label])
    checked = training.withColumn("reason", td.row_problems(training, conf.features, conf.label))
    storage.write_table(
        checked.where(F.col("reason").isNull()).drop("reason"),
        storage.output_path(spark, "clean_training"),
    )
    return storage.write_table(
        checked.where(F.col("reason").isNotNull()).select("row_id", "reason"),
        storage.output_path(spark, "quarantined_training"),
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    conf = active_config(spark, data_dir)
    return td.assemble_features(_training(spark, data_dir), conf.features, conf.label)


def cluster_training_by_advertiser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store training rows in one folder per advertiser (null included) and read them back.

    The rebalance hint lets adaptive execution split a very large advertiser
    over several writers and merge small ones, instead of one task per key.
    """
    training = _training(spark, data_dir)
    out = storage.write_table(
        training.hint("rebalance", GROUP), storage.output_path(spark, "training_by_advertiser"),
        partition_by=[GROUP],
    )
    # Folder names carry no type; restore the table's own.
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in training.schema])


def read_training_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trainer's input step over the training table listed twice."""
    path = table_path(data_dir, "install_training")
    return read_paths(spark, f"{path},{path}")


def validate_model_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    configs = read_table(spark, data_dir, "model_configs")
    return cfg.validate_model_configs(configs, _training(spark, data_dir).columns)


def expand_parameter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return cfg.expand_parameter_grid(read_table(spark, data_dir, "model_configs"))
