"""Random splits and samples of the training table, repeatable for a seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators import splits
from clickpath.sources import storage
from clickpath.sources.tables import read_table

GROUP = "advertiser_acct_id"
# Cumulative bounds of the three-way split: training up to 0.6, validation up to 0.8.
TRAINING_BOUND = 0.6
VALIDATION_BOUND = 0.8
SPLIT_SEED = 7
SAMPLE_SEED = 11
FOLD_SEED = 2024


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "install_training")


def split_data_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to training, validation and testing and write each split as its own table.

    The split is computed once and written partitioned by split, so each
    split is its own folder; the labelled rows are returned.
    """
    labelled = splits.split_three_way(_training(spark, data_dir), TRAINING_BOUND, VALIDATION_BOUND,
                                      SPLIT_SEED)
    out = storage.write_table(labelled, storage.output_path(spark, "training_splits"),
                              partition_by=["split"])
    return out.select(*labelled.columns)


def split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 80% of each advertiser's rows as 'train', the rest 'test', seed 12345."""
    table = _training(spark, data_dir).where(F.col(GROUP).isNotNull())
    return splits.split_holdout(table, 0.8, 12345)


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly ceil(n / 10) random rows of each advertiser (null advertiser as its own stratum)."""
    return splits.stratified_sample_exact(_training(spark, data_dir), [GROUP], 0.1, SAMPLE_SEED)


def downsample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All installs and about a quarter of the other rows."""
    return splits.downsample(_training(spark, data_dir), F.col("label") == 1.0, 0.25, SAMPLE_SEED)


def assign_cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One of three folds for every row of a known advertiser."""
    table = _training(spark, data_dir).where(F.col(GROUP).isNotNull())
    return splits.assign_folds(table, 3, FOLD_SEED).select("row_id", GROUP, "fold")
