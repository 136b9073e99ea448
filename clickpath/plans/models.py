"""Jobs over the fitted-model table ``lr_models``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators import metrics as M
from clickpath.operators import models as mdl
from clickpath.sources import schemas, storage
from clickpath.sources.tables import read_table

GROUP = mdl.GROUP


def _models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lr_models")


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "install_training")


def current_model_per_advertiser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all model versions into the current-models table; return this input's advertisers.

    The table is a keyed snapshot: each run writes a new version in which every
    advertiser of the input is replaced, or removed if it has no usable model,
    and all others stay. Re-running with the same input changes nothing.
    """
    models = _models(spark, data_dir)
    updates = storage.cut_lineage(mdl.current_models(models))
    storage.replace_in_snapshot(updates, storage.output_path(spark, "current_models"), GROUP,
                                models.select(GROUP).distinct())
    return updates.select(
        GROUP, "model_id", "trained_at", "feature_names", "intercept", "coefficients", "versions"
    )


def advertisers_without_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.groups_without_model(_training(spark, data_dir), _models(spark, data_dir))


def _applied(spark: SparkSession, data_dir: str, carry=("row_id",)) -> DataFrame:
    current = mdl.current_models(_models(spark, data_dir))
    return mdl.apply_models(_training(spark, data_dir), current, schemas.FEATURE_COLUMNS, carry=carry)


def apply_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row of an advertiser with a current model, scored by that model."""
    return _applied(spark, data_dir)


def current_model_roc_by_advertiser(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area and accuracy of each advertiser's current model on its own training rows."""
    scored = _applied(spark, data_dir, carry=("row_id", "label")).where(
        F.col("probability").isNotNull()
    )
    group = [GROUP]
    th = M.threshold_table(scored, group)
    counts = scored.groupBy(GROUP).agg(F.count("*").alias("row_count"))
    acc = M.accuracy(scored, group)
    return (
        counts.join(M.area_under_roc(th, group).withColumnRenamed("area", "area_under_roc"), GROUP)
        .join(acc, GROUP)
        .select(GROUP, "row_count", "area_under_roc", "accuracy")
    )


def write_model_documents(documents: DataFrame, out: str) -> DataFrame:
    """Write one PMML document per advertiser under ``<out>/<group>=<id>/``.

    Only the advertisers present in ``documents`` are replaced; other
    advertisers' documents stay as they were.
    """
    written = storage.write_table(
        documents.repartition(GROUP).select(GROUP, F.col("pmml").alias("value")), out,
        partition_by=[GROUP], replace_partitions_only=True, fmt="text",
    )
    return written


def export_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """PMML document of each advertiser's current model, written one folder per advertiser."""
    docs = mdl.model_documents(mdl.current_models(_models(spark, data_dir)))
    write_model_documents(docs, storage.output_path(spark, "model_documents"))
    return docs


def model_version_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per advertiser, score deciles of the current and previous model on its training rows."""
    return mdl.score_drift(_training(spark, data_dir), _models(spark, data_dir), schemas.FEATURE_COLUMNS)
