"""Hold-out evaluation jobs over ``holdout_scores``, all advertisers at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators import configs as cfg
from clickpath.operators import metrics as M
from clickpath.sources import schemas, storage
from clickpath.sources.tables import read_table

GROUP = ["advertiser_acct_id"]
ACTIVE_CONFIG_ID = 1


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def _thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.threshold_table(_scores(spark, data_dir), GROUP)


def _identity(spark: SparkSession, data_dir: str) -> dict:
    configs = read_table(spark, data_dir, "model_configs")
    conf = cfg.resolve_config(configs, ACTIVE_CONFIG_ID, schemas.INSTALL_TRAINING.names, strict=False)
    return conf.identity


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.accuracy(_scores(spark, data_dir), GROUP)


def thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return _thresholds(spark, data_dir).select(*GROUP, "threshold", "tp", "fp")


def precision_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.by_threshold(_thresholds(spark, data_dir), GROUP, "precision", M.precision())


def recall_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.by_threshold(_thresholds(spark, data_dir), GROUP, "recall", M.recall())


def f1_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.by_threshold(_thresholds(spark, data_dir), GROUP, "f1", M.f_beta(1.0))


def f2_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.by_threshold(_thresholds(spark, data_dir), GROUP, "f2", M.f_beta(2.0))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.pr_curve(_thresholds(spark, data_dir), GROUP).select(*GROUP, "point", "recall", "precision")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_curve(_thresholds(spark, data_dir), GROUP).select(*GROUP, "point", "fpr", "tpr")


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.area_under_roc(_thresholds(spark, data_dir), GROUP)


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.area_under_pr(_thresholds(spark, data_dir), GROUP)


def area_under_pr_first_precision_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.area_under_pr(_thresholds(spark, data_dir), GROUP, start=M.PR_START_FIRST_PRECISION)


def area_under_roc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.area_under_roc_binned(_thresholds(spark, data_dir), GROUP)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.score_quantiles(_scores(spark, data_dir), GROUP)


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.metrics_report(_scores(spark, data_dir), _identity(spark, data_dir), GROUP)


def metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.metrics_summary(_scores(spark, data_dir), _identity(spark, data_dir), GROUP)


def report_json(reports: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Each report row as one JSON document (numbers as JSON numbers)."""
    body = [c for c in reports.columns if c not in group]
    return reports.select(*group, F.to_json(F.struct(*body)).alias("json"))


def write_metrics_documents(documents: DataFrame, out: str, group: list[str] = GROUP) -> DataFrame:
    """Write one UTF-8 JSON document per group under ``<out>/<group>=<id>/``.

    Only the groups present in ``documents`` are replaced; every other group's
    folder is left as it was.
    """
    written = storage.write_table(
        documents.repartition(*group).select(*group, F.col("json").alias("value")), out,
        partition_by=group, replace_partitions_only=True, fmt="text",
    )
    return written.withColumnRenamed("value", "json")


def write_curves(points: DataFrame, out: str, group: list[str] = GROUP) -> None:
    """Write curve points as a table by group, replacing only the groups present in ``points``."""
    storage.write_table(points.hint("rebalance", *group), out, partition_by=group, replace_partitions_only=True)


def export_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics report per advertiser written as one JSON document each; returns the documents."""
    docs = storage.cut_lineage(report_json(metrics_report(spark, data_dir)))
    write_metrics_documents(docs, storage.output_path(spark, "metrics_reports"))
    return docs


def export_metric_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """A short JSON summary per advertiser, and its curves as table rows; returns the rows.

    No curve has to fit in one row or task. Only the advertisers in the input
    have their older summary and points replaced.
    """
    scores, found = _scores(spark, data_dir), storage.cut_lineage(_thresholds(spark, data_dir))
    points = storage.cut_lineage(M.curve_points(found, GROUP))
    write_curves(points, storage.output_path(spark, "metric_curves"))
    summary = M.metrics_summary(scores, _identity(spark, data_dir), GROUP, thresholds=found)
    write_metrics_documents(report_json(summary), storage.output_path(spark, "metric_summaries"))
    return points


def score_calibration_by_advertiser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether predicted install probabilities match the installs that happened."""
    return M.calibration(_scores(spark, data_dir), GROUP)
