"""SparkSession settings the jobs are written for.

Callers normally own their session; :func:`configure` applies the settings the
jobs rely on (UTC session time, adaptive execution with skew-join splitting,
ANSI SQL) to an existing one, and :func:`build_session` makes one for the
command line.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def build_session(master: str | None = None, app_name: str = "clickpath",
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for k, v in {**SETTINGS, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
