"""Jobs over clicks and conversions: clean tables and traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators import attribution as attr
from clickpath.operators import dedupe, traffic
from clickpath.sources import storage
from clickpath.sources.tables import read_table


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_clicks")


def _conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_conversions")


def dedupe_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean click table with one row per click id, written partitioned by click day."""
    clean = dedupe.dedupe_clicks(_clicks(spark, data_dir)).withColumn(
        "click_day", traffic.utc_day_of_millis("ts_ms")
    )
    out = storage.write_table(
        clean.hint("rebalance", "click_day"), storage.output_path(spark, "clean_clicks"),
        partition_by=["click_day"],
    )
    return out.select(*_clicks(spark, data_dir).columns)


def dedupe_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean conversion table: one row per conversion id, earliest arrival kept."""
    clean = dedupe.dedupe_conversions(_conversions(spark, data_dir))
    return storage.write_table(clean, storage.output_path(spark, "clean_conversions"))


def hourly_clicks_by_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.hourly_clicks_by_ad(_clicks(spark, data_dir))


def late_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.late_arrivals_by_day(_clicks(spark, data_dir))


def top_click_ips_by_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.top_click_ips_by_ad(_clicks(spark, data_dir))


def approx_distinct_users_by_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.approx_distinct_users_by_ad(_clicks(spark, data_dir))


def _attributed(spark: SparkSession, data_dir: str) -> DataFrame:
    return attr.attribute(_conversions(spark, data_dir), _clicks(spark, data_dir))


def conversion_rate_by_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.conversion_rate_by_ad(_clicks(spark, data_dir), _attributed(spark, data_dir))


def attribution_coverage_by_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.attribution_coverage_by_ad(
        _conversions(spark, data_dir), _attributed(spark, data_dir)
    )


def winning_click_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.winning_click_reuse(_attributed(spark, data_dir))


def approx_time_to_convert_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.time_to_convert_quantiles(
        _conversions(spark, data_dir), _clicks(spark, data_dir), _attributed(spark, data_dir)
    )


def hourly_conversion_rate_by_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, attributed conversions and conversion rate per ad and click hour."""
    return traffic.hourly_conversion_rate_by_ad(_clicks(spark, data_dir), _attributed(spark, data_dir))


def daily_advertiser_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report an advertiser is shown: clicks, bids, installs and attributed installs by day."""
    conversions, clicks = _conversions(spark, data_dir), _clicks(spark, data_dir)
    return traffic.daily_advertiser_report(
        clicks, attr.first_arrivals(conversions, "conversion_id", ["ts_ms", "ad_id"]),
        attr.attribute(conversions, clicks), read_table(spark, data_dir, "ad_catalog"))
