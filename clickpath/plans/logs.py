"""Jobs over raw ad-server log lines: field extraction, quarantine, parse rates.

All fields come from built-in regular-expression functions evaluated once per
line; no job shuffles except the per-host daily rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions import logs as L
from clickpath.operators.traffic import utc_day
from clickpath.sources import storage
from clickpath.sources.tables import read_table


def enrich(lines: DataFrame, raw: str = "raw", client_ip: str = "client_ip") -> DataFrame:
    """Typed fields of every log line; copies stay, sentinels are never turned into nulls."""
    return lines.select(
        "line_id", "logged_at", "source_host", client_ip,
        L.extract_ad_id(raw).alias("ad_id"),
        L.extract_bid(raw).alias("bid"),
        L.extract_user_agent(raw).alias("user_agent"),
        L.extract_url_info(raw).alias("url_info"),
        L.is_ipv4(client_ip).alias("is_ipv4"),
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_log_lines")


def enrich_ad_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched log table: ad id, bid, user agent, URL info and IPv4 flag per line."""
    out = storage.output_path(spark, "enriched_log_lines")
    return storage.write_table(enrich(_lines(spark, data_dir)), out)


def extract_ad_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).select("line_id", L.extract_ad_id("raw").alias("ad_id"))


def extract_bid(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).select("line_id", L.extract_bid("raw").alias("bid"))


def extract_user_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).select(
        "line_id", L.extract_user_agent("raw").alias("user_agent")
    )


def extract_url_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).select("line_id", L.extract_url_info("raw").alias("url_info"))


def flag_ipv4(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).select(
        "line_id", "client_ip", L.is_ipv4("client_ip").alias("is_ipv4")
    )


def quarantine_unparsable_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split log lines into a quarantine table (no ad id, with the reason) and an enriched table.

    One pass computes the reason; the enriched table receives the parsable
    lines and the quarantine table the rest. Returns the quarantined rows.
    """
    lines = _lines(spark, data_dir).withColumn("reason", L.ad_id_quarantine_reason("raw"))
    storage.write_table(
        enrich(lines.where(F.col("reason").isNull())),
        storage.output_path(spark, "parsable_log_lines"),
    )
    return storage.write_table(
        lines.where(F.col("reason").isNotNull()).select("line_id", "reason"),
        storage.output_path(spark, "quarantined_log_lines"),
    )


def log_parse_rates_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of lines per shipping host that yield an ad id."""
    lines = _lines(spark, data_dir)
    parsed = (L.extract_ad_id("raw") != L.AD_ID_SENTINEL).cast("int")
    return (
        lines.groupBy("source_host", utc_day("logged_at").alias("log_day"))
        .agg(F.count("*").alias("lines"), F.sum(parsed).cast("bigint").alias("parsed_lines"))
        .withColumn("parsed_share", F.col("parsed_lines") / F.col("lines"))
    )
