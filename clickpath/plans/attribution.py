"""Attribution jobs over a folder of input tables.

Each job takes ``(spark, data_dir)``, reads ``ad_clicks`` and
``ad_conversions`` from ``data_dir`` with their declared schemas and returns a
DataFrame. Jobs that publish a table write it under the session's output root
(see :mod:`clickpath.sources.storage`) and return a reader over what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions import logs as L
from clickpath.operators import attribution as attr
from clickpath.sources import storage
from clickpath.sources.tables import read_table

SEVEN_DAYS_MS = 7 * 24 * 3600 * 1000
# Point in time that the as-of attribution replays: rows received later are ignored.
AS_OF_CUTOFF = dt.datetime(2026, 3, 16, 0, 0, 0, tzinfo=dt.timezone.utc)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ad_conversions"), read_table(spark, data_dir, "ad_clicks")


def _attributed(spark: SparkSession, data_dir: str, lookback: int | None = None,
                ipv4: bool | None = None) -> DataFrame:
    conversions, clicks = _inputs(spark, data_dir)
    return attr.attribute(conversions, clicks, lookback=lookback, ipv4=ipv4)


def attribute_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning click, distance and address family per conversion, written keyed by conversion."""
    result = _attributed(spark, data_dir).select("conversion_id", "click_id", "distance", "is_ipv4")
    return storage.write_keyed_table(result, "attributed_conversions", "conversion_id")


def attribute_conversions_with_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribution counting only clicks at most seven days before the conversion."""
    return _attributed(spark, data_dir, lookback=SEVEN_DAYS_MS).select(
        "conversion_id", "click_id", "distance", "is_ipv4"
    )


def attribute_conversions_as_of(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = AS_OF_CUTOFF
) -> DataFrame:
    """Attribution replayed with only the rows that had arrived by ``cutoff``."""
    conversions, clicks = _inputs(spark, data_dir)
    arrived = F.col("received_at") <= F.lit(cutoff)
    return attr.attribute(conversions.where(arrived), clicks.where(arrived)).select(
        "conversion_id", "click_id", "distance", "is_ipv4"
    )


def candidate_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every eligible (conversion, click) pair before the closest click is chosen."""
    conversions, clicks = _inputs(spark, data_dir)
    return attr.candidate_pairs(conversions, clicks, columns=["conversion_id", "click_id", "is_ipv4"])


def candidate_click_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per conversion with its eligible clicks nested and sorted by click id."""
    return attr.candidate_click_bags(*_inputs(spark, data_dir))


def candidate_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible clicks per conversion, counted without forming the pairs."""
    return attr.candidate_click_counts(*_inputs(spark, data_dir))


def ipv4_pair_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted octet distance of every eligible IPv4 pair."""
    return attr.ipv4_pair_distance(*_inputs(spark, data_dir))


def ipv6_pair_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted segment edit distance of every comparable non-IPv4 pair."""
    return attr.ipv6_pair_distance(*_inputs(spark, data_dir))


def closest_click_ipv4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closest eligible click of every conversion with an IPv4 address."""
    return _attributed(spark, data_dir, ipv4=True).select(
        "conversion_id", "click_id", "distance"
    )


def closest_click_ipv6(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closest comparable click of every conversion with a non-IPv4 address."""
    return _attributed(spark, data_dir, ipv4=False).where("has_ip").select(
        "conversion_id", "click_id", "distance"
    )


def label_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks labelled 1.0 when they won a conversion, written as a training input table."""
    conversions, clicks = _inputs(spark, data_dir)
    labelled = attr.label_clicks(clicks, attr.attribute(conversions, clicks))
    return storage.write_table(labelled, storage.output_path(spark, "labelled_clicks"))


def unattributed_conversion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad and reason, the conversions that attribution could not tie to a click."""
    conversions, clicks = _inputs(spark, data_dir)
    attributed = attr.attribute(conversions, clicks)
    reasons = attr.unattributed_reasons(conversions, clicks, attributed)
    return reasons.groupBy("ad_id", "reason").agg(F.count("*").alias("conversions"))


def attribution_join_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per join key: conversions, clicks that can still win, pair bound and salts (the hot keys)."""
    return attr.join_load(*_inputs(spark, data_dir))


def attribute_conversions_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tie each install to the closest earlier ad-server log line of its ad, straight from raw logs.

    Each distinct line acts as a click. Lines without an ad id go to a
    quarantine table and win nothing. The result, with the bid text of the
    winning line and the ad's owner, is written keyed by conversion.
    """
    conversions = read_table(spark, data_dir, "ad_conversions")
    lines = storage.cut_lineage(read_table(spark, data_dir, "ad_log_lines").select(
        F.col("line_id").alias("click_id"), L.extract_ad_id("raw").alias("ad_id"),
        L.extract_user_agent("raw").alias("user_agent"), L.extract_bid("raw").alias("bid"),
        F.col("client_ip").alias("ip"), F.unix_millis("logged_at").alias("ts_ms"),
    ).dropDuplicates(["click_id"]))
    found = F.col("ad_id") != L.AD_ID_SENTINEL
    storage.write_table(lines.where(~found).select(F.col("click_id").alias("line_id")),
                        storage.output_path(spark, "log_lines_without_ad"))
    owners = read_table(spark, data_dir, "ad_catalog").select("ad_id", "advertiser_acct_id")
    result = (
        attr.attribute(conversions, lines.where(found))
        .join(lines.select("click_id", "bid"), "click_id", "left")
        .join(attr.first_arrivals(conversions, "conversion_id", ["ad_id"]), "conversion_id")
        .join(owners, "ad_id", "left")
        .select("conversion_id", "advertiser_acct_id", F.col("click_id").alias("line_id"), "distance", "bid", "is_ipv4"))
    return storage.write_keyed_table(result, "attributed_log_conversions", "conversion_id")


STORED_ATTRIBUTION = "conversion_id bigint, click_id bigint, distance double, is_ipv4 boolean, rank_key bigint"


def restate_attribution(spark: SparkSession, data_dir: str, cutoff: dt.datetime = AS_OF_CUTOFF,
                        path: str | None = None) -> DataFrame:
    """Bring the attribution stored as of ``cutoff`` up to date and list what changed.

    Conversions that the table lacks meet all clicks; those it has meet only the
    clicks that arrived since, as nothing else can beat their winner. Only new
    and changed conversions are written: a batch of their own beside the stored
    one at ``path``, which readers merge by the later batch. Each run writes both
    batches anew, so it can be stopped and repeated.
    """
    path = path or storage.output_path(spark, "restated_attribution")
    conversions, clicks = _inputs(spark, data_dir)
    arrived = F.col("received_at") <= F.lit(cutoff)
    columns = [c.split()[0] for c in STORED_ATTRIBUTION.split(", ")]
    storage.append_batch(
        attr.attribute(conversions.where(arrived), clicks.where(arrived), with_rank=True).select(columns), path, 0)
    stored = spark.read.schema(STORED_ATTRIBUTION).parquet(f"{path}/{storage.BATCH_COLUMN}=0")
    old = stored.select("conversion_id", F.col("click_id").alias("old_click_id"), F.col("rank_key").alias("old_rank"))

    # Redeliveries of stored conversions are left out: their first arrival counts.
    fresh = attr.attribute(conversions.join(old, "conversion_id", "left_anti"), clicks, with_rank=True).select(columns)
    challengers = attr.attribute(conversions.where(arrived), clicks.where(~arrived), with_rank=True).select(columns).join(
        old, "conversion_id").where(F.col("click_id").isNotNull() & (
            F.col("old_click_id").isNull() | (F.struct("rank_key", "click_id") < F.struct(
                F.col("old_rank").alias("rank_key"), F.col("old_click_id").alias("click_id")))))
    change = F.when(F.col("old_click_id").isNull(), "gained").otherwise("replaced")
    changes = fresh.select(*columns, F.lit("new").alias("change"), F.lit(None).cast("bigint").alias("old_click_id")).union(
        challengers.select(*columns, change.alias("change"), "old_click_id"))
    storage.append_batch(changes, path, 1)
    return spark.read.parquet(f"{path}/{storage.BATCH_COLUMN}=1").select(
        "conversion_id", "change", "old_click_id", F.col("click_id").alias("new_click_id"), "distance")


def restated_table(spark: SparkSession, path: str) -> DataFrame:
    """The attribution table that :func:`restate_attribution` keeps at ``path``."""
    return storage.read_merged(spark, path, ["conversion_id"], [F.desc(storage.BATCH_COLUMN)], STORED_ATTRIBUTION).select(
        "conversion_id", "click_id", "distance", "is_ipv4")
