"""Click-traffic and conversion reports keyed by ad or advertiser.

Counts of distinct records use two-level aggregation (dedupe, then count)
so partial aggregation happens on the map side and hot ads are summed in
pieces; ranked reports use a window only after that reduction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickpath.operators.attribution import first_arrivals

MS_PER_HOUR = 3_600_000


def click_time(ts_ms: str = "ts_ms"):
    return F.timestamp_millis(F.col(ts_ms))


def utc_day_of_millis(ts_ms: str = "ts_ms"):
    """UTC calendar date of an epoch-millisecond column, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(ts_ms) / 86_400_000).cast("int"))


def utc_day(ts: str):
    """UTC calendar date of a timestamp column, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / 86_400_000_000).cast("int"))


def hour_start(ts_ms: str = "ts_ms"):
    """Click time truncated to the whole UTC hour, as a timestamp."""
    return F.timestamp_millis(F.floor(F.col(ts_ms) / MS_PER_HOUR) * MS_PER_HOUR)


def hourly_clicks_by_ad(clicks: DataFrame) -> DataFrame:
    """Distinct clicks per (ad, hour of click time)."""
    return (
        clicks.where(F.col("ts_ms").isNotNull() & F.col("ad_id").isNotNull())
        .select("ad_id", hour_start().alias("hour_start"), "click_id")
        .distinct()
        .groupBy("ad_id", "hour_start")
        .agg(F.count("*").alias("clicks"))
    )


def late_arrivals_by_day(clicks: DataFrame) -> DataFrame:
    """Per UTC click day, distinct clicks and those received on a later day."""
    # Copies of a click are identical: a key-only hash aggregation removes them.
    distinct = clicks.where(F.col("ts_ms").isNotNull()).select("click_id", "ts_ms", "received_at").distinct()
    day = utc_day_of_millis("ts_ms")
    late = (utc_day("received_at") > day).cast("int")
    return (
        distinct.groupBy(day.alias("click_day"))
        .agg(F.count("*").alias("clicks"), F.sum(late).cast("bigint").alias("late_clicks"))
        .withColumn("late_share", F.col("late_clicks") / F.col("clicks"))
    )


def top_click_ips_by_ad(clicks: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` addresses with most distinct clicks per ad, ties by address text."""
    per_ip = (
        clicks.where(F.col("ad_id").isNotNull() & F.col("ip").isNotNull())
        .select("ad_id", "ip", "click_id")
        .distinct()
        .groupBy("ad_id", "ip")
        .agg(F.count("*").alias("clicks"))
    )
    # Strings compare in binary (code point) order in Spark.
    rank = F.row_number().over(Window.partitionBy("ad_id").orderBy(F.desc("clicks"), "ip"))
    return (
        per_ip.withColumn("ip_rank", rank)
        .where(F.col("ip_rank") <= top)
        .select("ad_id", "ip_rank", "ip", "clicks")
    )


def approx_distinct_users_by_ad(clicks: DataFrame, log2_size: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct (ip, user_agent) pairs per ad.

    The sketch is merged across partitions, so no ad's users are ever gathered
    in one place; a sketch of 2**14 registers counts small ads exactly
    and keeps the error of large ones well inside 5%.
    """
    user = F.xxhash64("ip", "user_agent")
    return (
        clicks.where(F.col("ad_id").isNotNull() & F.col("ip").isNotNull()
                     & F.col("user_agent").isNotNull())
        .groupBy("ad_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(user, log2_size)).cast("bigint").alias("users_estimate"))
    )


def conversion_rate_by_ad(clicks: DataFrame, attributed: DataFrame) -> DataFrame:
    """Distinct clicks, attributed conversions and their ratio per ad.

    ``attributed`` holds one row per conversion (as attribution returns it) and
    the click side is distinct on (click_id, ad_id), so each conversion meets
    its ad once and a plain count is its distinct count, without the extra
    shuffle a distinct aggregation needs.
    """
    distinct = clicks.select("click_id", "ad_id").distinct()
    per_ad_clicks = (
        distinct.where(F.col("ad_id").isNotNull()).groupBy("ad_id").agg(F.count("*").alias("clicks"))
    )
    won = (
        attributed.where(F.col("click_id").isNotNull())
        .join(distinct, "click_id")
        .groupBy("ad_id")
        .agg(F.count("*").alias("conversions"))
    )
    return (
        per_ad_clicks.join(won, "ad_id", "left")
        .select(
            "ad_id", "clicks", F.coalesce("conversions", F.lit(0)).cast("bigint").alias("conversions")
        )
        .withColumn("conversion_rate", F.col("conversions") / F.col("clicks"))
    )


def attribution_coverage_by_ad(conversions: DataFrame, attributed: DataFrame) -> DataFrame:
    """Per ad of the conversions, distinct conversions and the attributed share."""
    conv = conversions.select("conversion_id", "ad_id").distinct()
    flagged = conv.join(attributed.select("conversion_id", "click_id"), "conversion_id", "left")
    return (
        flagged.groupBy("ad_id")
        .agg(
            F.count("*").alias("conversions"),
            F.count("click_id").alias("attributed"),
        )
        .withColumn("coverage", F.col("attributed") / F.col("conversions"))
    )


def winning_click_reuse(attributed: DataFrame) -> DataFrame:
    """Number of distinct conversions each winning click was credited with.

    ``attributed`` holds one row per conversion, so a count with map-side
    partial sums is the distinct count.
    """
    return (
        attributed.where(F.col("click_id").isNotNull())
        .groupBy("click_id")
        .agg(F.count("*").alias("conversions_won"))
    )


def time_to_convert_quantiles(
    conversions: DataFrame, clicks: DataFrame, attributed: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, p90 and p99 of click-to-install delay per advertiser.

    ``percentile_approx`` merges per-partition sketches, so a large advertiser
    is never sorted in one task; with ``accuracy`` 10,000 the rank error is at
    most 0.01% of the group size.
    """
    conv = first_arrivals(conversions, "conversion_id", ["ts_ms"]).select(
        "conversion_id", F.col("ts_ms").alias("v_time")
    )
    cl = clicks.select("click_id", F.col("ts_ms").alias("c_time"), "advertiser_acct_id").distinct()
    delays = (
        attributed.where(F.col("click_id").isNotNull())
        .select("conversion_id", "click_id")
        .join(conv, "conversion_id")
        .join(cl, "click_id")
        .where(F.col("advertiser_acct_id").isNotNull())
        .select("advertiser_acct_id", ((F.col("v_time") - F.col("c_time")) / 1000.0).alias("delay_s"))
    )
    q = F.percentile_approx("delay_s", [0.5, 0.9, 0.99], accuracy)
    return (
        delays.groupBy("advertiser_acct_id")
        .agg(F.count("*").alias("conversions"), q.alias("_q"))
        .select(
            "advertiser_acct_id", "conversions",
            F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s"), F.col("_q")[2].alias("p99_s"),
        )
    )


def hourly_conversion_rate_by_ad(clicks: DataFrame, attributed: DataFrame) -> DataFrame:
    """Per ad and hour of click time: distinct clicks, conversions won by those clicks, their ratio.

    A conversion counts in the hour of its winning click. Two aggregations with
    map-side partial sums; the join of winners to clicks is on the click id.
    ``attributed`` holds one row per conversion and the click side one row per
    (click, ad, hour), so a plain count of winners is their distinct count.
    """
    distinct = (
        clicks.where(F.col("ts_ms").isNotNull() & F.col("ad_id").isNotNull())
        .select("click_id", "ad_id", hour_start().alias("hour_start"))
        .distinct()
    )
    per_hour = distinct.groupBy("ad_id", "hour_start").agg(F.count("*").alias("clicks"))
    won = (
        attributed.where(F.col("click_id").isNotNull())
        .select("conversion_id", "click_id")
        .join(distinct, "click_id")
        .groupBy("ad_id", "hour_start")
        .agg(F.count("*").alias("conversions"))
    )
    return (
        per_hour.join(won, ["ad_id", "hour_start"], "left")
        .select("ad_id", "hour_start", "clicks",
                F.coalesce("conversions", F.lit(0)).cast("bigint").alias("conversions"))
        .withColumn("conversion_rate", F.col("conversions") / F.col("clicks"))
    )


def daily_advertiser_report(clicks: DataFrame, conversions: DataFrame, attributed: DataFrame,
                            catalog: DataFrame) -> DataFrame:
    """Clicks, bids, installs and attributed installs per advertiser and UTC day.

    ``conversions`` has one row per conversion id, ``attributed`` the winning
    click of each. An install counts on its own day, whenever its click was.
    The catalog names an ad's advertiser; ads that it does not list, or lists
    without one, are reported together under a null advertiser. Bids that are
    not plain decimals add nothing. Everything is summed per ad and day before
    the catalog is joined, so a large ad or advertiser is never in one task.
    """
    day = utc_day_of_millis("ts_ms").alias("day")
    number = F.when(F.col("bid").rlike(r"\A[0-9]+(\.[0-9]+)?\z"), F.col("bid").try_cast("double"))
    clicked = (
        clicks.where("ts_ms IS NOT NULL").select("click_id", "ad_id", "ts_ms", "bid").distinct()
        .groupBy("ad_id", day)
        .agg(F.count("*").alias("clicks"), F.coalesce(F.sum(number), F.lit(0.0)).alias("bid_total"),
             F.lit(0).cast("long").alias("installs"), F.lit(0).cast("long").alias("attributed_installs"))
    )
    won = attributed.where("click_id IS NOT NULL").select("conversion_id", F.lit(True).alias("_won"))
    installed = (
        conversions.where("ts_ms IS NOT NULL").join(won, "conversion_id", "left")
        .groupBy("ad_id", day)
        .agg(F.lit(0).cast("long").alias("clicks"), F.lit(0.0).alias("bid_total"),
             F.count("*").alias("installs"), F.count("_won").alias("attributed_installs"))
    )
    sums = [F.sum(c).alias(c) for c in ("clicks", "bid_total", "installs", "attributed_installs")]
    return (
        clicked.unionByName(installed)
        .join(catalog.select("ad_id", "advertiser_acct_id"), "ad_id", "left")
        .groupBy("advertiser_acct_id", "day").agg(*sums)
    )
