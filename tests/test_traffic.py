"""Traffic reports on small made-up rows."""

from __future__ import annotations

import datetime as dt

from clickpath.operators import traffic

DAY = 24 * 3600 * 1000


def test_daily_report_counts_every_install_on_its_own_day(spark):
    clicks = spark.createDataFrame(
        [(1, 7, 10, "1.5"), (1, 7, 10, "1.5"), (2, 7, 20, "2"), (3, 8, 30, ".5"), (4, 9, 40, "1\n"),
         (5, None, 50, "3"), (6, 7, None, "9")], "click_id long, ad_id long, ts_ms long, bid string")
    conversions = spark.createDataFrame(
        [(1, 7, DAY + 1), (2, 7, 60), (3, 5, 70), (4, 7, None)], "conversion_id long, ad_id long, ts_ms long")
    attributed = spark.createDataFrame([(1, 1), (2, None), (3, None), (4, None)], "conversion_id long, click_id long")
    catalog = spark.createDataFrame([(7, 100), (8, 100), (9, None)], "ad_id long, advertiser_acct_id long")
    got = traffic.daily_advertiser_report(clicks, conversions, attributed, catalog)
    first, second = dt.date(1970, 1, 1), dt.date(1970, 1, 2)
    assert {tuple(r) for r in got.collect()} == {
        (100, first, 3, 3.5, 1, 0), (100, second, 0, 0.0, 1, 1), (None, first, 2, 3.0, 1, 0)}
