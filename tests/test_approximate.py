"""Approximate reports stay inside their error bounds against exact answers."""

from __future__ import annotations

import bisect
import os

import duckdb

from clickpath.plans import metrics, traffic
from conftest import data_root


def _dir(name="sf0.01"):
    return os.path.join(data_root(), name)


def test_distinct_users_within_five_percent(spark):
    d = _dir()
    got = {r[0]: r[1] for r in traffic.approx_distinct_users_by_ad(spark, d).collect()}
    exact = dict(duckdb.sql(
        f"SELECT ad_id, count(DISTINCT (ip, user_agent)) FROM '{d}/ad_clicks.parquet' "
        "WHERE ad_id IS NOT NULL AND ip IS NOT NULL AND user_agent IS NOT NULL GROUP BY ad_id"
    ).fetchall())
    assert set(got) == set(exact)
    for ad, n in exact.items():
        assert abs(got[ad] - n) <= 0.05 * n, (ad, got[ad], n)


def _rank_ok(values, q, x):
    """x is an observed value whose rank lies within 0.01 * n of q * n."""
    n = len(values)
    if x not in values:
        return False
    lo, hi = bisect.bisect_left(values, x) + 1, bisect.bisect_right(values, x)
    target = q * n
    return lo - 0.01 * n - 1 <= target <= hi + 0.01 * n


def test_score_deciles_rank_bound(spark):
    d = _dir()
    rows = metrics.approx_score_quantiles(spark, d).collect()
    data = duckdb.sql(
        f"SELECT advertiser_acct_id, list(probability ORDER BY probability) FROM '{d}/holdout_scores.parquet' "
        "WHERE probability IS NOT NULL GROUP BY advertiser_acct_id"
    ).fetchall()
    exact = {a: v for a, v in data}
    for r in rows:
        vals = exact[r["advertiser_acct_id"]]
        assert r["n"] == len(vals)
        assert r["deciles"] == sorted(r["deciles"])
        for i, x in enumerate(r["deciles"], 1):
            assert _rank_ok(vals, i / 10, x), (r["advertiser_acct_id"], i, x)


def test_time_to_convert_rank_bound(spark):
    from clickpath.plans.sql import load
    from conftest import TABLES

    d = _dir()
    rows = traffic.approx_time_to_convert_quantiles(spark, d).collect()
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    data = con.execute(f"""
        WITH a AS ({load('attribute_conversions')}),
        v AS (SELECT conversion_id, ts_ms FROM (
                SELECT *, row_number() OVER (PARTITION BY conversion_id ORDER BY received_at) AS r
                FROM ad_conversions) WHERE r = 1),
        c AS (SELECT DISTINCT click_id, ts_ms, advertiser_acct_id FROM ad_clicks)
        SELECT c.advertiser_acct_id, list((v.ts_ms - c.ts_ms) / 1000.0 ORDER BY (v.ts_ms - c.ts_ms))
        FROM a JOIN v USING (conversion_id) JOIN c ON a.click_id = c.click_id
        WHERE c.advertiser_acct_id IS NOT NULL GROUP BY c.advertiser_acct_id
    """).fetchall()
    exact = {a: v for a, v in data}
    assert {r["advertiser_acct_id"] for r in rows} == set(exact)
    for r in rows:
        vals = exact[r["advertiser_acct_id"]]
        assert r["conversions"] == len(vals)
        for q, x in ((0.5, r["p50_s"]), (0.9, r["p90_s"]), (0.99, r["p99_s"])):
            assert _rank_ok(vals, q, x), (r["advertiser_acct_id"], q, x)
