"""Threshold metrics, curves and areas on small scored sets with known answers."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from clickpath.operators import metrics as M

SCORES = [(0.9, 1.0), (0.9, 0.0), (0.7, 1.0), (0.5, 1.0), (0.2, 0.0), (0.1, 0.0)]


def _scored(spark, rows, group=1):
    data = [(group, p, y, 1.0 if p is not None and p > 0.5 else 0.0) for p, y in rows]
    return spark.createDataFrame(data, "advertiser_acct_id long, probability double, label double, prediction double")


def _by_point(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("point").collect()]


def test_threshold_counts_and_ratios(spark):
    th = M.threshold_table(_scored(spark, SCORES))
    rows = th.orderBy("point").collect()
    assert [r["threshold"] for r in rows] == [0.9, 0.7, 0.5, 0.2, 0.1]
    assert [r["tp"] for r in rows] == [1, 2, 3, 3, 3]
    assert [r["fp"] for r in rows] == [1, 1, 1, 2, 3]
    vals = th.orderBy("point").select(
        M.precision().alias("p"), M.recall().alias("r"), M.f_beta(1.0).alias("f1"), M.f_beta(2.0).alias("f2")
    ).collect()
    expect = [
        (1 / 2, 1 / 3, 2 / 5, 5 / 14), (2 / 3, 2 / 3, 2 / 3, 2 / 3), (3 / 4, 1, 6 / 7, 15 / 16),
        (3 / 5, 1, 3 / 4, 15 / 17), (1 / 2, 1, 2 / 3, 5 / 6),
    ]
    for got, exp in zip(vals, expect):
        assert all(math.isclose(g, e) for g, e in zip(got, exp)), (got, exp)


def test_curves_and_areas(spark):
    th = M.threshold_table(_scored(spark, SCORES))
    roc = _by_point(M.roc_curve(th), "fpr", "tpr")
    assert len(roc) == 7 and roc[0] == (0.0, 0.0) and roc[-1] == roc[-2] == (1.0, 1.0)
    pr = _by_point(M.pr_curve(th), "recall", "precision")
    assert len(pr) == 6 and pr[0] == (0.0, 1.0)
    assert math.isclose(M.area_under_roc(th).first()["area"], 13 / 18)
    assert math.isclose(M.area_under_pr(th).first()["area"], 49 / 72)
    assert math.isclose(M.area_under_pr(th, start=M.PR_START_FIRST_PRECISION).first()["area"], 43 / 72)
    assert math.isclose(M.accuracy(_scored(spark, SCORES)).first()["accuracy"], 4 / 6)


def test_one_class_groups(spark):
    neg = M.threshold_table(_scored(spark, [(0.3, 0.0), (0.6, 0.0)], group=1))
    pos = M.threshold_table(_scored(spark, [(0.3, 1.0), (0.6, 1.0)], group=2))
    assert M.area_under_roc(neg).first()["area"] == 0.0
    assert M.area_under_roc(pos).first()["area"] == 1.0
    assert {r["recall"] for r in M.by_threshold(neg, ["advertiser_acct_id"], "recall", M.recall()).collect()} == {0.0}


def _exact_auc(rows):
    pos = [p for p, y in rows if y > 0.5]
    neg = [p for p, y in rows if y <= 0.5]
    if not pos or not neg:
        return 1.0 if not neg else 0.0
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("parts", [None, 64, 3])
def test_running_sums_in_parts_match_mann_whitney(spark, parts):
    rnd = random.Random(5)
    rows = [(round(rnd.random(), 2), float(rnd.random() < 0.3)) for _ in range(400)]
    rows += [(None, 1.0), (0.5, None)]
    th = M.threshold_table(_scored(spark, rows), parts=parts)
    usable = [(p, y) for p, y in rows if p is not None and y is not None]
    assert math.isclose(M.area_under_roc(th).first()["area"], _exact_auc(usable), rel_tol=1e-12)


def test_clustered_scores_are_dealt_evenly(spark):
    """Nine tenths of the scores lie below 0.001."""
    rnd = random.Random(3)
    rows = [(rnd.random() * (0.001 if i % 10 else 1.0), float(rnd.random() < 0.3)) for i in range(4000)]
    scored = _scored(spark, rows)
    area = M.area_under_roc(M.threshold_table(scored, parts=8)).first()["area"]
    assert math.isclose(area, _exact_auc(rows), rel_tol=1e-12)
    distinct = scored.select("advertiser_acct_id", F.col("probability").alias("threshold")).distinct()
    dealt = M.ranged_scores(distinct, ["advertiser_acct_id"], 8).groupBy("_part").count().collect()
    assert max(r["count"] for r in dealt) <= 2 * distinct.count() / 8


def test_binned_area_is_exact_when_small_and_close_when_large(spark):
    rnd = random.Random(9)
    rows = [(rnd.random(), float(rnd.random() < 0.4)) for _ in range(3000)]
    th = M.threshold_table(_scored(spark, rows))
    exact = M.area_under_roc(th).first()["area"]
    assert math.isclose(M.area_under_roc_binned(th, max_points=5000).first()["area"], exact)
    binned = M.area_under_roc_binned(th, max_points=1000).first()["area"]
    assert abs(binned - exact) < 0.01


def test_report_layout(spark):
    report = M.metrics_report(_scored(spark, SCORES), {"product": "ads", "version": "3", "name": "lr"}).first()
    assert report["thresholds"] == [0.9, 0.7, 0.5, 0.2, 0.1]
    assert [x["_1"] for x in report["precision"]] == report["thresholds"]
    assert len(report["roc"]) == 7 and len(report["prc"]) == 6
    assert math.isclose(report["areaUnderROC"], 13 / 18)
    assert report["product"] == "ads"
