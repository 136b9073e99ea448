"""Attribution on hand-made clicks and conversions, and against a brute force."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from clickpath.operators import attribution as A
from clickpath.plans.sql import load
from conftest import compare_with_sql, data_root

CLICK_SCHEMA = "click_id long, ad_id long, ts_ms long, ip string, user_agent string"
CONV_SCHEMA = "conversion_id long, ad_id long, ts_ms long, ip string, user_agent string"

CLICKS = [
    (1, 7, 90, "10.0.0.42", "A"),
    (2, 7, 80, "11.0.0.10", "A"),
    (3, 7, 100, "10.0.0.10", "A"),
    (4, 8, 50, "10.0.0.10", "A"),
    (5, 7, 50, "10.0.0.10", "a"),
    (6, 7, 60, "2001:db8::1", "A"),
    (7, 7, 61, "2001:db9::2", "A"),
    (8, 7, 62, "2001:db8:0:0:0:0:0:2", "A"),
    (9, 9, 10, "10.0.0.9", "A"),
    (10, 9, 20, "10.0.0.11", "A"),
]
CONVERSIONS = [
    (1, 7, 100, "10.0.0.10", "A"),
    (2, 7, 100, "2001:db8::2", "A"),
    (3, 9, 100, "10.0.0.10", "A"),
    (4, 7, 5, "10.0.0.10", "A"),
    (5, 7, 100, "2001:db8::", "A"),
]


def _frames(spark, clicks, conversions):
    return (
        spark.createDataFrame(conversions, CONV_SCHEMA),
        spark.createDataFrame(clicks, CLICK_SCHEMA),
    )


def test_small_case(spark):
    conv, clicks = _frames(spark, CLICKS, CONVERSIONS)
    got = {r["conversion_id"]: (r["click_id"], r["distance"]) for r in A.attribute(conv, clicks).collect()}
    assert got[1][0] == 2 and math.isclose(got[1][1], math.sqrt(1000))
    assert got[2] == (6, 1.0)
    assert got[3] == (9, 1.0)
    assert got[4] == (None, None)
    assert got[5] == (None, None)
    pairs = {(r[0], r[1]) for r in A.candidate_pairs(conv, clicks).select("conversion_id", "click_id").collect()}
    assert {c for v, c in pairs if v == 1} == {1, 2}
    assert {c for v, c in pairs if v == 2} == {6, 7, 8}
    assert {c for v, c in pairs if v == 5} == {6, 7, 8}


def _segments(ip):
    parts = ip.split(":")
    while parts and parts[-1] == "":
        parts.pop()
    return parts if ip != "" else [""]


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _is_v4(ip):
    parts = ip.split(".") if ip is not None else []
    if len(parts) != 4 or not all(p.isdigit() and p.isascii() for p in parts):
        return False
    if any(len(p) > 1 and p[0] == "0" for p in parts):
        return False
    vals = [int(p) for p in parts]
    return 1 <= vals[0] <= 255 and all(0 <= v <= 255 for v in vals[1:])


def _brute_force(clicks, conversions, lookback=None):
    out = {}
    for vid, vad, vts, vip, vua in conversions:
        best = None
        for cid, cad, cts, cip, cua in clicks:
            if None in (vad, vts, vip, vua, cad, cts, cip, cua):
                continue
            if vad != cad or vua != cua or not cts < vts or _is_v4(vip) != _is_v4(cip):
                continue
            if lookback is not None and vts - cts > lookback:
                continue
            if _is_v4(vip):
                a, b = [int(x) for x in vip.split(".")], [int(x) for x in cip.split(".")]
                key = sum(w * (x - y) ** 2 for w, x, y in zip((1000, 100, 10, 1), a, b))
            else:
                a, b = _segments(vip), _segments(cip)
                if len(a) != len(b):
                    continue
                key = sum(w * _lev(x, y) for w, x, y in
                          zip((10**7, 10**6, 10**5, 10**4, 1000, 100, 10, 1), a, b))
            if best is None or (key, cid) < best:
                best = (key, cid)
        out[vid] = best[1] if best else None
    return out


def _random_rows(seed):
    rnd = random.Random(seed)
    ips = ["10.0.0.1", "10.0.0.2", "10.0.1.1", "11.0.0.1", "10.0.0.1", "a:b::c", "a:bb::c",
           "a:b:c:d", "::", "", "junk", "10.01.0.1", None, "A:B::C", "a:b::c:"]
    clicks = [(i, rnd.choice([1, 2, -1, None]), rnd.choice([None] + list(range(50))), rnd.choice(ips),
               rnd.choice(["u", "U", "", None])) for i in range(1, 160)]
    # repeat some clicks as exact copies
    clicks += [clicks[i] for i in range(0, 40, 7)]
    convs = [(1000 + i, rnd.choice([1, 2, -1, None]), rnd.choice([None] + list(range(60))), rnd.choice(ips),
              rnd.choice(["u", "U", "", None])) for i in range(80)]
    return clicks, convs


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("lookback", [None, 15])
def test_random_against_brute_force(spark, seed, lookback):
    clicks, convs = _random_rows(seed)
    conv_df, click_df = _frames(spark, clicks, convs)
    got = {r["conversion_id"]: r["click_id"] for r in A.attribute(conv_df, click_df, lookback=lookback).collect()}
    assert got == _brute_force(clicks, convs, lookback)


@pytest.mark.parametrize("few", [0, 12])
@pytest.mark.parametrize("lookback", [None, 15, 4])
def test_keys_with_many_clicks_against_brute_force(spark, monkeypatch, few, lookback):
    """The search through a key's addresses finds what its comparison with all clicks does."""
    monkeypatch.setattr(A, "SMALL_KEY_CLICKS", few)
    clicks, convs = _random_rows(8)
    conv_df, click_df = _frames(spark, clicks, convs)
    got = {r["conversion_id"]: r["click_id"] for r in A.attribute(conv_df, click_df, lookback=lookback).collect()}
    assert got == _brute_force(clicks, convs, lookback)


def test_look_back_forms_no_pairs(spark, monkeypatch):
    """One key with all clicks and conversions: rows grow with the clicks, not with the pairs."""
    monkeypatch.setattr(A, "_pairs", None)
    monkeypatch.setattr(A, "_salt_hot_keys", None)
    clicks = [(i, 1, i, f"10.0.{i % 7}.{i % 250}", "u") for i in range(1, 601)]
    convs = [(1000 + i, 1, 2 * i, f"10.0.9.{i % 250}", "u") for i in range(300)]
    conv_df, click_df = _frames(spark, clicks, convs)
    got = {r["conversion_id"]: r["click_id"] for r in A.attribute(conv_df, click_df, lookback=100).collect()}
    assert got == _brute_force(clicks, convs, 100)


@pytest.mark.parametrize("few", [0, 12, 256])
def test_bags_hold_the_pairs_of_each_conversion(spark, monkeypatch, few):
    monkeypatch.setattr(A, "SMALL_KEY_CLICKS", few)
    monkeypatch.setattr(A, "HOT_KEY_PAIRS", 5)
    clicks, convs = _random_rows(9)
    conv_df, click_df = _frames(spark, clicks, convs)
    expected = {v[0]: sorted({(c[0], c[2], c[3]) for c in clicks if None not in c + v and c[1] == v[1] and c[4] == v[4]
                              and c[2] < v[2] and _is_v4(c[3]) == _is_v4(v[3])}) for v in convs}
    rows = A.candidate_click_bags(conv_df, click_df).collect()
    assert len(rows) == len(expected)
    assert {r[0]: [tuple(c) for c in r[1]] for r in rows} == expected


@pytest.mark.parametrize("lookback", [None, 15])
def test_conversions_named_by_several_values(spark, monkeypatch, lookback):
    """Keys with many clicks are searched whatever the type of the conversion's id."""
    monkeypatch.setattr(A, "SMALL_KEY_CLICKS", 0)
    clicks, convs = _random_rows(3)
    conv_df, click_df = _frames(spark, clicks, convs)
    named = conv_df.withColumn("version", F.struct("conversion_id", F.lit(True).alias("old")))
    rows = A.attribute(named, click_df, lookback=lookback, conversion_id="version").collect()
    assert {r["conversion_id"][0]: r["click_id"] for r in rows} == _brute_force(clicks, convs, lookback)


def test_bags_form_no_pairs(spark, monkeypatch):
    """A busy key's conversions take their clicks from copies of one array, whatever the number of copies."""
    monkeypatch.setattr(A, "_pairs", None)
    monkeypatch.setattr(A, "SMALL_KEY_CLICKS", 0)
    monkeypatch.setattr(A, "BAG_CONVERSIONS", 7, raising=False)
    clicks = [(i, 1, i % 50, "10.0.0.1", "u") for i in range(120)]
    convs = [(1000 + i, 1, i, "10.0.0.2", "u") for i in range(60)] + [(2000, 1, None, "10.0.0.2", "u"), (2001, 1, 9, None, "u")]
    rows = A.candidate_click_bags(*_frames(spark, clicks, convs)).collect()
    assert len(rows) == len(convs)
    assert {r[0]: [c[0] for c in r[1]] for r in rows} == {
        v[0]: [c[0] for c in clicks if None not in v and c[2] < v[2]] for v in convs}


@pytest.mark.parametrize("ipv4", [True, False])
def test_distances_form_pairs_of_their_own_addresses_only(spark, monkeypatch, ipv4):
    met, form = [], A._pairs
    monkeypatch.setattr(A, "_pairs", lambda conv, clicks: met.append((conv, clicks)) or form(conv, clicks))
    job = A.ipv4_pair_distance if ipv4 else A.ipv6_pair_distance
    assert job(*_frames(spark, CLICKS, CONVERSIONS)).count() > 0
    (conv, clicks), = met
    assert {r[0] for r in conv.select("v_ipv4").collect() + clicks.select("c_ipv4").collect()} == {ipv4}


def test_conversions_of_one_root_are_shared_by_tasks(spark):
    from clickpath.operators import nearest

    conversions = spark.createDataFrame([(i, 1, 2) for i in range(1000)], "conversion_id long, h1 long, h2 long")
    nodes = spark.createDataFrame([(1, 2, [3])], "h1 long, h2 long, children array<int>")
    sizes = nearest._at_nodes(conversions, nodes, 0).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r[1] for r in sizes) == 1000
    assert max(r[1] for r in sizes) < 600


def test_pairs_of_one_key_meet_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(A, "HOT_KEY_PAIRS", 100)
    clicks = [(i, 1, i, "10.0.0.1", "u") for i in range(60)]
    convs = [(1000 + i, 1, 100, "10.0.0.2", "u") for i in range(40)]
    pairs = A.candidate_pairs(*_frames(spark, clicks, convs))
    sizes = pairs.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r[1] for r in sizes) == 60 * 40
    assert max(r[1] for r in sizes) <= 60 * 40 / 4


def test_cells_copy_arrays_and_not_rows(spark, monkeypatch):
    """A busy key's rows are copied as few arrays, in no more cells than there are tasks."""
    monkeypatch.setattr(A, "HOT_KEY_PAIRS", 10)
    monkeypatch.setattr(A, "PAIR_TASKS", 6)
    met, split = [], A._salt_hot_keys
    monkeypatch.setattr(A, "_salt_hot_keys", lambda *rows: met.append(split(*rows)) or met[0])
    clicks = [(i, 1, i, "10.0.0.1", "u") for i in range(60)] * 2
    convs = [(1000 + i, 1, 30, "10.0.0.2", "u") for i in range(40)]
    assert A.ipv4_pair_distance(*_frames(spark, clicks, convs)).count() == 30 * 40
    assert met[0][0].count() <= 12 and met[0][1].count() <= 12


def test_hot_keys_split_over_salts(spark, monkeypatch):
    """Forcing every key to be hot must not change a single winner."""
    monkeypatch.setattr(A, "HOT_KEY_PAIRS", 3)
    clicks, convs = _random_rows(7)
    conv_df, click_df = _frames(spark, clicks, convs)
    got = {r["conversion_id"]: r["click_id"] for r in A.attribute(conv_df, click_df).collect()}
    assert got == _brute_force(clicks, convs)


@pytest.mark.parametrize("hot_pairs", [None, 3])
def test_one_row_per_conversion(spark, monkeypatch, hot_pairs):
    """Redelivered conversions, exact-address winners and split hot keys still give one row each."""
    if hot_pairs is not None:
        monkeypatch.setattr(A, "HOT_KEY_PAIRS", hot_pairs)
    clicks, convs = _random_rows(5)
    convs = convs + convs[::3]
    conv_df, click_df = _frames(spark, clicks, convs)
    rows = A.attribute(conv_df, click_df).select("conversion_id").collect()
    assert len(rows) == len({v[0] for v in convs})
    assert {r[0] for r in rows} == {v[0] for v in convs}


def test_counts_without_pairs_match_pair_counts(spark):
    clicks, convs = _random_rows(11)
    conv_df, click_df = _frames(spark, clicks, convs)
    counts = {r[0]: r[1] for r in A.candidate_click_counts(conv_df, click_df, bucket_ms=7).collect()}
    pairs = A.candidate_pairs(conv_df, click_df).groupBy("conversion_id").count().collect()
    expected = {v[0]: 0 for v in convs}
    expected.update({r[0]: r[1] for r in pairs})
    assert counts == expected


def test_clicks_are_counted_after_one_shuffle(spark):
    """Copies and clicks of one instant count right, and clicks pass through a single aggregation."""
    clicks = [(i, 1, i // 3, "10.0.0.1", "u") for i in range(30)] * 2
    convs = [(1000 + i, 1, i, "10.0.0.2", "u") for i in range(12)]
    conv_df, click_df = _frames(spark, clicks, convs)
    counts = A.candidate_click_counts(conv_df, click_df, bucket_ms=4).collect()
    assert {r[0]: r[1] for r in counts} == {1000 + i: 3 * min(i, 10) for i in range(12)}
    events = A._click_count_events(click_df, list(A.DEFAULT_KEYS), "click_id", "ts_ms", "ip")
    events.collect()
    assert events._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1


def test_salted_plan_matches_sql_on_real_tables(spark, monkeypatch):
    monkeypatch.setattr(A, "HOT_KEY_PAIRS", 50)
    from clickpath.plans.attribution import _attributed

    data_dir = os.path.join(data_root(), "sf0.01")
    df = _attributed(spark, data_dir).select("conversion_id", "click_id", "distance", "is_ipv4")
    compare_with_sql(df, data_dir, load("attribute_conversions"))


def _reason_brute_force(clicks, convs):
    winners = _brute_force(clicks, convs)
    out = {}
    for vid, vad, vts, vip, vua in convs:
        if winners[vid] is not None:
            continue
        if None in (vad, vts, vip, vua):
            out[vid] = "missing_field"
            continue
        earlier = [c for c in clicks if None not in c[1:] and c[1] == vad and c[4] == vua and c[2] < vts]
        if not earlier:
            out[vid] = "no_earlier_click"
        elif not [c for c in earlier if _is_v4(c[3]) == _is_v4(vip)]:
            out[vid] = "no_same_family_click"
        else:
            out[vid] = "no_comparable_click"
    return out


@pytest.mark.parametrize("seed", [4, 5])
def test_unattributed_reasons_against_brute_force(spark, seed):
    clicks, convs = _random_rows(seed)
    conv_df, click_df = _frames(spark, clicks, convs)
    attributed = A.attribute(conv_df, click_df)
    got = {r["conversion_id"]: r["reason"] for r in A.unattributed_reasons(conv_df, click_df, attributed).collect()}
    assert got == _reason_brute_force(clicks, convs)


def test_join_load_counts(spark):
    clicks, convs = _random_rows(6)
    conv_df, click_df = _frames(spark, clicks, convs)
    load = A.join_load(conv_df, click_df, pairs_per_task=10).collect()
    assert load
    for r in load:
        assert r["max_pairs"] == r["conversions"] * r["clicks"]
        assert r["salts"] == (1 if r["max_pairs"] <= 10 else -(-r["max_pairs"] // 10))
    total = sum(r["conversions"] for r in load)
    usable = {v[0] for v in convs if None not in v}
    assert total <= len(usable)
