"""Log field extraction on hand-made lines with known answers."""

from __future__ import annotations

import pytest

from clickpath.functions import logs as L

AD_ID_CASES = [
    ("hpstream-a-c123", 123),
    ("hpstream-a-c007", 7),
    ("hpstream-a-c1 foo-c9", 9),
    ("hpstream-a-c12 x-cache", -1),
    ("hpstream-a-c99999999999999999999", -1),
    ("hpstream-c5", -1),
    ("HPSTREAM-a-c5", -1),
    ("hpstream HPSTREAM-a-C5", 5),
    (None, -1),
    ("{}", -1),
    # a line break ends a match: the second line's id is found on its own
    ("hpstream-a-c1\nhpstream-b-c2", 2),
    ("hpstream-a-\nc3", -1),
    ("hpstream-x-c9223372036854775807", 9223372036854775807),
    ("hpstream-x-c9223372036854775808", -1),
]

BID_CASES = [
    ("hpstream bid=[a] bid=[b]", "b"),
    ("hpstream bid=[a] bid=[]", ""),
    ("hpstream maxbid=[7]", "7"),
    ("hpstream bid=[abc", ""),
    ("hpstream BID=[x]", ""),
    ("bid=[x]", ""),
    (None, ""),
    ("hpstream bid=[a bid=[b]", "a bid=[b"),
    ("hpstream bid=[a\nb]", ""),
]

UA_CASES = [
    ("User-Agent=[A] user-agent=[B]", "B"),
    ("user-agent=[abc", "abc"),
    ("user-agent=[App [v1] x]", "App [v1"),
    (None, ""),
    ("user-agent=[]", ""),
    ("user-agent=[multi\nline]", "multi\nline"),
    ("GET /x user-agent=[Foo/1.0] ref=https://a.example/", "Foo/1.0"),
]

IPV4_CASES = [
    ("255.255.255.255", True),
    ("10.0.0.256", False),
    ("10.01.0.1", False),
    ("0.1.2.3", False),
    ("::ffff:1.2.3.4", False),
    (None, False),
    ("", False),
    (" 10.4.5.6", False),
    ("10.1.2.3\n", False),
    ("1.0.0.0", True),
    ("10.4.5", False),
]


def _apply(spark, cases, fn):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, raw string")
    got = {r["i"]: r["v"] for r in df.select("i", fn("raw").alias("v")).collect()}
    return [(cases[i][0], got[i], cases[i][1]) for i in range(len(cases))]


@pytest.mark.parametrize(
    "cases,fn",
    [
        (AD_ID_CASES, L.extract_ad_id),
        (BID_CASES, L.extract_bid),
        (UA_CASES, L.extract_user_agent),
        (UA_CASES, L.extract_url_info),
        (IPV4_CASES, L.is_ipv4),
    ],
)
def test_extractors(spark, cases, fn):
    for raw, got, expected in _apply(spark, cases, fn):
        assert got == expected, (raw, got, expected)


def test_quarantine_reasons(spark):
    df = spark.createDataFrame(
        [(None,), ("no marker",), ("hpstream but no id",), ("hpstream-a-c5",)], "raw string"
    )
    got = [r[0] for r in df.select(L.ad_id_quarantine_reason("raw")).collect()]
    assert got == ["null_raw", "no_marker", "no_ad_id", None]


def test_enrichment_keeps_copies_and_sentinels(spark):
    from clickpath.plans.logs import enrich

    rows = [(1, None, "h", None, None), (1, None, "h", None, None), (2, None, "H ", "hpstream-a-c4 bid=[x]", "1.2.3.4")]
    lines = spark.createDataFrame(rows, "line_id long, logged_at timestamp, source_host string, raw string, client_ip string")
    out = sorted(enrich(lines).collect(), key=lambda r: r["line_id"])
    assert len(out) == 3
    assert (out[0]["ad_id"], out[0]["bid"], out[0]["user_agent"], out[0]["is_ipv4"]) == (-1, "", "", False)
    assert (out[2]["ad_id"], out[2]["bid"], out[2]["source_host"], out[2]["is_ipv4"]) == (4, "x", "H ", True)
