"""Ranked search against a version that scores every pair. All texts are made up."""

import math
import re
from collections import Counter

import pytest

from clickpath.llm import ranked_search


def terms(text):
    return [t.translate({i: i + 32 for i in range(65, 91)}) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def expected(docs, queries, results=20):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = [c for _, c in counts if c]
    total, words = len(held), sum(sum(c.values()) for c in held)
    holding = Counter(t for c in held for t in c)
    out = []
    for item_id, text in queries:
        scored = []
        for doc_id, own in counts:
            m = 100 - 25 + 25 * sum(own.values()) * total // max(1, words)
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
                * (1_000_000_000 * own[t] // (1000 * own[t] + 12 * m)) for t in terms(text) if own[t])
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:results], 1)]
    return sorted(out, key=repr)


DOCS = [(i, " ".join(f"w{i * j % 13}" for j in range(i % 9 + 1))) for i in range(80)] + [
    (100, None), (101, ""), (102, "... --- !"), (103, "w1 " * 5000 + "W2"), (104, "ÄÖ äö straße"), (None, "w1 w2 rare"),
    (105, "repeated w3"), (105, "repeated w3"), (106, "rare")]
QUERIES = [(1, "w1 w2 w2"), (2, None), (3, ""), (4, "rare ÄÖ"), (5, "w1 w2 w2"), (None, "w5"), (6, "unknown"), (7, "w3-w4_W5 repeated")]


@pytest.mark.parametrize("visit, block, results", [(2048, 500, 20), (3, 2, 4)])
def test_equals_all_pairs(spark, monkeypatch, visit, block, results):
    monkeypatch.setattr(ranked_search, "VISIT_DOCUMENTS", visit)
    docs = spark.createDataFrame([(*r, 1, "x") for r in DOCS], "doc_id bigint, text string, m int, terms string")
    queries = spark.createDataFrame([(*r, 1) for r in QUERIES], "item_id bigint, text string, query int")
    found = ranked_search.search(docs, queries, results, block)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == expected(DOCS, QUERIES, results)


def test_equals_all_pairs_on_documents(spark, sf0001):
    docs, queries = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("documents", "benchmark"))
    found = ranked_search.benchmark_search(spark, sf0001).collect()
    assert sorted(map(tuple, found), key=repr) == expected(
        [(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in queries.collect()])


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id bigint, item_id bigint, text string")
    some = spark.createDataFrame([(1, 1, "w1")], "doc_id bigint, item_id bigint, text string")
    assert ranked_search.search(none, some).count() == 0
    assert ranked_search.search(some, none).count() == 0
