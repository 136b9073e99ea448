"""Exact duplicates against a dictionary of texts. All texts are made up."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickpath.llm import exact_dedup


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    out = []
    for doc_id, text in rows:
        own = groups[text or ""]
        keep = max((i for i in own if i is not None), default=None)
        out.append((doc_id, keep, len(own), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=repr)


ODD = [(i, f"text {i % 7}") for i in range(40)] + [
    (50, None), (51, ""), (52, " "), (53, "long " * 9000), (54, "long " * 9000), (55, "long " * 8999), (None, "text 1"),
    (None, "no id"), (None, "no id"), (56, "repeated row"), (56, "repeated row"), (57, "äöü"), (58, "äöü")]


@pytest.mark.parametrize("key_bits, bucket_bytes, held", [(64, 1 << 20, 1 << 20), (2, 50, 1), (5, 2000, 100)])
def test_equals_dictionary(spark, monkeypatch, key_bits, bucket_bytes, held):
    monkeypatch.setattr(exact_dedup, "HELD_BYTES", held)
    docs = spark.createDataFrame([(*r, 1, "x") for r in ODD], "doc_id bigint, text string, key int, bucket string")
    found = exact_dedup.find_equal_texts(docs.repartition(3), key_bits=key_bits, bucket_bytes=bucket_bytes)
    assert sorted(map(tuple, found.collect()), key=repr) == expected(ODD)


def test_equals_dictionary_on_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = exact_dedup.document_exact_duplicates(spark, sf001)
    assert sorted(map(tuple, found.collect()), key=repr) == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_equal_after_a_change(spark):
    docs = spark.createDataFrame([(1, "A b"), (2, "a B"), (3, "c")], "doc_id bigint, text string")
    kept = exact_dedup.find_equal_texts(docs, F.lower("text")).where("kept").collect()
    assert sorted(r.doc_id for r in kept) == [2, 3]


def test_directory_doubles_only_where_buckets_are_overfull(spark):
    # Keys of the upper half are four times as many as those of the lower one.
    keys = spark.range(5000).select(
        F.expr("shiftleft(id * 9007199254740993, 1)").alias("spread"), "id").select(
        F.expr("if(id % 5 = 0, shiftrightunsigned(xxhash64(id), 1), xxhash64(id) | shiftleft(1L, 63))").alias("key"),
        F.lit(10).alias("bytes"))
    pointers, bits = exact_dedup.directory(keys, 5000)
    rows = pointers.withColumn("upper", F.expr(f"pointer >= {1 << (bits - 1)}")).groupBy("upper").agg(F.max("depth").alias("depth")).collect()
    depth = {r.upper: r.depth for r in rows}
    assert depth[True] > depth[False]
    loads = keys.withColumn("pointer", F.expr(f"shiftrightunsigned(key, {64 - bits})")).join(pointers, "pointer")
    assert loads.groupBy("bucket").agg(F.sum("bytes").alias("n")).where("n > 5010").count() == 0


def test_no_documents(spark):
    assert exact_dedup.find_equal_texts(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
