"""Install prediction from raw traffic, model promotion and restated attribution."""

from __future__ import annotations

import shutil

import pytest

from clickpath.operators.nearest import nearest_addresses
from clickpath.plans import attribution


def test_restated_table_equals_a_full_run(spark, sf001, tmp_path):
    path = str(tmp_path / "attribution")
    first = attribution.restate_attribution(spark, sf001, path=path).collect()
    assert sorted(first) == sorted(attribution.restate_attribution(spark, sf001, path=path).collect())
    full = attribution.attribute_conversions(spark, sf001)
    table = attribution.restated_table(spark, path)
    assert table.exceptAll(full).count() == full.exceptAll(table).count() == 0


def test_hot_key_needs_few_comparisons(spark):
    clicks = spark.range(20_000).selectExpr(
        "id as click_id", "7L as key", "id as c_time", "-1 as c_family",
        "array(10, int(id * 7919 % 200), int(id * 104729 % 250), int(id % 251)) as c_octets", "cast(null as array<string>) as c_parts")
    conversions = spark.range(500).selectExpr(
        "id as conversion_id", "7L as key", "15000 + id as v_time", "-1 as v_family",
        "array(10, int(id % 200), int(id * 31 % 250), int(id * 17 % 251)) as v_octets", "cast(null as array<string>) as v_parts")
    near = nearest_addresses(conversions, clicks)
    assert near.count() < 500 * 20 < 500 * 15_000
    assert near.select("conversion_id").distinct().count() == 500
