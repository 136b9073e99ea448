"""Collapse redelivered records to one row per identity.

Both are single hash aggregations with map-side partial aggregation, so a
record delivered many times is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_clicks(clicks: DataFrame) -> DataFrame:
    """One row per click; copies of a click are identical in every column.

    A key-only hash aggregation over all columns removes the copies with
    map-side partial aggregation; rows that differ in any column, click id
    included, are never merged.
    """
    return clicks.distinct()


def dedupe_conversions(
    conversions: DataFrame, key: str = "conversion_id", arrival: str = "received_at"
) -> DataFrame:
    """One row per ``conversion_id``: its first-arrived copy, with that earliest arrival time.

    Redeliveries agree on every other column; should they not, the first
    arrival's values are kept (ties to the smallest values, nulls first).
    """
    others = [c for c in conversions.columns if c not in (key, arrival)]
    first = F.min(F.struct(F.col(arrival), *[F.col(c) for c in others])).alias("_first")
    return conversions.groupBy(key).agg(first).select(
        *[F.col(key) if c == key else F.col(f"_first.{c}").alias(c) for c in conversions.columns]
    )
