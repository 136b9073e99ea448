"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: A word is a maximal run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, whatever the locale."""
    return F.translate(text, UPPER, UPPER.lower())


def running_total(
    rows: DataFrame, group: list[str], chunk: str, order: list[str], value: Column, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same group.

    Rows are ordered by ``chunk`` and then by ``order``. A chunk is summed in
    one task; whole chunks contribute through their totals, so a group may be
    far larger than a task. ``rows`` is read twice and should be stored.
    """
    valued = rows.withColumn("_value", value)
    totals = valued.groupBy(*group, chunk).agg(F.sum("_value").alias("_total"))
    earlier = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(c).alias(f"_{c}") for c in (*group, chunk)],
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*group, chunk)]
    within = Window.partitionBy(*group, chunk).orderBy(*order)
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    return (
        valued.join(offsets, same)
        .withColumn(name, F.col("_offset") + F.coalesce(F.sum("_value").over(before), F.lit(0)))
        .drop("_value", "_offset", *[f"_{c}" for c in (*group, chunk)])
    )


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables that end where a group of equal ``keys`` ends; the rows must be sorted by them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        # The last group may go on in the next batch.
        start = int(np.argmax(np.logical_and.reduce([c == c[-1] for c in columns])))
        if held and any(h != c[0] for h, c in zip((held[-1].column(k)[-1].as_py() for k in keys), columns)):
            yield pa.Table.from_batches(held)
            held = []
        if start:
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
