"""The next document by id, found without bringing the table into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickpath.sources.storage import cut_lineage

#: Documents whose ids agree but for so many low bits are ordered in one task.
GROUP_BITS = 8


def _circular_next(groups: DataFrame) -> DataFrame:
    """Give each ``first_id`` of a group the group before it; the last comes before the first."""
    parts = cut_lineage(
        groups.repartitionByRange("group").withColumn("part", F.spark_partition_id()))
    inside = Window.partitionBy("part").orderBy("group")
    # One row for each task of the sort, so this window stays small.
    ends = parts.groupBy("part").agg(F.max("group").alias("last"))
    around = Window.orderBy("part")
    ends = ends.select("part", F.coalesce(
        F.lag("last").over(around),
        F.last("last").over(around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    ).alias("last_before"))
    return parts.withColumn("before", F.lag("group").over(inside)).join(ends, "part").select(
        "first_id", F.coalesce("before", "last_before").alias("group"))


def with_next(docs: DataFrame, key: str, derived: dict[str, Column],
              columns: dict[str, str]) -> DataFrame:
    """Add values of the next row by ``key``, a whole number; the first row follows the last.

    ``columns`` maps each new name to the column whose value is taken from the
    next row. ``derived`` columns are computed first, once for each row. Repeated keys follow one another in any order. Rows with a null
    key have no next row and get nulls.
    """
    docs = docs.withColumn("_group", F.shiftright(F.col(key), GROUP_BITS))
    firsts = _circular_next(
        docs.where(F.col(key).isNotNull())
        .groupBy(F.col("_group").alias("group")).agg(F.min(key).alias("first_id")))
    # The first row of each group is also put at the end of the group before it.
    guests = (
        docs.drop("_group").join(firsts, F.col(key) == F.col("first_id"))
        .withColumnRenamed("group", "_group").drop("first_id"))
    rows = docs.withColumn("_guest", F.lit(False)).unionByName(guests.withColumn("_guest", F.lit(True)))
    rows = rows.withColumns(derived)
    following = Window.partitionBy("_group").orderBy("_guest", key)
    return (
        rows.withColumns({name: F.lead(column).over(following) for name, column in columns.items()})
        .where(~F.col("_guest"))
        .drop("_guest", "_group"))
