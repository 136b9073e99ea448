"""Sharding by a k-d tree over document metadata.

The corpus is split at weighted medians, each time along the dimension in
which the part at hand is widest, until every leaf holds its share of bytes.
Shards therefore hold documents with similar metadata and nearly equal sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickpath.llm.common import read, running_total
from clickpath.sources.storage import cut_lineage

#: A position on a dimension has 11 bits for the metadata value, 20 for the
#: text and 20 for the row: a value of any frequency can be divided, and equal
#: texts stay side by side. It is searched in three digits of 17 bits.
VALUE_BITS, TIE_BITS = 11, 20
DIGIT_BITS, DIGITS = 17, 3

#: Rows that one task numbers at a time.
CHUNK_ROWS = 4096


def category(column: str) -> Column:
    """Place a category anywhere in the value range, equal ones together."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(1 << VALUE_BITS))


def magnitude(size: Column) -> Column:
    """Place a count on a logarithmic scale with 32 steps for each doubling."""
    return F.least(F.floor(32 * F.log2(size + 1)), F.lit((1 << VALUE_BITS) - 1))


def _position(axis: str) -> Column:
    return F.get("axes", F.col(axis).cast("int"))


def _median_cuts(points: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each node, the position on its ``axis`` up to which its rows weigh ``rest``.

    A histogram over the first digit of the positions finds the bucket in which
    the weight is reached; the next digit is counted in that bucket only.
    Returns node, axis, left and cut.
    """
    found = nodes.withColumn("bucket", F.lit(0).cast("long"))
    for digit in reversed(range(DIGITS)):
        wanted = found.select("node", "axis", "left", "rest", F.col("bucket").alias("prefix"))
        counted = (
            points.select("node", "axes", "size").join(wanted, "node")
            .where(F.shiftright(_position("axis"), DIGIT_BITS * (digit + 1)) == F.col("prefix"))
            .withColumn("bucket", F.shiftright(_position("axis"), DIGIT_BITS * digit))
            .groupBy("node", "axis", "left", "rest", "bucket").agg(F.sum("size").alias("weight"))
        )
        upto = F.sum("weight").over(Window.partitionBy("node").orderBy("bucket"))
        found = cut_lineage(
            counted.withColumn("before", upto - F.col("weight"))
            .where(F.col("before") < F.col("rest"))
            .groupBy("node", "axis", "left", "rest")
            .agg(F.max(F.struct("bucket", "before", "weight")).alias("at"))
            .select("node", "axis", "left", (F.col("rest") - F.col("at.before")).alias("rest"),
                    "at.bucket", "at.weight"))
    # The last row belongs to the side that it leaves closer to its goal.
    closer = (2 * F.col("rest") < F.col("weight")).cast("long")
    return found.select("node", "axis", "left", (F.col("bucket") - closer).alias("cut"))


def kd_tree_shards(points: DataFrame, dimensions: int, shards: int) -> DataFrame:
    """Set ``node``, which is 0 in all rows, to a shard from 0 to ``shards`` - 1.

    ``points`` also has ``size`` (1 or more) and ``axes``, an array with a
    position for each dimension. It is read five times for each level of the
    tree and stored after it, so it should be stored and slim. The tree's nodes
    are a table too: their number grows with the corpus. ``fill`` counts the
    shards that a node is to become; an odd number is cut in that proportion.
    An empty table stays empty.
    """
    points = points.withColumn("fill", F.lit(shards).cast("long"))
    widths = F.array(*[F.max(F.get("axes", F.lit(i))) - F.min(F.get("axes", F.lit(i)))
                       for i in range(dimensions)])
    # floor(total * left / fill), without a product that could overflow.
    goal = F.expr("total div fill * left + total % fill * left div fill")
    for _ in range((shards - 1).bit_length()):
        nodes = cut_lineage(
            points.where("fill > 1").groupBy("node", "fill")
            .agg(F.sum("size").alias("total"), widths.alias("widths"))
            .withColumn("left", F.expr("fill div 2"))
            .select("node", (F.array_position("widths", F.array_max("widths")) - 1).alias("axis"), "left",
                    F.greatest(goal, F.lit(1)).alias("rest")))
        beyond = F.coalesce(_position("axis") > F.col("cut"), F.lit(False))
        points = cut_lineage(
            points.join(_median_cuts(points, nodes), "node", "left")
            .withColumn("beyond", beyond)
            .withColumn("node", F.col("node") + F.when(F.col("beyond"), F.col("left")).otherwise(0))
            .withColumn("fill", F.when(F.col("beyond"), F.col("fill") - F.col("left"))
                        .otherwise(F.coalesce("left", "fill")))
            .drop("axis", "left", "cut", "beyond"))
    return points


def shard_documents(docs: DataFrame, shards: int | None = None,
                    target_bytes: int | None = None) -> DataFrame:
    """Assign every document a shard and a slot (a gapless number) within it.

    Give the number of ``shards`` or the ``target_bytes`` of one. A document
    weighs the UTF-8 bytes of its text plus 1, so null and empty texts weigh 1;
    they keep a place like any other row, as do repeated rows. Dimensions are
    language, source and length; a missing one counts as a value of its own.
    Other columns are ignored. Returns doc_id, size, text_crc32, shard, slot.
    """
    text = F.coalesce("text", F.lit(""))
    tie = F.shiftleft(F.pmod(F.xxhash64(text), F.lit(1 << TIE_BITS)), TIE_BITS)
    slim = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        category("lang").alias("lang"),
        category("source").alias("source"),
        (tie + F.pmod(F.xxhash64("doc_id"), F.lit(1 << TIE_BITS))).alias("tie"),
    )
    axes = [F.shiftleft(F.col(c).cast("long"), 2 * TIE_BITS) + F.col("tie") for c in ("lang", "source")]
    length = F.shiftleft(magnitude(F.col("size")).cast("long"), 2 * TIE_BITS) + F.col("tie")
    points = cut_lineage(
        slim.select("doc_id", "size", "text_crc32", F.array(*axes, length).alias("axes"),
                    F.lit(0).cast("long").alias("node")))
    total = points.agg(F.count("*").alias("rows"), F.sum("size").alias("size")).first()
    if shards is None:
        shards = max(1, -(-(total["size"] or 0) // target_bytes))
    chunks = max(1, total.rows // (shards * CHUNK_ROWS))
    placed = kd_tree_shards(points, len(axes) + 1, shards).select(
        "doc_id", "size", "text_crc32", F.col("node").cast("int").alias("shard"),
        F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"))
    numbered = running_total(placed, ["shard"], "chunk", ["doc_id", "text_crc32"], F.lit(1), "slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of equal bytes over the whole documents table."""
    sharded = shard_documents(read(spark, data_dir, "documents"), shards=16)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
