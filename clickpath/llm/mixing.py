"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots. A golden-ratio sequence visits the unit
interval evenly; the interval is shared out among the sources by their targets,
so every stretch of the sequence holds each source in its proportion. The n-th
slot of a source takes the n-th block of its shuffled words, from the start
again when all blocks are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickpath.llm.common import WORD, read, running_total
from clickpath.sources.storage import cut_lineage

#: Words in a block. Smaller blocks meet the targets of small sources better.
BLOCK_WORDS = 64

#: How often a document may be used.
MAX_EPOCHS = 3

#: Cells of the unit interval, in which slots find their source by equality.
CELLS = 4096

#: Slots or documents whose order is settled in one task.
CHUNK_ROWS = 16384

GOLDEN = (math.sqrt(5) - 1) / 2


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``weight`` and ``target`` to a table with a row for each source.

    Weights are 1, 2, 3 and again 1 by the order of ``source``, null last. The
    targets share the sum of ``source_size`` by weight; none is above
    ``max_epochs`` times its source, and what is cut off goes to the others.
    """
    every = Window.orderBy(F.lit(0))  # the table has a row for each source, not for each document
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sources.withColumn("weight", (F.row_number().over(named) - 1) % 3 + 1).withColumn(
        "cap", F.col("source_size") * max_epochs)
    # Sources reach their caps in the order of cap / weight. With the first k
    # capped, the rest shares what they leave at one rate for each unit of weight.
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    rated = weighed.withColumn("_rate", left / weight)
    holds = F.when(F.col("_rate") <= F.col("cap") / F.col("weight"), F.col("_rate"))
    rate = F.first(holds, ignorenulls=True).over(
        filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.coalesce(rate, F.lit(math.inf)))
    return rated.withColumn("target", target).drop("_rate", "cap")


def _golden_point(slot: Column) -> Column:
    """The fractional part of ``slot`` times the golden ratio, in two steps to keep it exact."""
    high, low = F.shiftright(slot, 20), slot.bitwiseAND((1 << 20) - 1)
    return (high * math.modf(GOLDEN * (1 << 20))[0] + low * GOLDEN) % 1.0


def slot_schedule(spark: SparkSession, shares: DataFrame, slots: int) -> DataFrame:
    """Slots 0 to ``slots`` - 1, each with its ``source_no`` and its ``rank`` in that source.

    ``shares`` has ``source_no`` and its interval ``low`` to ``high`` of 0 to 1.
    """
    ends = [F.least(F.floor(F.col(c) * CELLS), F.lit(CELLS - 1)) for c in ("low", "high")]
    cells = shares.withColumn("cell", F.explode(F.sequence(*ends)))
    points = spark.range(slots).select(F.col("id").alias("slot"), _golden_point(F.col("id")).alias("point"))
    owned = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(cells, "cell")
        .where((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
        .select("slot", "source_no", F.floor(F.col("slot") / CHUNK_ROWS).alias("chunk"))
    )
    return running_total(cut_lineage(owned), ["source_no"], "chunk", ["slot"], F.lit(1), "rank")


def mix_documents(docs: DataFrame, block_words: int = BLOCK_WORDS,
                  max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Say how many words of each document the mix takes, repeats counted.

    Returns a row for each row of ``docs`` with doc_id, size (words), source_size,
    target (of the source) and taken. Null and empty texts have no words and give
    none. Repeated rows count as documents of their own. A null source is a
    source. Other columns are ignored. The result depends on the rows alone.
    """
    spark = docs.sparkSession
    sized = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    slim = cut_lineage(sized.withColumn("row", F.monotonically_increasing_id()))
    totals = slim.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    blocks = F.greatest(F.ceil(F.col("source_size") / block_words), F.lit(1))
    needed = F.when(F.col("source_size") > 0, F.col("target") * F.col("blocks") / F.col("source_size")).otherwise(0.0)
    upto = Window.orderBy("source_no")
    sources = cut_lineage(
        source_targets(totals, max_epochs)
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("blocks", blocks).withColumn("needed", needed)
        .withColumn("upto", F.sum("needed").over(upto)))
    whole = sources.agg(F.sum("needed").alias("slots"), F.sum("rows").alias("rows")).first()
    slots = math.ceil(whole.slots or 0)

    shares = sources.where("needed > 0").select(
        "source_no", ((F.col("upto") - F.col("needed")) / (whole.slots or 1)).alias("low"),
        (F.col("upto") / (whole.slots or 1)).alias("high"))
    uses = (
        slot_schedule(spark, shares, slots)
        .join(sources.select("source_no", "blocks"), "source_no")
        .where(F.col("rank") < F.col("blocks") * max_epochs)
        .groupBy("source_no", (F.col("rank") % F.col("blocks")).alias("block"))
        .agg(F.count("*").alias("uses"))
    )

    # The words of a source, in shuffled order of its documents, make one line
    # that is cut into blocks of equal length.
    chunk_bits = max(0, math.ceil(math.log2(max(1, (whole.rows or 0) / CHUNK_ROWS))))
    line = running_total(
        slim.withColumn("key", F.xxhash64("doc_id", F.lit("mix")))
        .withColumn("chunk", F.shiftright(F.shiftright("key", 1), 63 - chunk_bits) if chunk_bits else F.lit(0)),
        ["source"], "chunk", ["key", "size", "row"], F.col("size"), "start",
    ).join(sources.select(F.col("source").alias("_source"), "source_no", "source_size", "target", "blocks"),
           F.col("source").eqNullSafe(F.col("_source")))
    line = cut_lineage(line.select("row", "doc_id", "size", "start", "source_no", "source_size", "target", "blocks"))

    def edge(block: Column) -> Column:
        return F.floor(block * F.col("source_size") / F.col("blocks"))

    first = F.greatest(F.floor(F.col("start") * F.col("blocks") / F.col("source_size")) - 1, F.lit(0))
    last = F.least(F.floor((F.col("start") + F.col("size")) * F.col("blocks") / F.col("source_size")) + 1,
                   F.col("blocks") - 1)
    pieces = (
        line.where("size > 0")
        .withColumn("block", F.explode(F.sequence(first, last)))
        .withColumn("words", F.least(F.col("start") + F.col("size"), edge(F.col("block") + 1))
                    - F.greatest(F.col("start"), edge(F.col("block"))))
        .where("words > 0").select("row", "source_no", "block", "words")
    )
    taken = pieces.join(uses, ["source_no", "block"]).groupBy("row").agg(
        F.sum(F.col("words") * F.col("uses")).alias("taken"))
    return line.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of the whole documents table takes."""
    return mix_documents(read(spark, data_dir, "documents"))
