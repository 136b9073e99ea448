"""Groups of equal texts, found with an extendible-hash index on shared files.

Each text has a 64-bit key, and buckets are ranges of keys. The directory starts
at the depth at which buckets would be full on average, and doubles while one is
overfull: that bucket splits at its next key bit, the others get a second pointer.
Each bucket goes to one owner task, which chains texts that collide on a key and
tells them apart by their bytes. What a task has read of one text travels to the
owner as a single entry, so a text that a third of all documents share costs its
owner little more than any other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickpath.llm.common import read
from clickpath.sources.storage import cut_lineage

#: Text that a bucket holds, besides its longest text.
BUCKET_BYTES = 8 << 20

#: Times that the directory may double after its start.
DOUBLINGS = 5

#: Directory entries that are sent to every task; a larger directory is joined by a shuffle.
BROADCAST_POINTERS = 1_000_000

#: Text that a task holds back to join equal texts.
HELD_BYTES = 32 << 20


def _first_bits(key: Column, bits: int) -> Column:
    # Shifting a number by all its 64 bits would leave it as it is.
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("bigint")


def directory(entries: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> tuple[DataFrame, int]:
    """Pointers from the first bits of a key to buckets, and the number of those bits.

    ``entries`` has a ``key`` and the ``bytes`` of its text. Columns: pointer,
    bucket (the first of its pointers) and depth (key bits that its keys share).
    """
    keys = entries.groupBy("key").agg(F.max("bytes").alias("bytes"))
    total = entries.agg(F.sum("bytes")).first()[0] or 0
    start = max(0, math.ceil(math.log2(max(1, total / bucket_bytes))))
    bits = start + DOUBLINGS
    pointers = cut_lineage(keys.groupBy(_first_bits(F.col("key"), bits).alias("pointer")).agg(
        F.sum("bytes").alias("bytes"), F.max("bytes").alias("longest"))).withColumn("depth", F.lit(start))
    for depth in range(start, bits):
        bucket = Window.partitionBy(F.shiftright("pointer", bits - depth))
        # Splitting cannot help against one long text.
        overfull = F.sum("bytes").over(bucket) - F.max("longest").over(bucket) > bucket_bytes
        pointers = pointers.withColumn(
            "depth", F.when((F.col("depth") == depth) & overfull, depth + 1).otherwise(F.col("depth")))
    first = F.expr(f"shiftleft(shiftright(pointer, {bits} - depth), {bits} - depth)")
    return pointers.select("pointer", first.alias("bucket"), "depth"), bits


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for the equal texts that a task reads, as far as it can hold them back."""
    held: dict[tuple[int, bytes], list] = {}
    size = 0

    def entries() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([bucket for _, _, bucket in held.values()], pa.int64()), pa.array([key for key, _ in held], pa.int64()),
            pa.array([text for _, text in held], pa.binary()), pa.array([last for last, _, _ in held.values()], pa.int64()),
            pa.array([n for _, n, _ in held.values()], pa.int64())], names=["bucket", "key", "text", "last_id", "n"])

    for batch in batches:
        for bucket, key, text, doc_id in zip(*[batch.column(c).to_pylist() for c in ("bucket", "key", "text", "doc_id")]):
            entry = held.get((key, text))
            if entry is None:
                held[key, text] = [doc_id, 1, bucket]
                size += len(text)
                if size > HELD_BYTES:
                    yield entries()
                    held, size = {}, 0
            else:
                entry[0] = doc_id if entry[0] is None or doc_id is not None and doc_id > entry[0] else entry[0]
                entry[1] += 1
    if held:
        yield entries()


def find_equal_texts(docs: DataFrame, text: Column | None = None, key_bits: int = 64,
                     bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Each document with the one that stays of its group of equal texts.

    Columns: doc_id, keep_id (the largest id of the group), group_size, kept,
    text_sha256. ``text`` is what has to be equal, by default the text as it is;
    null counts as empty. Keys keep the first ``key_bits`` bits of a text's hash.
    Rows without an id stay only if no equal text has one, and then all do.
    Repeated rows of the id that stays cannot be told apart and are all kept.
    """
    value = F.coalesce(F.col("text") if text is None else text, F.lit(""))
    key = _first_bits(F.xxhash64("text"), key_bits)
    rows = docs.select("doc_id", value.alias("text")).withColumn(
        "key", F.shiftleft(key, 64 - key_bits) if key_bits < 64 else key)
    members = cut_lineage(rows.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256"),
                                      F.octet_length("text").alias("bytes")))
    pointers, bits = directory(members, bucket_bytes)
    pointers = cut_lineage(pointers)
    side = F.broadcast(pointers) if pointers.count() <= BROADCAST_POINTERS else pointers
    entries = rows.withColumn("pointer", _first_bits(F.col("key"), bits)).join(side, "pointer").select(
        "bucket", "key", F.col("text").cast("binary").alias("text"), "doc_id",
    ).mapInArrow(_joined, "bucket bigint, key bigint, text binary, last_id bigint, n bigint")
    # Grouping by the text itself compares bytes wherever keys collide; the bucket's owner has all it needs.
    index = cut_lineage(
        entries.repartition("bucket").groupBy("bucket", "key", "text")
        .agg(F.max("last_id").alias("keep_id"), F.sum("n").alias("group_size"))
        .select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    groups = index.where("group_size > 1").select("key", "text_sha256", "keep_id", "group_size")
    size = F.coalesce("group_size", F.lit(1).cast("bigint"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return members.join(groups, ["key", "text_sha256"], "left").select(
        "doc_id", keep.alias("keep_id"), size.alias("group_size"), F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal texts in the whole documents table."""
    return find_equal_texts(read(spark, data_dir, "documents"))
