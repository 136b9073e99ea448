"""Exact removal of repeated passages, whatever their bounds, with a Burrows-Wheeler transform.

Every string of ``LENGTH`` bytes is keyed by the smallest hash of the short
strings in it, so equal ones share a key wherever they stand. Stretches with one
key that are equal as a whole are settled at once. Those that differ are brought
together by key; breadth-first backward extension then tells which of their
strings have a common prefix of ``LENGTH`` bytes. Keys with more text than a task
should hold are settled by a digest of every string instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.common import read, whole_groups
from clickpath.llm.shingles import byte_sums, mix
from clickpath.sources.storage import cut_lineage

LENGTH = 100

#: Bytes of the short strings, and how many of them a long one has.
GRAM = 16
GRAMS = LENGTH - GRAM + 1

#: Text that is transformed at once, if no group needs more. The arrays for so
#: much fit the cache of a processor.
BLOCK_BYTES = 1 << 16

#: Text of one key that is transformed in one task.
LARGE_BYTES = 4 << 20

STRETCH = ["key", "digest", "doc_id", "start", "count", "periodic"]
STRETCH_TYPE = "key long, digest long, doc_id long, start int, count int, periodic boolean"


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def stretches(text: bytes) -> tuple[np.ndarray, ...]:
    """Runs of start positions whose long strings have one key.

    Returns for each run its key, a digest of all its text, its first position,
    their number, and whether a long string of the run repeats within the text.
    """
    if len(text) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    line = np.frombuffer(text, np.uint8)
    part = line.astype(np.uint64)
    for width in (1, 2, 4):
        part = part[:-width] | (part[width:] << np.uint64(8 * width))
    grams = mix(part[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ mix(part[8:]))
    # The smallest of each GRAMS neighbours, from running minima of blocks.
    size = -(-len(grams) // GRAMS) * GRAMS
    blocks = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(grams)] = grams
    blocks = blocks.reshape(-1, GRAMS)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(line) - LENGTH + 1
    keys = np.minimum(behind[:count], ahead[GRAMS - 1:GRAMS - 1 + count])
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    ends = np.concatenate([starts[1:], [count]])
    sums, inverse = byte_sums(line)
    digests = mix((sums[ends + LENGTH - 1] - sums[starts]) * inverse[starts]) + ends.astype(np.uint64) - starts.astype(np.uint64)
    periodic = np.zeros(len(starts), bool)
    longs = (sums[LENGTH:LENGTH + count] - sums[:count]) * inverse[:count]
    ordered = np.sort(longs)
    if (twice := ordered[1:][ordered[1:] == ordered[:-1]]).size:
        periodic[np.searchsorted(starts, np.flatnonzero(np.isin(longs, twice)), side="right") - 1] = True
    return keys[starts].view(np.int64), digests.view(np.int64), starts, ends - starts, periodic


def _stretches(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                found = [stretches(_bytes(t)) for t in part.column("text").to_pylist()]
                ids = np.repeat(part.column("doc_id").to_numpy(), [len(f[0]) for f in found])
                key, digest, start, count, periodic = (np.concatenate(c) for c in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(digest), pa.array(ids), pa.array(start.astype(np.int32)),
                     pa.array(count.astype(np.int32)), pa.array(periodic.astype(bool))], names=STRETCH)

    return docs.select("doc_id", "text").mapInArrow(run, STRETCH_TYPE)


def _settle(found: DataFrame) -> DataFrame:
    """Keep the stretches that repeat (``open`` false) or that may do so in part (true)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settled(rows: pa.RecordBatch, open_: np.ndarray, chosen: np.ndarray) -> pa.RecordBatch:
            columns = [rows.column(c) for c in ("key", "doc_id", "start", "count")]
            return pa.RecordBatch.from_arrays(
                [*columns, pa.array(open_)], names=["key", "doc_id", "start", "count", "open"]).filter(pa.array(chosen))

        # A key may have more rows than fit in memory. Only its first row waits
        # until another digest or another key follows.
        waiting, last = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            key, digest = (batch.column(c).to_numpy() for c in ("key", "digest"))
            periodic = batch.column("periodic").to_numpy(zero_copy_only=False)
            new_key = np.concatenate([[last is None or key[0] != last[0]], key[1:] != key[:-1]])
            first = new_key | np.concatenate([[last is None or digest[0] != last[1]], digest[1:] != digest[:-1]])
            group = np.cumsum(new_key)  # 0 for the key that the batch before ended with
            others = np.bincount(group, first & ~new_key, minlength=group[-1] + 1) > 0
            if waiting is not None and (others[0] or group[-1]):
                open_ = np.array([others[0] or waiting.column("periodic")[0].as_py()])
                yield settled(waiting, open_, open_)
                waiting = None
            open_ = first & (~new_key | others[group] | periodic)
            chosen = open_ | ~first
            if group[-1] and not others[-1]:
                at = int(np.flatnonzero(new_key)[-1])
                waiting, chosen[at] = batch.slice(at, 1), False
            last = key[-1], digest[-1]
            yield settled(batch, open_, chosen)
        if waiting is not None:
            open_ = waiting.column("periodic").to_numpy(zero_copy_only=False)
            yield settled(waiting, open_, open_)

    ordered = found.repartition("key").sortWithinPartitions("key", "digest", "doc_id", "start")
    return ordered.mapInArrow(run, "key long, doc_id long, start int, count int, open boolean")


def _suffix_ranks(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first 128 symbols, and the place of each."""
    part = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        part = (part[:-width] << np.uint64(8 * width)) | part[width:]
    key, width = part[:len(text)], 8
    while True:
        order = np.argsort(key)
        rank = np.empty(len(text), np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        if width >= 128 or rank[order[-1]] == len(text) - 1:
            place = np.empty(len(text), np.int64)
            place[order] = np.arange(len(text))
            return order, place
        following = np.zeros(len(text), np.int64)
        following[:-width] = rank[width:] + 1
        key = rank * (len(text) + 1) + following
        width *= 2


def common_prefix_classes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in sorted order, and the class of each: equal if ``length`` symbols agree.

    A border between neighbours whose common prefix has n symbols is found in
    step n + 1. Putting one symbol before all suffixes (the step backward in the
    transform) keeps their order, so two neighbours part one symbol later than
    the suffixes that follow their first symbols, if any border lies between
    those. After ``length`` steps the search stops.
    """
    order, place = _suffix_ranks(text)
    border = np.concatenate([[1], text[order][1:] != text[order][:-1]]).astype(np.int32)
    after = place[np.minimum(order + 1, len(text) - 1)]
    low, high = np.minimum(after[:-1], after[1:]), np.maximum(after[:-1], after[1:])
    undecided = np.flatnonzero(border == 0)
    low, high = low[undecided - 1], high[undecided - 1]
    borders, known = np.cumsum(border, dtype=np.int32), 0
    for step in range(1, length):
        if borders[-1] == known:
            break
        known = borders[-1]
        parted = borders.take(high) != borders.take(low)
        border[undecided[parted]] = 1
        if step % 8 == 1:
            undecided, low, high = undecided[~parted], low[~parted], high[~parted]
        np.cumsum(border, out=borders)
    return order, borders - 1


def _may_repeat(texts: list[bytes], counts: np.ndarray) -> np.ndarray:
    """Which texts share the digest of a long string with another place; the others share no string."""
    sums, inverse = byte_sums(np.frombuffer(b"".join(texts), np.uint8))
    begins = np.cumsum([0, *map(len, texts[:-1])])
    owner = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + begins[owner]
    digests = (sums[at + LENGTH] - sums[at]) * inverse[at]
    order = np.argsort(digests)
    same = digests[order][1:] == digests[order][:-1]
    chosen = np.zeros(len(texts), bool)
    chosen[owner[order[1:][same]]] = True
    chosen[owner[order[:-1][same]]] = True
    return chosen


def _repeats(texts: list[bytes], docs: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs (doc_id, start, end) of long strings that also start earlier in some stretch."""
    chosen = _may_repeat(texts, counts)
    if not chosen.any():
        return
    texts = [t for t, c in zip(texts, chosen.tolist()) if c]
    docs, starts, counts = docs[chosen], starts[chosen], counts[chosen]
    line = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    order, classes = common_prefix_classes(line, LENGTH)
    owner = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    by_place = np.empty(len(line), np.int64)
    by_place[order] = classes
    own_class = by_place[begins[owner] + offset]
    position = starts[owner] + offset
    ranked = np.lexsort([position, docs[owner], own_class])
    later = np.zeros(len(ranked), bool)
    later[ranked[1:]] = own_class[ranked][1:] == own_class[ranked][:-1]
    # Neighbours in one stretch form a run.
    breaks = np.concatenate([[True], (owner[1:] != owner[:-1]) | ~later[:-1]])
    first = np.flatnonzero(later & breaks)
    last = np.flatnonzero(later & np.concatenate([breaks[1:] | ~later[1:], [True]]))
    yield from zip(docs[owner[first]].tolist(), position[first].tolist(), (position[last] + LENGTH).tolist())


def _compare(regions: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compared(tables: list[pa.Table]) -> pa.RecordBatch:
            table = pa.concat_tables(tables)
            spans = list(_repeats(table.column("text").to_pylist(), *(
                table.column(c).to_numpy().astype(np.int64) for c in ("doc_id", "start", "count"))))
            columns = list(zip(*spans)) or [(), (), ()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))],
                names=["doc_id", "start", "end"])

        held, size = [], 0
        for table in whole_groups(batches, ["key"]):
            held.append(table)
            size += table.column("text").nbytes
            if size > BLOCK_BYTES:
                yield compared(held)
                held, size = [], 0
        if held:
            yield compared(held)

    ordered = regions.repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(run, "doc_id long, start int, end int")


def _compare_large(regions: DataFrame) -> DataFrame:
    """As ``_compare``, by digests of all long strings, so that no task needs the whole of a key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, start, count, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "count", "text"))):
                line, digests = np.frombuffer(text, np.uint8), []
                for symbols in (line, mix(line + np.uint64(1))):
                    sums, inverse = byte_sums(symbols)
                    digests.append(mix((sums[LENGTH:] - sums[:-LENGTH]) * inverse[:count]).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, digests), pa.array(np.full(count, doc)),
                     pa.array(np.arange(start, start + count, dtype=np.int32))], names=["one", "two", "doc_id", "start"])

    strings = regions.mapInArrow(run, "one long, two long, doc_id long, start int")
    place = F.struct("doc_id", "start")
    firsts = strings.groupBy("one", "two").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    return strings.join(firsts, ["one", "two"]).where(place != F.col("first")).select(
        "doc_id", "start", (F.col("start") + LENGTH).alias("end"))


def _regions(work: DataFrame) -> DataFrame:
    """The text of each open stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "found"))):
                raw = _bytes(text)
                rows += [(s["key"], doc, s["start"], s["count"], raw[s["start"]:s["start"] + s["count"] + LENGTH - 1])
                         for s in found if s["open"]]
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             names=["key", "doc_id", "start", "count", "text"])

    return work.mapInArrow(run, "key long, doc_id long, start int, count int, text binary")


def _cut(work: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, digests = [], [], []
            for text, found, more in zip(*(batch.column(c).to_pylist() for c in ("text", "found", "more"))):
                raw = np.frombuffer(_bytes(text), np.uint8)
                edges = np.zeros(len(raw) + 1, np.int64)
                for s in found:
                    if not s["open"]:
                        edges[s["start"]] += 1
                        edges[s["start"] + s["count"] + LENGTH - 1] -= 1
                for s in more or ():
                    edges[s["start"]] += 1
                    edges[s["end"]] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                removed.append(int(gone.sum()))
                spans.append(int((gone & ~np.concatenate([[False], gone[:-1]])).sum()))
                digests.append(hashlib.sha256(raw[~gone].tobytes()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests, pa.string())],
                names=["doc_id", "n_removed", "n_spans", "kept_sha256"])

    return work.select("doc_id", "text", "found", "more").mapInArrow(
        run, "doc_id long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte of a string of 100 bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or before in the same
    one. Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and the
    SHA-256 of what is left. Null and empty texts, and those under 100 bytes,
    lose nothing. Rows of one id come in the order of their texts, and rows
    without an id after all others. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    if not docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        # Numbers in the order of the ids take their place.
        order = F.asc_nulls_last("doc_id")
        rows = cut_lineage(docs.repartitionByRange(order).sortWithinPartitions(order, "text").withColumn(
            "row", F.monotonically_increasing_id()))
        found = remove_repeats(rows.select(F.col("row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row")
        return rows.select("row", "doc_id").join(found, "row").drop("row")
    text = F.coalesce("text", F.lit(""))
    whole = cut_lineage(docs.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("sha256")))
    # Of equal texts only the first is searched; the others are gone as a whole.
    firsts = whole.groupBy("sha256").agg(F.min("doc_id").alias("first"))
    copies = cut_lineage(whole.join(firsts, "sha256").where("doc_id <> first AND n_bytes >= 100").select("doc_id"))
    unique = docs.select("doc_id", "text").join(copies, "doc_id", "left_anti")

    found = cut_lineage(_settle(_stretches(unique)))
    by_doc = found.groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "count", "open")).alias("found"))
    work = cut_lineage(docs.select("doc_id", "text").join(by_doc, "doc_id"))
    large = cut_lineage(found.where("open").groupBy("key").agg(F.sum(F.col("count") + LENGTH - 1).alias("bytes"))
                        .where(F.col("bytes") > LARGE_BYTES).select("key"))
    regions = _regions(work)
    if large.isEmpty():
        spans = _compare(regions)
    else:  # there are few, as each has much text
        spans = _compare(regions.join(F.broadcast(large), "key", "left_anti")).union(
            _compare_large(regions.join(F.broadcast(large), "key", "left_semi")))
    more = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("more"))
    cut = _cut(work.join(more, "doc_id", "left")).unionByName(copies.join(whole, "doc_id").select(
        "doc_id", F.col("n_bytes").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"),
        F.sha2(F.lit(""), 256).alias("kept_sha256")))
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of the whole documents table."""
    return remove_repeats(read(spark, data_dir, "documents"))
