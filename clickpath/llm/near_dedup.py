"""Near-duplicate documents by fast similarity sketching.

Texts with equal shingle sets become one class. Classes that agree in a band of
their sketches are candidates. Each candidate is first compared with one other
of its band; only classes that stay apart are then compared with one another.
Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.common import read, whole_groups
from clickpath.llm.components import connected_components
from clickpath.llm.shingles import BANDS, BINS, ROWS, band_keys, shingle_set, sketch
from clickpath.sources.storage import cut_lineage

#: Documents are linked if they share at least this much of their shingles, in percent.
SIMILARITY = 85

#: Classes of one band that are compared with one another in one task.
SLICE = 1024


def least_agreeing(similarity: int) -> int:
    """Coordinates in which the sketches of linked documents agree.

    They agree in fewer only once in three million cases: five standard
    deviations below the mean.
    """
    share = similarity / 100
    return int(BINS * share - 5 * (BINS * share * (1 - share)) ** 0.5)


def _sketched(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                sizes, digests, bands, sketches = [], [], [], []
                for text in part.column("text").to_pylist():
                    elements = shingle_set(text)
                    sizes.append(len(elements))
                    bins = sketch(elements).astype(np.uint8) if len(elements) else None
                    digests.append(None if bins is None else hashlib.blake2b(elements.tobytes(), digest_size=16).digest())
                    bands.append(None if bins is None else band_keys(bins))
                    sketches.append(None if bins is None else bins.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                    names=["doc_id", "n_shingles", "digest", "bands", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary")


def _similar(pairs: DataFrame, sketches: DataFrame, least: int) -> DataFrame:
    """The pairs (a, b) whose sketches agree in ``least`` coordinates or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BINS)
                          for c in ("one", "other"))
            near = pa.array((one == other).sum(axis=1) >= least)
            yield batch.select(["a", "b"]).filter(near)

    return (
        pairs.join(sketches.select(F.col("id").alias("a"), F.col("sketch").alias("one")), "a")
        .join(sketches.select(F.col("id").alias("b"), F.col("sketch").alias("other")), "b")
        .select("a", "b", "one", "other").mapInArrow(run, "a long, b long"))


def _confirmed(pairs: DataFrame, texts: DataFrame, similarity: int) -> DataFrame:
    """The pairs that share enough of their full shingle sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column("one"), batch.column("other")):
                sets = shingle_set(one.as_py()), shingle_set(other.as_py())
                shared = len(np.intersect1d(*sets, assume_unique=True))
                linked.append(100 * shared >= similarity * (len(sets[0]) + len(sets[1]) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("one")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b")
        .select("a", "b", "one", "other").mapInArrow(run, "a long, b long"))


def _candidates(parts: np.ndarray, slices: np.ndarray, band: int, sketches: np.ndarray,
                least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Similar members of one band that are in different ``parts``: one's place and those of the others.

    A pair is reported in the first band that it shares only. It meets there, as
    band keys are made from the same bytes. ``parts`` may change on the way.
    """
    across = len(np.unique(slices)) > 1
    for i in range(len(parts) - 1):
        apart = parts[i + 1:] != parts[i]
        if across:
            apart &= slices[i + 1:] != slices[i]
        rest = np.flatnonzero(apart) + i + 1
        if len(rest):
            same = sketches[rest] == sketches[i]
            rest, same = rest[near := same.sum(axis=1) >= least], same[near]
            shared = same.reshape(-1, BANDS, ROWS).all(axis=2)
            rest = rest[shared.argmax(axis=1) == band]
            if len(rest):
                yield i, rest


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, dict[str, np.ndarray], np.ndarray]]:
    """Each cell of rows sorted by key and cell, with its numbers and its sketches."""
    for table in whole_groups(batches, ["key", "cell"]):
        key = np.column_stack([table.column(c).to_numpy() for c in ("key", "cell")])
        edges = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *edges], [*edges, len(key)]):
            cell = table.slice(start, end - start)
            sketches = np.frombuffer(b"".join(cell.column("sketch").to_pylist()), np.uint8).reshape(-1, BINS)
            yield cell, {c: cell.column(c).to_numpy() for c in ("id", "component", "slice", "band")}, sketches


def _undecided(buckets: DataFrame, least: int) -> DataFrame:
    """The rows of ``buckets``, without sketches, that have a candidate in their cell."""
    names = ["id", "key", "band", "cell", "component", "slice"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, own, sketches in _cells(batches):
            found = np.zeros(len(sketches), bool)
            for i, rest in _candidates(own["component"], own["slice"], own["band"][0], sketches, least):
                found[i] = found[rest] = True
            if found.any():
                yield from cell.select(names).filter(pa.array(found)).combine_chunks().to_batches()

    return buckets.mapInArrow(run, "id long, key long, band int, cell long, component long, slice long")


def _links_apart(buckets: DataFrame, least: int, similarity: int) -> DataFrame:
    """Links (a, b) that join the components of each cell of ``buckets``, which has texts.

    Candidates are compared on their full shingle sets. Those that a link has
    joined are not compared again, so a cell has fewer links than members.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, own, sketches in _cells(batches):
            sets = [shingle_set(text) for text in cell.column("text").to_pylist()]
            parts, links = own["component"].copy(), []
            for i, rest in _candidates(parts, own["slice"], own["band"][0], sketches, least):
                for j in rest:
                    if parts[j] != parts[i]:
                        shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                        if 100 * shared >= similarity * (len(sets[i]) + len(sets[j]) - shared):
                            links.append((own["id"][i], own["id"][j]))
                            parts[parts == parts[j]] = parts[i]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(ids) for ids in zip(*links)], names=["a", "b"])

    return buckets.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Two are linked if they share ``similarity`` percent of their shingles. Of the
    pairs at 80 %, the bands miss 2 in 10,000, and fewer of those above it.

    Returns doc_id, n_shingles (distinct shingles) and component_id, the smallest
    doc_id of the group, for each row of ``docs``. ``doc_id`` names a document:
    rows that repeat one are expected to be copies. Null and empty texts have no
    shingles and are alone in their group; so are rows without a doc_id, whose
    component_id is null. Other columns are ignored.
    """
    least = least_agreeing(similarity)
    sketched = cut_lineage(_sketched(docs))
    classes = cut_lineage(sketched.where("digest IS NOT NULL AND doc_id IS NOT NULL")
                          .groupBy("digest").agg(F.min("doc_id").alias("id")))
    heads = sketched.join(classes, (F.col("doc_id") == F.col("id")) & (sketched.digest == classes.digest))
    bands = heads.select("id", F.posexplode("bands").alias("band", "key")).distinct()
    groups = bands.groupBy("key", "band").agg(F.min("id").alias("first"), F.count("*").alias("members")).where("members > 1")
    shared = cut_lineage(bands.join(groups, ["key", "band"]))
    sketches = cut_lineage(heads.select("id", "sketch").join(shared.select("id").distinct(), "id").dropDuplicates(["id"]))
    texts = cut_lineage(docs.select("doc_id", "text").join(
        sketches.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]))

    # Compare each class with the first one of each of its bands.
    firsts = shared.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    links = _confirmed(_similar(firsts, sketches, least), texts, similarity)
    found = connected_components(links)

    # Compare the classes of a band that are still in different components.
    # A band with many classes is divided into slices that meet in pairs.
    placed = shared.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    split = placed.groupBy("key", "band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low <> high").select("key", "band")
    slices = F.ceil(F.col("members") / SLICE)
    cells = (
        placed.join(split, ["key", "band"])
        .withColumn("slice", F.pmod(F.xxhash64("id"), slices))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)))
        .withColumn("cell", F.least("slice", "other") * slices + F.greatest("slice", "other")))
    buckets = (
        cells.select("key", "band", "cell", "id", "component", "slice").join(sketches, "id")
        .repartition("key", "cell").sortWithinPartitions("key", "cell"))
    # Texts go to the cells where their sketches leave a doubt, not to every pair.
    undecided = _undecided(buckets, least).groupBy("id").agg(
        F.collect_list(F.struct("key", "band", "cell", "component", "slice")).alias("cells"))
    compared = (
        undecided.join(sketches, "id").join(texts.withColumnRenamed("doc_id", "id"), "id")
        .select("id", "sketch", "text", F.inline("cells"))
        .repartition("key", "cell").sortWithinPartitions("key", "cell"))
    more = _links_apart(compared, least, similarity)
    stars = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
    components = connected_components(stars.union(more))

    grouped = classes.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component"))
    return sketched.select("doc_id", "n_shingles", "digest").join(grouped, "digest", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates in the whole documents table; the first of each is kept."""
    return near_duplicates(read(spark, data_dir, "documents")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
