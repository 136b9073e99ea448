"""From raw documents to training shards, one stage after another.

Each stage takes the documents that the one before kept, as a stored table.
All but the last return documents with the same columns.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.common import read
from clickpath.llm.decontamination import find_contamination
from clickpath.llm.language import identify_language
from clickpath.llm.mixing import mix_documents
from clickpath.llm.near_dedup import near_duplicates
from clickpath.llm.sharding import shard_documents
from clickpath.sources.storage import cut_lineage

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Ids to drop that are sent to every task; more of them are joined instead.
BROADCAST_IDS = 1_000_000

SHARD_BYTES = 128 << 20

#: Percent of their five-word shingles that near duplicates share.
SIMILARITY = 80


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop the documents whose ``doc_id`` is in ``ids``."""
    ids = cut_lineage(ids.select("doc_id").distinct())
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_anti").select(docs.columns)


def _every_row_has_an_id(stage: Stage) -> Stage:
    """Where ids are missing, let numbers stand in for all ids while ``stage`` runs."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if docs.where("doc_id IS NULL").isEmpty():
            return stage(spark, docs, sf_dir)
        numbered = cut_lineage(docs.withColumns({"_doc_id": F.col("doc_id"), "doc_id": F.monotonically_increasing_id()}))
        return stage(spark, numbered, sf_dir).withColumn("doc_id", F.col("_doc_id")).select(docs.columns)

    return run_stage


@_every_row_has_an_id
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in no language: without letters, or noise. Empty texts go too."""
    judged = identify_language(docs, F.col("text"), F.col("lang"), F.lit(""), F.col("source"), keep=["doc_id"])
    return _without(docs, judged.where("language IS NULL"))


def near_deduplicated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one row for each id."""
    found = cut_lineage(near_duplicates(docs, SIMILARITY))
    kept = _without(docs, found.where("doc_id <> component_id"))
    repeated = found.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    return kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).union(kept.where("doc_id IS NULL"))


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a test phrase of the benchmark."""
    found = find_contamination(docs, read(spark, sf_dir, "benchmark"))
    return found.where(F.size("contamination.spans") == 0).select(docs.columns)


@_every_row_has_an_id
def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights.

    A document stays as often as the mix takes its words, rounded; one of which
    it takes less than half goes, and so does one without words.
    """
    taken = mix_documents(docs).where("taken > 0").select(
        "doc_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("copies")).where("copies > 0")
    copies = taken.groupBy("doc_id").agg(F.max("copies").alias("copies"))
    repeated = docs.join(copies, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard and its slot in the shard."""
    return shard_documents(docs, target_bytes=SHARD_BYTES)


STAGES = [
    ("language", known_language),
    ("near_duplicates", near_deduplicated),
    ("decontamination", decontaminated),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
