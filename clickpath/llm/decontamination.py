"""Benchmark decontamination with an FM-index for each part of the corpus.

The words of a batch of documents are indexed once, and all test phrases are
searched in that index. Overlapping occurrences are merged into the word spans
that have to be removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from clickpath.llm.common import read
from clickpath.llm.fm_index import FMIndex

#: Words in a test phrase; a shorter benchmark item is one phrase.
PHRASE_WORDS = 10

#: Benchmark text that is sent to the tasks at once.
BLOCK_BYTES = 16 << 20

#: Documents that one index holds.
INDEXED_DOCUMENTS = 256

#: Maps A-Z to lower case and everything that is no letter or digit to a space.
#: Bytes above 127 belong to letters of other scripts and stay.
FOLD = bytes(
    b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()
)

FOUND = "struct<n_words:bigint,spans:array<struct<start:int,end:int>>,items:array<string>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


class Phrases:
    """The phrases of a block of benchmark items, as numbered words."""

    def __init__(self, items: list[tuple[str | None, str | None]]) -> None:
        self.numbers: dict[bytes, int] = {}
        by_phrase: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            # Number 1 is for words that no phrase has.
            words = [self.numbers.setdefault(w, len(self.numbers) + 2) for w in words_of(text)]
            for i in range(max(1, len(words) - PHRASE_WORDS + 1) if words else 0):
                by_phrase.setdefault(tuple(words[i:i + PHRASE_WORDS]), set()).update([item] if item else [])
        self.by_length: dict[int, tuple[np.ndarray, list[set[str]]]] = {}
        for length in {len(p) for p in by_phrase}:
            own = [p for p in by_phrase if len(p) == length]
            self.by_length[length] = np.array(own, np.int64), [by_phrase[p] for p in own]

    def find(self, texts: list[str | None]) -> list[tuple[int, list[tuple[int, int]], set[str]]]:
        """For each text its number of words, the merged hit spans and the items found."""
        numbers, sizes = [], []
        for text in texts:
            words = words_of(text)
            sizes.append(len(words))
            numbers.append(np.fromiter((self.numbers.get(w, 1) for w in words), np.int64, len(words)))
            numbers.append(np.ones(1, np.int64))
        found: list[tuple[int, list[tuple[int, int]], set[str]]] = [(n, [], set()) for n in sizes]
        if not self.by_length or not texts:
            return found
        line = np.concatenate(numbers)
        # Only runs of known words that are as long as a phrase can hold one;
        # each is indexed with the unknown word that ends it.
        ends = np.flatnonzero(line == 1)
        starts = np.concatenate([[0], ends[:-1] + 1])
        long = ends - starts >= min(self.by_length)
        starts, lengths = starts[long], ends[long] - starts[long] + 1
        if not len(starts):
            return found
        shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        places = np.arange(lengths.sum()) + shift
        index = FMIndex(line[places])
        hit = np.zeros(len(line) + 1, np.int64)
        first_word = np.concatenate([[0], np.cumsum(np.array(sizes) + 1)])
        for length, (patterns, items) in self.by_length.items():
            at, phrase = index.locate(*index.search(patterns))
            at = places[at]
            np.add.at(hit, at, 1)
            np.add.at(hit, at + length, -1)
            doc = np.searchsorted(first_word, at, side="right") - 1
            for d, p in set(zip(doc.tolist(), phrase.tolist())):
                found[d][2].update(items[p])
        edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(hit) > 0, [0]]).astype(np.int8)))
        docs = np.searchsorted(first_word, edges[::2], side="right") - 1
        for d, start, end in zip(docs.tolist(), edges[::2].tolist(), edges[1::2].tolist()):
            found[d][1].append((start - int(first_word[d]), end - int(first_word[d])))
        return found


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _scan(phrases: Phrases, kept: list[str], schema: pa.Schema) -> Callable[
        [Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, INDEXED_DOCUMENTS) for b in batches for i in range(0, b.num_rows, INDEXED_DOCUMENTS)):
            found = phrases.find(batch.column("text").to_pylist())
            if "contamination" in batch.schema.names:  # from the benchmark's earlier blocks
                for i, old in enumerate(batch.column("contamination").to_pylist()):
                    spans = [(s["start"], s["end"]) for s in old["spans"]]
                    found[i] = found[i][0], _merged(found[i][1] + spans), found[i][2] | set(old["items"])
            rows = [{"n_words": n, "spans": [{"start": a, "end": b} for a, b in spans], "items": sorted(items)}
                    for n, spans, items in found]
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(rows, schema.field("contamination").type)], schema=schema)

    return scan


def find_contamination(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``contamination`` to the ``keep`` columns of ``docs`` (all by default).

    It holds the number of words of the text, the merged word spans (end
    exclusive) that also stand in the benchmark, and the ids of the items found.
    A benchmark larger than ``block_bytes`` is searched block by block, so tasks
    hold one block at a time for each search. Null and empty texts have no words
    and no hits; a benchmark item without words is never found, and one without
    an id marks spans only. Repeated rows are judged alike. An older column
    named ``contamination`` is replaced.
    """
    keep = [c for c in (keep or docs.columns) if c != "contamination"]
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    rows = docs.select(*dict.fromkeys([*keep, "text"]))
    for block in range(blocks):
        own = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        items = own.select(F.col("item_id").cast("string"), "text").collect()  # about block_bytes
        last = block == blocks - 1
        kept = keep if last else list(dict.fromkeys([*keep, "text"]))
        out = rows.select(*kept).withColumn("contamination", F.lit(None).cast(FOUND)).schema
        schema = to_arrow_schema(out)
        rows = rows.mapInArrow(_scan(Phrases([tuple(i) for i in items]), kept, schema), out)
    return rows


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark phrases in the whole documents table."""
    found = find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), keep=["doc_id"])
    hits = F.aggregate("contamination.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", F.col("contamination.n_words").alias("n_words"), hits.alias("n_hit"),
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"))
