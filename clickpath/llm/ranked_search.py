"""The best documents for each query text, from an index in strata of equal length.

A term's weight falls with the number of documents that hold it. What a term
adds to a document's score depends on how often it occurs there and on the
document's normaliser, a whole number that grows with its length. Documents with
equal normalisers form a stratum, in which that share is computed once for each
number of occurrences. The largest shares of a stratum bound the scores in it:
strata are visited from the highest bound on, and one that cannot reach the
results found so far is left out.

The index holds the terms that queries ask for, of every document. Its tasks
return the best documents of their part for each query, so no score of all pairs
is stored or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickpath.llm.common import read
from clickpath.llm.decontamination import words_of
from clickpath.sources.storage import cut_lineage

RESULTS = 20

#: Queries that one pass over the documents answers.
BLOCK_QUERIES = 500

#: Words that are counted, and documents that are scored, at once.
SLICE_WORDS, VISIT_DOCUMENTS = 1 << 20, 2048

INDEXED = "doc_id bigint, n bigint, terms array<int>, times array<int>"


def _index(numbers: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            key, times = np.unique(np.concatenate(found), return_counts=True)
            ends = pa.array(np.searchsorted(key, np.arange(len(ids) + 1) * len(numbers)), pa.int32())
            return pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                pa.ListArray.from_arrays(ends, pa.array(key % len(numbers), pa.int32())),
                pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))], names=["doc_id", "n", "terms", "times"])

        ids, sizes, found, room = [], [], [], SLICE_WORDS
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = words_of(text.as_py())
                terms = np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words))
                found.append(terms[terms >= 0] + len(ids) * len(numbers))
                ids.append(doc_id)
                sizes.append(len(words))
                room -= len(words) + 1
                if room < 0:
                    yield counted()
                    ids, sizes, found, room = [], [], [], SLICE_WORDS
        if ids:
            yield counted()

    return index


class Scorer:
    """Keeps the best documents for each query of a block.

    ``queries`` lists the terms of each query and how often it has them;
    ``weights`` has the weight of each term.
    """

    def __init__(self, queries: list[dict[int, int]], weights: np.ndarray, results: int) -> None:
        entries = sorted((term, query, n) for query, terms in enumerate(queries) for term, n in terms.items())
        term, self.query, n = np.array(entries, np.int64).reshape(-1, 3).T
        self.weight = n * weights[term]
        self.upto = np.searchsorted(term, np.arange(len(weights) + 1))
        self.n, self.results = len(queries), results
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * self.n  # scores and ids
        self.least = np.ones(self.n, np.int64)  # a score below this changes nothing

    def _asked(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every query entry for each term, and the place of that term."""
        width = self.upto[terms + 1] - self.upto[terms]
        place = np.repeat(np.arange(len(terms)), width)
        nth = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
        return self.upto[terms[place]] + nth, place

    def add(self, ids: np.ndarray, m: np.ndarray, ends: np.ndarray, terms: np.ndarray, times: np.ndarray) -> None:
        """Score documents that are sorted by their normaliser ``m``; ``ends`` parts their terms."""
        own = np.diff(ends)
        _, stratum = np.unique(m, return_inverse=True)
        doc = np.repeat(np.arange(len(ids)), own)
        # What so many occurrences add in a stratum is computed once.
        key, back = np.unique(stratum[doc] * (times.max(initial=0) + 1) + times, return_inverse=True)
        once = np.zeros(len(key), np.int64)
        once[back] = np.arange(len(doc))
        often = times[once]
        share = (1_000_000_000 * often // (1000 * often + 12 * m[doc[once]]))[back]

        key, back = np.unique(stratum[doc] * len(self.upto) + terms, return_inverse=True)
        largest = np.zeros(len(key), np.int64)
        np.maximum.at(largest, back, share)
        entry, place = self._asked(key % len(self.upto))
        bound = np.zeros((stratum[-1] + 1, self.n), np.int64)
        np.add.at(bound, (key[place] // len(self.upto), self.query[entry]), self.weight[entry] * largest[place])

        first = np.searchsorted(stratum, np.arange(len(bound) + 1))
        order = np.argsort(-bound.max(axis=1), kind="stable")
        visits = np.cumsum(np.diff(first)[order]) // VISIT_DOCUMENTS
        for strata in np.split(order, np.flatnonzero(np.diff(visits)) + 1):
            open_ = bound >= self.least
            strata = strata[open_[strata].any(axis=1)]
            for start in range(0, int(np.diff(first)[strata].sum()), VISIT_DOCUMENTS):
                docs = np.concatenate([np.arange(first[s], first[s + 1]) for s in strata])[start:start + VISIT_DOCUMENTS]
                self._visit(ids, docs, stratum, open_, ends, own, terms, share)

    def _visit(self, ids, docs, stratum, open_, ends, own, terms, share) -> None:
        doc = np.repeat(np.arange(len(docs)), own[docs])
        at = np.arange(len(doc)) - np.repeat(np.cumsum(own[docs]) - own[docs], own[docs]) + ends[docs][doc]
        entry, place = self._asked(terms[at])
        useful = open_[stratum[docs][doc[place]], self.query[entry]]
        entry, place = entry[useful], place[useful]
        scores = np.zeros((self.n, len(docs)), np.int64)
        np.add.at(scores, (self.query[entry], doc[place]), self.weight[entry] * share[at[place]])
        for query in np.flatnonzero(scores.max(axis=1) >= self.least):
            row = scores[query]
            least = self.least[query]
            if len(row) > self.results:
                least = max(least, np.partition(row, -self.results)[-self.results])
            good = np.flatnonzero(row >= least)
            all_scores = np.concatenate([self.best[query][0], row[good]])
            all_ids = np.concatenate([self.best[query][1], ids[docs[good]]])
            top = np.lexsort((all_ids, -all_scores))[:self.results]
            self.best[query] = all_scores[top], all_ids[top]
            if len(top) == self.results:
                self.least[query] = all_scores[top[-1]]


def _search(queries: list[dict[int, int]], weights: np.ndarray, results: int) -> Callable[
        [Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(queries, weights, results)
        for batch in batches:
            terms, times = batch.column("terms"), batch.column("times")
            if batch.num_rows:
                ends = terms.offsets.to_numpy().astype(np.int64)
                scorer.add(batch.column("doc_id").to_numpy(), batch.column("m").to_numpy(), ends - ends[0],
                           terms.flatten().to_numpy().astype(np.int64), times.flatten().to_numpy().astype(np.int64))
        sizes = [len(ids) for _, ids in scorer.best]
        scores, ids = (np.concatenate(x) for x in zip(*scorer.best))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(sizes)), sizes), pa.int32()), pa.array(ids), pa.array(scores)],
            names=["query", "doc_id", "score"])

    return search


def _search_block(docs: DataFrame, texts: list[str | None], results: int) -> DataFrame:
    """The best documents (query, doc_id, score) for the texts, which are numbered in order."""
    numbers: dict[bytes, int] = {}
    queries: list[dict[int, int]] = []
    for text in texts:
        own: dict[int, int] = {}
        for word in words_of(text):
            number = numbers.setdefault(word, len(numbers))
            own[number] = own.get(number, 0) + 1
        queries.append(own)
    numbers = numbers or {b"": 0}
    index = cut_lineage(docs.select("doc_id", "text").mapInArrow(_index(numbers), INDEXED))
    total, words = index.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(len(numbers), np.int64)
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    # Each task gets neighbouring strata; a large stratum is spread over several tasks.
    strata = (
        index.where("doc_id IS NOT NULL AND size(terms) > 0")
        .select("doc_id", F.expr(f"100 - 25 + (25 * n * {total}) div {words or 1}").alias("m"), "terms", "times")
        .repartitionByRange("m", "doc_id").sortWithinPartitions("m"))
    return strata.mapInArrow(_search(queries, weights, results), "query int, doc_id bigint, score bigint")


def search(docs: DataFrame, queries: DataFrame, results: int = RESULTS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``results`` best documents for each row of ``queries`` (item_id, text).

    Columns: item_id, rank, doc_id, score. Scores are whole numbers above 0, and
    equal ones are ranked by ascending doc_id. Terms are runs of letters and
    digits, A-Z in lower case. Null and empty texts have no terms: as queries
    they find nothing, as documents they are never found. Documents without an
    id count in the statistics but cannot be named in a result. Repeated rows are
    documents, and queries, of their own. Many queries are answered in blocks,
    each with one pass over the documents.
    """
    queries = cut_lineage(queries.select("item_id", "text").withColumn("number", F.monotonically_increasing_id()))
    blocks = max(1, -(-queries.count() // block_queries))
    found = None
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block).orderBy("number").collect()  # one block
        names = docs.sparkSession.createDataFrame(
            [(i, r.item_id) for i, r in enumerate(own)], f"query int, item_id {dict(queries.dtypes)['item_id']}")
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = (
            _search_block(docs, [r.text for r in own], results)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= results)
            .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
        if blocks > 1:
            ranked = cut_lineage(ranked)
        found = ranked if found is None else found.union(ranked)
    return found


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like each benchmark item, out of the whole documents table."""
    return search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
