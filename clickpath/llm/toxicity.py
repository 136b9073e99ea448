"""Toxicity scores from a learned lexicon, misspellings and context.

Terms are learned from labelled documents. A Levenshtein automaton over their
trie finds them and their misspellings, and the words around a match tell
abuse from a quotation or a report of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.common import ascii_lower, read
from clickpath.llm.decontamination import FOLD
from clickpath.llm.lexicon import LexiconAutomaton

#: Labelled rows from which terms and weights are learned.
TRAINING_ROWS = 20_000

#: A term stands in toxic texts between so many different pairs of neighbours,
#: and its odds there are so much higher (as a logarithm). Copies of a text have
#: the same neighbours and count once.
LEAST_CONTEXTS, LEAST_LOG_ODDS = 5, 4.0

#: The context window in bytes before and after a match, words in it that report
#: speech, and what a quoted or reported match counts.
WINDOW = 60
REPORTING = (b"said", b"says", b"called", b"quote", b"quoted", b"wrote", b"term", b"word")
QUOTED_WEIGHT = 0.3

#: Text that is matched at once.
GROUP_BYTES = 1 << 20

TOXIC = 0.7

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def learn_terms(training: DataFrame) -> dict[bytes, float]:
    """Terms and their log odds from rows with ``text`` and ``toxic``."""
    words = training.select("toxic", F.regexp_extract_all(
        ascii_lower(F.coalesce("text", F.lit(""))), F.lit(WORDS), F.lit(0)).alias("words"))
    placed = F.transform("words", lambda word, i: F.struct(word.alias("term"), F.xxhash64(
        F.get("words", i - 1), F.lit("_"), F.get("words", i + 1)).alias("around")))
    seen = (
        words.where("toxic = 1").select(F.inline(placed)).groupBy("term")
        .agg(F.countDistinct("around").alias("contexts")).where(F.col("contexts") >= LEAST_CONTEXTS))
    spread = words.select("toxic", F.explode(F.array_distinct("words")).alias("term")).groupBy("term").agg(
        F.sum(F.col("toxic").cast("long")).alias("toxic"), F.count("*").alias("texts"))
    size = training.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts")).first()
    toxic, clean = size.toxic or 0, size.texts - (size.toxic or 0)
    odds = F.log((F.least("toxic", "contexts") + 0.5) / (toxic + 1.0)) - F.log(
        (F.col("texts") - F.col("toxic") + 0.5) / (clean + 1.0))
    best = (
        seen.join(spread, "term").select("term", odds.alias("odds")).where(F.col("odds") >= LEAST_LOG_ODDS)
        .orderBy(F.desc("odds"), "term").collect())  # from a bounded number of rows
    return {row.term.encode(): row.odds for row in best}


def _in_context(raw: bytes, start: int, end: int) -> float:
    before, after = raw[max(0, start - WINDOW):start], raw[end:end + WINDOW]
    quoted = before.count(b'"') % 2 and b'"' in after
    reported = set(before.translate(FOLD).split()[-4:]) & set(REPORTING)
    return QUOTED_WEIGHT if quoted or reported else 1.0


def text_strengths(lexicon: LexiconAutomaton, texts: list[str | None]) -> np.ndarray:
    """For each text the summed weights of its terms and of its misspelled terms."""
    strengths = np.zeros((len(texts), 2))
    raws = [(t or "").replace("“", '"').replace("”", '"').encode("utf-8", "replace") for t in texts]
    begins = np.concatenate([[0], np.cumsum([len(raw) + 1 for raw in raws])])
    first = 0
    while first < len(raws):  # some texts at a time, to keep the arrays small
        last = max(first + 1, int(np.searchsorted(begins, begins[first] + GROUP_BYTES)) - 1)
        folded = np.frombuffer(b" ".join([*raws[first:last], b""]).translate(FOLD), np.uint8)
        edges = np.flatnonzero(np.diff(np.concatenate([[True], folded == 32]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        found, worth = lexicon.match(folded, starts, ends)
        texts_found = np.searchsorted(begins, starts[found] + begins[first], side="right") - 1
        shift = begins[first] - begins[texts_found]
        for i, w, start, end in zip(texts_found.tolist(), worth.tolist(), (starts[found] + shift).tolist(),
                                    (ends[found] + shift).tolist()):
            strengths[i, int(w < 0)] += abs(w) * _in_context(raws[i], start, end)
        first = last
    return strengths


def with_strengths(docs: DataFrame, lexicon: LexiconAutomaton, keep: list[str]) -> DataFrame:
    """Add ``exact`` and ``near``, the strengths of the text, to the ``keep`` columns."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact, near = text_strengths(lexicon, batch.column("text").to_pylist()).T
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(exact), pa.array(near)], names=[*keep, "exact", "near"])

    rows = docs.select(*dict.fromkeys([*keep, "text"]))
    schema = rows.select(*keep).withColumns({"exact": F.lit(0.0), "near": F.lit(0.0)}).schema
    return rows.mapInArrow(score, schema)


def fit_weights(strengths: np.ndarray, toxic: np.ndarray) -> list[float]:
    """Intercept and slopes of a lightly regularised logistic regression, by Newton steps."""
    x = np.column_stack([np.ones(len(toxic)), strengths.reshape(-1, 2)])
    weights = np.array([math.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5)), 0.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - toxic) + 0.01 * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3), gradient)
        weights = weights - np.clip(step, -1, 1)
        if abs(step).max() < 1e-6:
            break
    return weights.tolist()


def score_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every text from 0 to 1, learning from ``labels`` (doc_id, toxic).

    At most ``training_rows`` labelled rows are used, picked by a hash of their
    id. Returns doc_id and score for each row of ``docs``. Null and empty texts
    have no matches and get the score of such texts, which is low unless most
    labelled texts are toxic. Without labels no term is known and all scores are
    one half. Repeated rows get equal scores; other columns are ignored.
    """
    picked = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    training = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    lexicon = LexiconAutomaton(learn_terms(training))
    known = with_strengths(training, lexicon, ["toxic"]).collect()  # at most ``training_rows``
    base, exact, near = fit_weights(np.array([(row.exact, row.near) for row in known]),
                                    np.array([row.toxic for row in known], float))
    margin = F.lit(base) + exact * F.col("exact") + near * F.col("near")
    return with_strengths(docs, lexicon, ["doc_id"]).select("doc_id", (1 / (1 + F.exp(-margin))).alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the whole documents table.

    A third of the ids is held out: their labels are never learned from.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read(spark, data_dir, "labels").where(~held_out)
    return score_toxicity(read(spark, data_dir, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
