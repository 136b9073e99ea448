"""Language identification by fusing text, markup and address evidence.

A letter-trigram model scores the text. The language that the markup declares
and the languages usual at the host add their evidence by Bayes' rule. A host
with few texts leans on its address suffix, and a suffix on the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.common import read
from clickpath.sources.storage import cut_lineage

#: Labelled rows of each language from which the text model is learned (about).
TRAINING_ROWS = 20_000

#: Trigrams share 2**14 counters for each language.
BUCKETS = 1 << 14

#: How often a declared language is right, and how many texts a prior is worth.
DECLARED_TRUST = 0.9
PRIOR_TEXTS = 10.0

#: Neighbouring trigrams overlap, so each counts for a part; and a text counts
#: as no more evidence than this, so that the other evidence is always heard.
TRIGRAM_WEIGHT = 0.3
MOST_EVIDENCE = 40.0

#: A text is in no language if its trigrams are, on average, so much less likely
#: in all of them than by chance (as a logarithm).
LEAST_GAIN = -2.0

#: A language with little text to learn from finds nothing so unlikely. There, a
#: text must be so much likelier than by chance.
LEAST_THIN_GAIN = 0.2

#: Text that is scored at once.
GROUP_BYTES = 1 << 20

#: Keeps letters (in lower case) and bytes of other scripts; the rest is space.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())


def _groups(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Some texts at a time: the first one's number, trigram buckets, and the text of each trigram."""
    raws = [b" " + " ".join((t or "").split()).encode("utf-8", "replace").translate(LETTERS) + b" " for t in texts]
    begins = np.concatenate([[0], np.cumsum([len(raw) for raw in raws])])
    first = 0
    while first < len(raws):
        last = max(first + 1, int(np.searchsorted(begins, begins[first] + GROUP_BYTES)) - 1)
        line = np.frombuffer(b"".join(raws[first:last]), np.uint8).astype(np.uint32)
        owner = np.repeat(np.arange(last - first), np.diff(begins[first:last + 1]))[2:]
        code = (line[:-2] << 16) | (line[1:-1] << 8) | line[2:]
        real = (line[1:-1] != 32) & (owner == np.repeat(
            np.arange(last - first), np.diff(begins[first:last + 1]))[:-2])
        yield first, ((code[real] * np.uint32(2654435761)) >> np.uint32(18)).astype(np.int64), owner[real]
        first = last


def learn_trigrams(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Log probability of each trigram bucket by language, from rows with ``text`` and ``language``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            names, own = np.unique(np.array(batch.column("language").to_pylist(), str), return_inverse=True)
            for first, buckets, owner in _groups(batch.column("text").to_pylist()):
                cells, sizes = np.unique(own[owner + first] * BUCKETS + buckets, return_counts=True)
                edges = np.searchsorted(cells, np.arange(len(names) + 1) * BUCKETS)
                for k in np.flatnonzero(np.diff(edges)):
                    part = slice(edges[k], edges[k + 1])
                    counts.setdefault(str(names[k]), np.zeros(BUCKETS, np.int64))[cells[part] % BUCKETS] += sizes[part]
        for name, values in counts.items():
            used = np.flatnonzero(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(values[used])],
                names=["language", "bucket", "n"])

    counted = labelled.select("language", "text").mapInArrow(count, "language string, bucket long, n long")
    summed = counted.groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    # A row for each language, with at most BUCKETS entries.
    table = summed.groupBy("language").agg(F.collect_list(F.struct("bucket", "n")).alias("counts")).toArrow()
    model: dict[str, np.ndarray] = {}
    for name, counts in zip(table.column("language").to_pylist(), table.column("counts")):
        values = np.full(BUCKETS, 0.5)
        values[counts.values.field("bucket").to_numpy()] += counts.values.field("n").to_numpy()
        model[name] = np.log(values / values.sum())
    return dict(sorted(model.items()))


def _thin(table: np.ndarray) -> np.ndarray:
    """Languages whose model has too little text to tell noise from them; none if all are such."""
    thin = table.min(axis=0) + math.log(BUCKETS) > LEAST_GAIN
    return thin & ~thin.all()


def _text_evidence(rows: DataFrame, model: dict[str, np.ndarray], keep: list[str]) -> DataFrame:
    """Add what text and declaration say.

    ``evidence`` is a log likelihood for each language. ``known`` tells whether
    the text is in one of them, and ``foreign`` whether it is in none but has
    letters and declares a language that the model cannot tell from noise.
    """
    table = np.column_stack(list(model.values())) if model else np.zeros((BUCKETS, 1))
    thin = _thin(table)
    least = np.where(thin, LEAST_THIN_GAIN, LEAST_GAIN) - math.log(BUCKETS)
    number = {name: k for k, name in enumerate(model)}
    other = math.log((1 - DECLARED_TRUST) / max(1, len(model) - 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, sizes = np.zeros((batch.num_rows, table.shape[1])), np.zeros(batch.num_rows)
            for first, buckets, owner in _groups(batch.column("text").to_pylist()):
                size = np.bincount(owner)
                sizes[first:first + len(size)] = size
                for k in range(table.shape[1]):
                    sums[first:first + len(size), k] = np.bincount(owner, table[buckets, k])
            known = (sizes > 0) & (sums > least * sizes[:, None]).any(axis=1)
            evidence = np.maximum(TRIGRAM_WEIGHT * (sums - sums.max(axis=1, keepdims=True)), -MOST_EVIDENCE)
            names = batch.column("declared").to_pylist()
            declared = np.array([number.get(name, -1) for name in names], np.int64)
            told = np.flatnonzero(declared >= 0)
            evidence[told] += other
            evidence[told, declared[told]] += math.log(DECLARED_TRUST) - other
            named = np.array([name is not None for name in names], bool)
            foreign = ~known & (sizes > 0) & named & ((declared < 0) | thin[declared])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(list(evidence), pa.list_(pa.float64())), pa.array(known),
                 pa.array(foreign)], names=[*keep, "evidence", "known", "foreign"])

    selected = rows.select(*dict.fromkeys([*keep, "declared", "text"]))
    schema = selected.select(*keep).withColumns(
        {"evidence": F.array().cast("array<double>"), "known": F.lit(True), "foreign": F.lit(True)}).schema
    return selected.mapInArrow(score, schema)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once, not again for each language, and use it in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _normalised(logs: Column) -> Column:
    """Probabilities from log weights."""
    weights = _let(F.array_max(logs), lambda top: F.transform(logs, lambda x: F.exp(x - top)))
    return _let(weights, lambda values: _let(_sum(values), lambda total: F.transform(values, lambda x: x / total)))


def identify_language(rows: DataFrame, text: Column, declared: Column, suffix: Column, host: Column,
                      keep: list[str], training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Add ``language`` and its ``probability`` to the ``keep`` columns of ``rows``.

    The text model knows every declared language. It learns each from about
    ``training_rows`` rows that declare it, or all if there are fewer. A text
    without letters, or unlike every known language, gets a null language and
    probability 0. If it declares a language with too little text to know it by,
    the declaration is believed. A missing declaration says nothing; a
    missing host or suffix is a host or suffix of its own. Repeated rows are
    judged alike. Columns of ``rows`` that are named like a result are replaced.
    """
    keep = [c for c in keep if c not in ("language", "probability")]
    held = F.struct(*[F.col(c) for c in keep]).alias("kept") if keep else F.struct(F.lit(0)).alias("kept")
    facts = rows.select(
        held, text.alias("text"), F.nullif(F.substring_index(F.lower(F.trim(declared)), "-", 1), F.lit("")).alias("declared"),
        F.coalesce(suffix, F.lit("")).alias("suffix"), F.coalesce(host, F.lit("")).alias("host"))
    declaring = facts.where("declared IS NOT NULL")
    shares = declaring.groupBy("declared").agg((training_rows / F.count("*")).alias("share"))
    # Every row of a language has the same chance; a hash decides, so no row has to move.
    sample = (declaring.join(F.broadcast(shares), "declared")
              .where(F.pmod(F.xxhash64("kept", "text"), F.lit(1 << 30)) < F.col("share") * (1 << 30))
              .select(F.col("declared").alias("language"), "text"))
    model = learn_trigrams(sample)
    names = F.lit(list(model)) if model else F.array(F.lit(None).cast("string"))
    scored = cut_lineage(_text_evidence(facts, model, ["kept", "declared", "suffix", "host"]))

    # Each text gives every language its probability; hosts and suffixes sum them.
    size = max(1, len(model))
    hosts = (scored.where("known").select("suffix", "host", F.posexplode(_normalised(F.col("evidence"))).alias("k", "p"))
             .groupBy("suffix", "host", "k").agg(F.sum("p").alias("n")))
    hosts = cut_lineage(hosts)
    suffixes = hosts.groupBy("suffix", "k").agg(F.sum("n").alias("n"))
    whole = {row.k: row.n for row in hosts.groupBy("k").agg(F.sum("n").alias("n")).collect()}  # a row for each language
    total = sum(whole.values())
    base = F.lit([(whole.get(k, 0.0) + 1.0) / (total + size) for k in range(size)])

    def by_language(sums: DataFrame, group: list[str], name: str) -> DataFrame:
        return sums.groupBy(*group).agg(F.sort_array(F.collect_list(F.struct("k", "n"))).getField("n").alias(name))

    def smoothed(counts: Column, above: Column) -> Column:
        return _let(_sum(counts) + PRIOR_TEXTS, lambda texts: F.zip_with(
            counts, above, lambda n, prior: (n + PRIOR_TEXTS * prior) / texts))

    of_suffix = by_language(suffixes, ["suffix"], "counts").select("suffix", smoothed(F.col("counts"), base).alias("above"))
    priors = by_language(hosts, ["suffix", "host"], "counts").join(of_suffix, "suffix").select(
        "suffix", "host", F.transform(smoothed(F.col("counts"), F.col("above")), lambda p: F.log(p)).alias("prior"))
    fused = scored.join(priors, ["suffix", "host"], "left").withColumn("posterior", _normalised(F.when(
        F.col("prior").isNull(), F.col("evidence")).otherwise(F.zip_with("evidence", "prior", lambda a, b: a + b))))
    sure = F.array_max("posterior")
    likeliest = F.get(names, (F.array_position("posterior", sure) - 1).cast("int"))
    return fused.select(
        *[F.col("kept")[c].alias(c) for c in keep],
        F.when(F.col("known"), likeliest).when(F.col("foreign"), F.col("declared")).alias("language"),
        F.when(F.col("known"), sure).when(F.col("foreign"), DECLARED_TRUST).otherwise(0.0).alias("probability"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page, from its text, markup and address."""
    pages = read(spark, data_dir, "pages")
    html = F.coalesce("html", F.lit(""))
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>|&\w+;", " ")
    declared = F.nullif(F.regexp_extract(html, r"""(?i)<html[^>]*\slang\s*=\s*["']?([A-Za-z-]+)""", 1), F.lit(""))
    host = F.lower(F.regexp_extract("url", "://([^/?#]*)", 1))
    return identify_language(pages, text, declared, F.substring_index(host, ".", -1), host, keep=["page_id", "url"])
