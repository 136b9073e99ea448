"""URL filters: fixed rules, and a classifier on segmented host names.

Host names run words together. A unigram model of the words on the pages splits
them (Viterbi), and multinomial naive Bayes scores the words and the path. It
learns from the addresses that the rules decide and judges all others.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.common import ascii_lower, read
from clickpath.sources.storage import cut_lineage

#: (verdict, host, path): a rule holds for the host and its subdomains, below the path.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

#: Longest word that segmentation looks for.
LONGEST_WORD = 20

#: Parts of names, to select the words to count, or weights of tokens that are
#: sent to every task; more of them are joined instead.
BROADCAST_WORDS = 1_000_000


def best_split(name: str, known: dict[str, float], unknown: float) -> list[str]:
    """The likeliest words that make up ``name``.

    ``known`` has log probabilities. Any other word costs ``unknown`` and as much
    again as three characters chosen by chance for each of its letters.
    """
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(max(
            (best[start][0] + known.get(name[start:end], unknown - 3.0 * (end - start)), start)
            for start in range(max(0, end - LONGEST_WORD), end)))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def segment_names(names: DataFrame, texts: DataFrame) -> DataFrame:
    """Split each distinct ``name`` into ``words`` by the word counts of ``texts`` (a column ``text``).

    Each name meets only the words that stand in it.
    """
    ends = F.sequence(F.lit(1), F.length("name"))
    parts = F.flatten(F.transform(ends, lambda start: F.transform(
        F.sequence(F.lit(1), F.least(F.length("name") - start + 1, F.lit(LONGEST_WORD))),
        lambda size: F.substring("name", start, size))))
    pieces = names.where("name <> ''").select("name", F.explode(F.array_distinct(parts)).alias("word"))
    words = texts.select(F.explode(F.regexp_extract_all(
        ascii_lower(F.col("text")), F.lit("[a-z0-9]+"), F.lit(0))).alias("word"))
    wanted = cut_lineage(pieces.select("word").distinct())
    if wanted.count() <= BROADCAST_WORDS:  # otherwise all words are counted
        words = words.join(F.broadcast(wanted), "word", "left_semi")
    counts = cut_lineage(words.groupBy("word").agg(F.count("*").alias("n")))
    total = (texts.agg(F.sum(F.regexp_count("text", F.lit("[A-Za-z0-9]+")))).first()[0] or 0) + 1
    known = pieces.join(counts, "word").groupBy("name").agg(
        F.collect_list("word").alias("known"), F.collect_list(F.log(F.col("n") / total)).alias("scores"))

    @F.pandas_udf("array<string>")
    def split(name: pd.Series, known: pd.Series, scores: pd.Series) -> pd.Series:
        return pd.Series([
            best_split(n, dict(zip(k, s)) if k is not None else {}, -math.log(total))
            for n, k, s in zip(name, known, scores)])

    return names.where("name <> ''").join(known, "name", "left").select(
        "name", split("name", "known", "scores").alias("words"))


def _rule(host: Column, path: Column) -> Column:
    """The longest rule that fits, as (length, rule, verdict), or null."""
    fitting = [
        F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
               F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
        for v, h, p in RULES]
    return F.greatest(*fitting)


def judge_urls(pages: DataFrame, texts: DataFrame) -> DataFrame:
    """Allow or block each address of ``pages`` (page_id, url).

    Returns page_id, host, path, rule, verdict and ``score``, the classifier's
    log odds for blocking. A null address, or one without ``://``, has an empty
    host and path, fits no rule and is judged by how often rules block. Repeated
    rows are kept; other columns are ignored.
    """
    url = F.coalesce("url", F.lit(""))
    rest = F.when(url.contains("://"), F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    host = ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    parsed = cut_lineage(
        pages.select("page_id", F.monotonically_increasing_id().alias("row"), host.alias("host"), path.alias("path"))
        .withColumn("found", _rule(F.col("host"), F.col("path")))
        .select("*", "found.rule", F.col("found.verdict").alias("ruled")).drop("found"))

    labels = F.split("host", r"[^\p{L}\p{N}]+")
    hosts = parsed.select("host").distinct().select("host", F.explode(labels).alias("name"))
    segmented = segment_names(hosts.select("name").distinct(), texts)
    host_words = hosts.join(segmented, "name").groupBy("host").agg(
        F.flatten(F.collect_list("words")).alias("host_words"))
    path_words = F.transform(
        F.filter(F.split("path", r"[^\p{L}\p{N}]+"), lambda w: w != ""),
        lambda w: F.concat(F.lit("/"), F.regexp_replace(ascii_lower(w), "[0-9]+", "0")))
    tokens = cut_lineage(parsed.join(host_words, "host", "left").select(
        "row", "ruled", F.explode(F.concat(F.coalesce("host_words", F.array().cast("array<string>")), path_words))
        .alias("token")))

    # Naive Bayes with add-one smoothing over the tokens of ruled addresses.
    counts = cut_lineage(tokens.where("ruled IS NOT NULL").groupBy("token").agg(
        F.count_if(F.col("ruled") == "block").alias("block"), F.count_if(F.col("ruled") == "allow").alias("allow")))
    sums = counts.agg(F.sum("block"), F.sum("allow"), F.count("*")).first()
    block, allow = (sums[0] or 0) + sums[2] + 1, (sums[1] or 0) + sums[2] + 1
    odds = F.log((F.col("block") + 1) / block) - F.log((F.col("allow") + 1) / allow)
    classes = parsed.agg(F.count_if(F.col("ruled") == "block"), F.count_if(F.col("ruled") == "allow")).first()
    prior = math.log((classes[0] + 1) / (classes[1] + 1))
    weights = counts.select("token", odds.alias("odds"))
    if sums[2] <= BROADCAST_WORDS:
        weights = F.broadcast(weights)
    scores = tokens.join(weights, "token").groupBy("row").agg(F.sum("odds").alias("odds"))
    score = F.coalesce("odds", F.lit(0.0)) + prior
    return parsed.join(scores, "row", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(score > 0, "block").otherwise("allow")).alias("verdict"), score.alias("score"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict on the address of every page; the pages' texts give the word counts."""
    pages = read(spark, data_dir, "pages")
    texts = pages.select(F.regexp_replace("html", r"(?s)<[^>]*>", " ").alias("text"))
    return judge_urls(pages, texts)
