"""Which tokens of two tokenizers stand for the same bytes, over a whole corpus.

Both tokenizers cut " " + text into tokens. Byte offsets at which both end a
token part the text into groups, and all tokens of a group are linked. How many
documents link two tokens says how well they match.

Neither tokenizer joins a space to what stands before it, so both end a token
before each space that follows a visible character. Such a place is called a
seam, and what lies between two seams can be aligned on its own: each distinct
unit is tokenized once for many texts.

Very long texts are cut into ranges at any character. A range is a fragment: an
open head before its first seam, closed text, and an open tail after its last.
Joining two neighbours closes the text between them, and the order in which
neighbours are joined does not matter, so a tree of tasks joins the fragments.
Only heads and tails go through the tree.
"""

from __future__ import annotations

import functools
import hashlib
import operator
import os
import re
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickpath.llm.common import read
from clickpath.sources.storage import cut_lineage

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Longer texts are cut into ranges of so many characters.
RANGE_CHARS = 1 << 17

#: Ranges in a task, which holds them all at once.
TASK_RANGES = 64

#: Neighbouring fragments that one step of the tree joins.
FAN_IN = 16

#: Characters that are aligned at once.
SLICE_CHARS = 1 << 21

#: Units that a task remembers; it starts anew when it has more.
KNOWN_UNITS = 300_000

#: Token pairs whose counts are sent to every task; more of them are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000

#: Links of a group that are listed one by one; larger groups are counted by distinct tokens.
LISTED_LINKS = 1 << 16

# A space after a character that no standard takes for white space.
SEAM = re.compile(r"(?<=[^\x00-\x20\x7f-\xa0\u1680\u180e\u2000-\u206f\u3000\ufeff]) ")

PART = ("at bigint, doc_id bigint, place int, sound boolean, n_a bigint, n_b bigint, n_groups bigint, "
        "n_links bigint, groups string, groups_sha256 string, pairs array<bigint>, times array<int>")
TOTAL = "at bigint, doc_id bigint, sound boolean, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 as itself and the other bytes from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Two tokenizers and the bytes of their tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(byte_level.decode("utf-8"))
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=pieces)
        of_char = _byte_of_char()
        self.bytes_a = [
            bytes(of_char[c] for c in token) if token and all(c in of_char for c in token) else (token or "").encode()
            for token in map(self.first.id_to_token, range(self.first.get_vocab_size()))]
        self.bytes_b = [
            bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in ((i, self.second.id_to_piece(i)) for i in range(self.second.get_piece_size()))]
        self.size_a = np.array([len(b) for b in self.bytes_a])
        self.size_b = np.array([len(b) for b in self.bytes_b])
        # How each token is written in the list of groups, inside a group and as the last of its side.
        self.written = [f"{i}{end}" for n, ends in ((len(self.bytes_a), ",|"), (len(self.bytes_b), ",;"))
                        for end in ends for i in range(n)]

    def _tokens(self, units: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        a: list[list[int]] = []
        for i in range(0, len(units), 4096):  # encodings take far more memory than their ids
            a += [e.ids for e in self.first.encode_batch([f" {u}" for u in units[i:i + 4096]], add_special_tokens=False)]
        # This tokenizer puts the space before the text by itself, unless the text is empty.
        return a, [b or [self.second.piece_to_id("▁")] for b in self.second.encode(units, num_threads=1)]

    def _spelled(self, units: list[str], a: list[list[int]], b: list[list[int]]) -> np.ndarray:
        """Whether the tokens of both tokenizers spell each unit byte by byte."""
        whole = [f" {u}".encode("utf-8", "replace") for u in units]
        sound = np.ones(len(units), bool)
        for tokens, spelling in ((a, self.bytes_a), (b, self.bytes_b)):
            own = [b"".join([spelling[i] for i in ids]) for ids in tokens]
            sound &= np.fromiter(map(operator.eq, own, whole), bool, len(units))
        return sound

    def align(self, units: list[str]) -> dict[str, np.ndarray | list[str]]:
        """For each unit whether its tokens spell it, its counts, its groups and its linked pairs."""
        a, b = self._tokens(units)
        sound = self._spelled(units, a, b)
        a = [x if s else [] for x, s in zip(a, sound)]
        b = [x if s else [] for x, s in zip(b, sound)]
        n_a, n_b = np.array([len(x) for x in a], np.int64), np.array([len(x) for x in b], np.int64)
        ids_a = np.fromiter((i for x in a for i in x), np.int64, n_a.sum())
        ids_b = np.fromiter((i for x in b for i in x), np.int64, n_b.sum())
        ends_a, ends_b = np.cumsum(self.size_a[ids_a]), np.cumsum(self.size_b[ids_b])
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        upto_a = np.searchsorted(group_a, np.arange(len(shared) + 1))
        upto_b = np.searchsorted(group_b, np.arange(len(shared) + 1))
        in_a, in_b = np.diff(upto_a), np.diff(upto_b)
        unit_a = np.repeat(np.arange(len(units)), n_a)
        unit = unit_a[upto_a[:-1]]  # of each group
        return {
            "sound": sound, "n_a": n_a, "n_b": n_b,
            "n_groups": np.bincount(unit, minlength=len(units)),
            "n_links": _sums(unit, in_a * in_b, len(units)),
            "groups": self._written(ids_a, ids_b, upto_a, upto_b, group_a, group_b, n_a + n_b),
        } | self._pairs(ids_a, ids_b, upto_a, upto_b, group_a, unit, len(units))

    def _written(self, ids_a, ids_b, upto_a, upto_b, group_a, group_b, n: np.ndarray) -> list[str]:
        """The groups of each unit as text: ids of both sides, each group ended by a semicolon."""
        vocabulary_a, vocabulary_b = len(self.bytes_a), len(self.bytes_b)
        code = np.empty(len(ids_a) + len(ids_b), np.int64)
        last = np.zeros(len(ids_a), np.int64)
        last[upto_a[1:] - 1] = 1
        code[np.arange(len(ids_a)) + upto_b[group_a]] = ids_a + last * vocabulary_a
        last = np.zeros(len(ids_b), np.int64)
        last[upto_b[1:] - 1] = 1
        code[np.arange(len(ids_b)) + upto_a[group_b + 1]] = 2 * vocabulary_a + ids_b + last * vocabulary_b
        words = [self.written[c] for c in code.tolist()]
        ends = np.cumsum(n).tolist()
        return ["".join(words[start:end]) for start, end in zip([0, *ends[:-1]], ends)]

    def _pairs(self, ids_a, ids_b, upto_a, upto_b, group_a, unit, n_units: int) -> dict[str, np.ndarray]:
        """Linked id pairs of each unit, one after another, and how many links each stands for."""
        in_a, in_b = np.diff(upto_a), np.diff(upto_b)
        listed = in_a * in_b <= LISTED_LINKS
        width = np.where(listed, in_b, 0)[group_a]  # partners of each first token
        first = np.repeat(np.arange(len(ids_a)), width)
        nth = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
        pairs = [ids_a[first] << 32 | ids_b[upto_b[group_a[first]] + nth]]
        times, owner = [np.ones(len(first), np.int64)], [unit[group_a[first]]]
        for g in np.flatnonzero(~listed):
            own_a, count_a = np.unique(ids_a[upto_a[g]:upto_a[g + 1]], return_counts=True)
            own_b, count_b = np.unique(ids_b[upto_b[g]:upto_b[g + 1]], return_counts=True)
            pairs.append((own_a[:, None] << 32 | own_b).ravel())
            times.append(np.outer(count_a, count_b).ravel())
            owner.append(np.full(len(pairs[-1]), unit[g]))
        pairs, times, owner = map(np.concatenate, (pairs, times, owner))
        order = np.argsort(owner, kind="stable")
        return {"pairs": pairs[order], "times": times[order], "n_pairs": np.bincount(owner, minlength=n_units)}


def _sums(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """The exact sum of whole numbers for each of ``n`` owners."""
    out = np.zeros(n, np.int64)
    np.add.at(out, owner, values)
    return out


@functools.cache
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Aligner(byte_level, pieces)


class Memory:
    """Aligned units, so that those which come again are not tokenized again."""

    def __init__(self, aligner: Aligner) -> None:
        self.aligner = aligner
        self.number: dict[str, int] = {}
        self.found = aligner.align([])

    def number_units(self, texts: list[str]) -> list[np.ndarray]:
        """The units of each text by number; ``found`` has what is known of them."""
        if len(self.number) > KNOWN_UNITS:
            self.__init__(self.aligner)
        number, before = self.number, len(self.number)
        units = [np.array([number.setdefault(u, len(number)) for u in SEAM.split(t)]) for t in texts]
        if len(number) > before:
            for column, new in self.aligner.align(list(islice(number, before, None))).items():
                old = self.found[column]
                self.found[column] = old + new if isinstance(old, list) else np.concatenate([old, new])
        return units


def _parts_of(memory: Memory, at: list[int], ids: list[int | None], places: list[int], texts: list[str]) -> pa.RecordBatch:
    """Align closed texts: counts, groups and distinct linked pairs of each."""
    units = memory.number_units(texts)
    found, known_units = memory.found, len(memory.number)
    # Distinct units of each text, and from them its distinct pairs.
    sizes = np.array([len(u) for u in units])
    key, count = np.unique(np.repeat(np.arange(len(texts)), sizes) * known_units + np.concatenate(units), return_counts=True)
    text, unit = key // known_units, key % known_units
    n_pairs = found["n_pairs"][unit]
    start = np.cumsum(found["n_pairs"]) - found["n_pairs"]
    place = np.repeat(start[unit] - (np.cumsum(n_pairs) - n_pairs), n_pairs) + np.arange(n_pairs.sum())
    known, pair = np.unique(found["pairs"][place], return_inverse=True)
    key, back = np.unique(np.repeat(text, n_pairs) * max(1, len(known)) + pair, return_inverse=True)
    times = _sums(back, found["times"][place] * np.repeat(count, n_pairs), len(key))
    ends = np.searchsorted(key // max(1, len(known)), np.arange(len(texts) + 1))
    sums = {c: _sums(text, found[c][unit] * count, len(texts)) for c in ("n_a", "n_b", "n_groups", "n_links")}
    unsound = np.bincount(text, ~found["sound"][unit], len(texts)) > 0
    groups = ["".join([found["groups"][u] for u in own.tolist()]) for own in units]
    # The groups of ranges are hashed together with those of their neighbours.
    whole = [a >= 0 for a in at]
    return pa.RecordBatch.from_arrays([
        pa.array(at, pa.int64()), pa.array(ids, pa.int64()), pa.array(places, pa.int32()), pa.array(~unsound),
        *[pa.array(sums[c]) for c in sums],
        pa.array([None if w else g for w, g in zip(whole, groups)], pa.string()),
        pa.array([hashlib.sha256(g[:-1].encode()).hexdigest() if w else None for w, g in zip(whole, groups)], pa.string()),
        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(known[key % max(1, len(known))], pa.int64())),
        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(times, pa.int32())),
    ], names=[f.split()[0] for f in PART.split(", ")])


def _align(byte_level: bytes, pieces: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = Memory(_aligner(byte_level, pieces))
        for batch in batches:
            first, chars, lengths = 0, 0, batch.column("chars").to_pylist()
            for i, n in enumerate(lengths):
                chars += n
                if chars >= SLICE_CHARS or i == len(lengths) - 1:
                    rows = batch.slice(first, i + 1 - first)
                    yield _parts_of(memory, *[rows.column(c).to_pylist() for c in ("at", "doc_id", "place", "text")])
                    first, chars = i + 1, 0

    return align


def join_fragments(fragments: list[tuple[int, str, str | None]]) -> tuple[tuple[int, str, str | None], list[tuple[int, str]]]:
    """Join neighbouring fragments: the new fragment, and the text that this closes.

    A fragment is its place, its open head and its open tail; without any seam
    it is all head, and its tail is None. Closed text has the place of the
    fragment that closed it, which each fragment but the first does once.
    """
    (place, *ends), closed = fragments[0], []
    ends = [e for e in ends if e is not None]
    for right, head, tail in fragments[1:]:
        pieces = [*ends[:-1], *SEAM.split(ends[-1] + head), *([] if tail is None else [tail])]
        if len(pieces) > 2:
            closed.append((right, " ".join(pieces[1:-1])))
        ends = [pieces[0], pieces[-1]][:len(pieces)]
    return (place, ends[0], ends[1] if len(ends) > 1 else None), closed


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn ranges into fragments and the closed text inside them."""
    for batch in batches:
        rows = [SEAM.split(text) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([
            *[batch.column(c) for c in ("at", "doc_id", "place")],
            pa.array([r[0] for r in rows], pa.string()),
            pa.array([r[-1] if len(r) > 1 else None for r in rows], pa.string()),
            pa.array([" ".join(r[1:-1]) if len(r) > 2 else None for r in rows], pa.string()),
        ], names=["at", "doc_id", "place", "head", "tail", "text"])


def _join_group(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("place")
    tails = [None if pd.isna(t) else t for t in rows["tail"]]
    (place, head, tail), closed = join_fragments(list(zip(rows["place"].tolist(), rows["head"], tails)))
    out = [(place, head, tail, None), *[(p, None, None, text) for p, text in closed]]
    return pd.DataFrame(out, columns=["place", "head", "tail", "text"]).assign(
        at=rows["at"].iloc[0], doc_id=rows["doc_id"].iloc[0])[["at", "doc_id", "place", "head", "tail", "text"]]


def _closed_ranges(long: DataFrame, range_chars: int, tasks: int) -> DataFrame:
    """Long texts as closed texts (at, doc_id, place, text), joined in order of place."""
    schema = "at bigint, doc_id bigint, place int, head string, tail string, text string"
    starts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / range_chars).cast("int"))
    cut = long.select("at", "doc_id", F.posexplode(
        F.transform(starts, lambda i: F.substring(F.col("text"), i * range_chars + 1, F.lit(range_chars)))).alias("place", "text"))
    cut = cut_lineage(cut.repartition(tasks, "at", "place").mapInArrow(_cut, schema))
    # The text inside a range stands after what its head closes.
    closed = [cut.where("text IS NOT NULL").select("at", "doc_id", (F.col("place") * 2 + 1).alias("place"), "text")]
    open_, ranges = cut.drop("text"), (cut.agg(F.max("place")).first()[0] or 0) + 1
    span = 1
    while span < ranges:
        span *= FAN_IN
        node = F.floor(F.col("place") / span).alias("node")
        joined = cut_lineage(open_.groupBy("at", node).applyInPandas(_join_group, schema))
        closed.append(joined.where("text IS NOT NULL").select("at", "doc_id", (F.col("place") * 2).alias("place"), "text"))
        open_ = joined.where("text IS NULL").drop("text")
    # The ends of a text close its first head and its last tail.
    closed += [open_.select("at", "doc_id", F.lit(0).alias("place"), F.col("head").alias("text")),
               open_.where("tail IS NOT NULL").select("at", "doc_id", F.lit(ranges * 2).alias("place"), F.col("tail").alias("text"))]
    return functools.reduce(DataFrame.union, closed)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the parts of each long text, which come in order, and hash its groups."""
    schema = pa.schema([("at", pa.int64()), ("doc_id", pa.int64()), ("sound", pa.bool_()), ("n_a", pa.int64()),
                        ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string())])
    held, digest, rest = None, hashlib.sha256(), ""

    def finished() -> pa.RecordBatch:
        digest.update(rest[:-1].encode())
        return pa.RecordBatch.from_pylist([held | {"groups_sha256": digest.hexdigest()}], schema=schema)

    for batch in batches:
        for row in batch.to_pylist():
            if held is None or held["at"] != row["at"]:
                if held is not None:
                    yield finished()
                held, digest, rest = {"at": row["at"], "doc_id": row["doc_id"], "sound": True}, hashlib.sha256(), ""
            held["sound"] &= row["sound"]
            for c in ("n_a", "n_b", "n_groups", "n_links"):
                held[c] = held.get(c, 0) + row[c]
            digest.update(rest.encode())
            rest = row["groups"]
    if held is not None:
        yield finished()


def align_tokens(docs: DataFrame, byte_level: bytes, pieces: bytes, range_chars: int = RANGE_CHARS) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of two tokenizers over all texts.

    Returns two tables. The first has one row per document (doc_id, n_a, n_b,
    n_groups, n_links, n_best, count_sum, groups_sha256); the second has, for
    each linked pair of token ids (a, b), the number of documents that link it
    (docs) and the highest such number of the same ``a`` (best). ``byte_level``
    and ``pieces`` are the contents of the tokenizers' files.

    Texts that are null or empty, or that the tokens of one tokenizer do not
    spell byte by byte, have no tokens: their counts are 0 and the hash is ''.
    Repeated rows count as documents of their own, null ids included.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.length("text"), F.lit(0)).alias("chars"))
    short = docs.where(F.col("chars").between(1, range_chars)).select(
        F.monotonically_increasing_id().alias("at"), "doc_id", F.lit(0).alias("place"), "text", "chars")
    parts = cut_lineage(short.mapInArrow(_align(byte_level, pieces), PART))
    whole = parts.where("sound")
    totals = whole.select("at", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    linked = whole.select("at", "pairs", "times")
    per_document = linked.select(F.explode("pairs").alias("pair"))

    long = cut_lineage(docs.where(F.col("chars") > range_chars).select(
        (-F.monotonically_increasing_id() - 1).alias("at"), "doc_id", "text"))
    if long_chars := long.agg(F.sum(F.length("text"))).first()[0]:
        tasks = 8 + long_chars // (TASK_RANGES * range_chars)
        ranges = _closed_ranges(long, range_chars, tasks).withColumn("chars", F.length("text"))
        ranges = cut_lineage(ranges.repartition(tasks, "at", "place").mapInArrow(_align(byte_level, pieces), PART))
        added = cut_lineage(ranges.drop("pairs", "times").repartition(tasks, "at").sortWithinPartitions("at", "place")
                            .mapInArrow(_add_up, TOTAL)).where("sound").drop("sound")
        totals = totals.unionByName(added)
        own = ranges.join(added.select("at"), "at", "left_semi").select("at", "pairs", "times")
        linked = linked.union(own)
        per_document = per_document.union(own.select("at", F.explode("pairs").alias("pair")).distinct().select("pair"))

    counts = cut_lineage(per_document.groupBy("pair").agg(F.count("*").alias("docs")))
    counts = cut_lineage(counts.withColumn("a", F.shiftright("pair", 32)).withColumn(
        "best", F.max("docs").over(Window.partitionBy("a"))))
    side = counts.select("pair", "docs", (F.col("docs") == F.col("best")).alias("is_best"))
    side = F.broadcast(side) if side.count() <= BROADCAST_PAIRS else side
    scored = (
        linked.select("at", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("n"))))
        .toDF("at", "pair", "n").join(side, "pair").groupBy("at").agg(
            F.sum(F.when(F.col("is_best"), F.col("n")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("docs")).alias("count_sum")))
    full = totals.join(scored, "at").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    none = parts.where("NOT sound").select("doc_id").union(docs.where("chars = 0").select("doc_id"))
    if long_chars:
        none = none.union(long.join(added, "at", "left_anti").select("doc_id"))
    zeros = none.select("doc_id", *[F.lit(0).cast("bigint").alias(c) for c in full.columns[1:-1]], F.lit("").alias("groups_sha256"))
    return full.union(zeros), counts.select(
        F.col("a").cast("int").alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "docs", "best")


def document_token_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token alignment of the whole documents table.

    ``tokenizers`` is the folder of the two vocabulary files, by default the
    one that the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (BYTE_LEVEL_FILE, PIECE_FILE):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    return align_tokens(read(spark, data_dir, "documents"), *files)[0]
