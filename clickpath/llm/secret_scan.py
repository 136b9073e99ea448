"""Secret scans that weigh a candidate by who owns copies of it.

A credential copied from documentation turns up in many repositories of many
owners. One that only a single owner has looks live. The candidates of the
whole corpus are counted by distinct documents and sources to tell them apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickpath.llm.common import read
from clickpath.sources.storage import cut_lineage

#: Kinds of secret in the order in which spans at the same start are listed:
#: the pattern, the group that holds the value, and the least length of the value.
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}

#: A value that at least so many owners have is an example, not a live secret.
EXAMPLE_OWNERS = 3


def _pieces(text: Column, kind: str) -> Column:
    """The matches of one kind in their order, each with the length of the text between it and the one before.

    That text is what ``split`` returns. Its last piece has no match.
    """
    pattern, group, _ = PATTERNS[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    sizes = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.length(match).alias("size")))
    pieces = F.zip_with(sizes, values, lambda piece, value: F.struct(
        F.lit(list(PATTERNS).index(kind)).alias("kind_no"), F.lit(kind).alias("kind"),
        piece["gap"].alias("gap"), piece["size"].alias("size"), value.alias("value")))
    nothing = F.array().cast("array<struct<kind_no:int,kind:string,gap:int,size:int,value:string>>")
    return F.when(text.rlike(pattern), pieces).otherwise(nothing)


def _placed(scanned: DataFrame) -> DataFrame:
    """One row for each candidate, with its ``span``: start, kind_no, end, kind and value."""
    so_far = (Window.partitionBy("row", "kind_no").orderBy("n")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    end = F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int")
    least = F.get(F.lit([least for _, _, least in PATTERNS.values()]), F.col("kind_no"))
    return (
        scanned.select("row", "repository", "owner", F.posexplode("pieces").alias("n", "piece"))
        .select("row", "repository", "owner", "n", "piece.*").where("size IS NOT NULL")
        .withColumn("end", end).where(F.length("value") >= least)
        .select("row", "repository", "owner", F.struct(
            (F.col("end") - F.col("size")).alias("start"), "kind_no", "end", "kind", "value").alias("span")))


def scan_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source",
                 example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Find candidate secrets in every text and count who has each value.

    Returns doc_id and ``found`` for each row of ``docs``. ``found`` is sorted by
    start and has, for each candidate, its kind, start and end in code points
    (end exclusive), the number of distinct repositories and owners with the
    same value, and ``live``: fewer than ``example_owners`` owners have it, and
    it mixes letters and digits. Null and empty texts hold no candidates, a
    missing owner or repository is one of its own, repeated rows are kept, and
    other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    pieces = F.concat(*[_pieces(text, kind) for kind in PATTERNS])
    scanned = cut_lineage(docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), pieces.alias("pieces")))
    candidates = cut_lineage(_placed(scanned).withColumn("key", F.xxhash64("span.value")))
    ownership = candidates.groupBy("key").agg(
        F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners"))
    value = F.col("span.value")
    live = (F.col("owners") < example_owners) & value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    judged = candidates.drop("repository", "owner").join(ownership, "key").groupBy("row").agg(F.sort_array(
        F.collect_list(F.struct(
            "span.start", "span.kind_no", "span.end", "span.kind", F.length(value).alias("n_chars"),
            "repositories", "owners", live.alias("live")))).alias("found"))
    kind = "array<struct<start:int,kind_no:int,end:int,kind:string,n_chars:int,repositories:bigint,owners:bigint,live:boolean>>"
    return scanned.select("row", "doc_id").join(judged, "row", "left").select(
        "doc_id", F.coalesce("found", F.array().cast(kind)).alias("found"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate secrets of the whole documents table.

    ``spans`` lists the candidates and, for each that looks live, its value as
    a span of the kind ``live``.
    """
    found = F.col("found")
    # Start and end in one number, as distinct numbers are found by hash and distinct structs pair by pair.
    places = F.array_distinct(F.transform(F.filter(found, lambda s: s["live"]), lambda s: F.shiftleft(
        (s["end"] - s["n_chars"]).cast("long"), 32) + s["end"]))
    live = F.transform(places, lambda place: F.struct(
        F.shiftright(place, 32).cast("int").alias("start"), F.lit(len(PATTERNS)).alias("kind_no"),
        place.bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("end"), F.lit("live").alias("kind")))
    plain = F.transform(found, lambda s: F.struct(s["start"], s["kind_no"], s["end"], s["kind"]))
    counts = [_count(found, kind).alias(f"n_{kind}") for kind in PATTERNS]
    return scan_secrets(read(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(_listed(found), 256).alias("base_sha256"),
        _listed(F.sort_array(F.concat(plain, live))).alias("spans"),
        F.size(live).cast("long").alias("n_live"),
        F.coalesce(F.array_max(F.transform(found, lambda s: s["owners"])), F.lit(0)).alias("most_owners"))
