"""Document fingerprints by order MinHash.

MinHash forgets where words stand. Order MinHash numbers repeated k-mers,
selects the few with the smallest hashes and hashes them in the order of the
text, so that moved, inserted and deleted passages all lower the likeness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.common import read
from clickpath.llm.ordering import with_next

#: Words in a k-mer.
KMER_WORDS = 3

#: Where words part: at white space, and around each character of a script that
#: is written without spaces.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"
BETWEEN_WORDS = rf"[\s\p{{Z}}]|(?<={UNSPACED})|(?={UNSPACED})"

#: The k-mers with the smallest hashes that a text keeps. They are dealt to
#: 2**6 slots, and the two smallest of a slot are hashed together.
SELECTED, SLOT_BITS, IN_SLOT = 256, 6, 2

#: A k-mer is one number: its hash, then its place in the text in 27 bits.
PLACE_BITS = 27
PLACE = (1 << PLACE_BITS) - 1

#: Characters that stand for one slot in the printed fingerprint.
SLOT_DIGITS = 6


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it several times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _placed(key: Column, place: Column) -> Column:
    return key.bitwiseAND(F.lit(~PLACE)).bitwiseOR(place.bitwiseAND(F.lit(PLACE)))


def _repeated(keys: Column) -> Column:
    """Number the occurrences of each k-mer by bringing equal ones together."""

    def opens(items: Column) -> Callable[[Column, Column], Column]:
        return lambda item, i: (i == 0) | (
            F.shiftright(item, PLACE_BITS) != F.shiftright(F.get(items, i - 1), PLACE_BITS))

    def runs(later: Column) -> Column:
        """Number second and later occurrences, of which there are few in most texts."""
        places = F.filter(F.transform(later, lambda item, i: F.when(opens(later)(item, i), i)), F.isnotnull)
        return _let(places, lambda starts: F.flatten(F.transform(starts, lambda start, r: F.transform(
            F.slice(later, start + 1, F.coalesce(F.get(starts, r + 1), F.size(later)) - start),
            lambda item, n: _placed(F.xxhash64(item.bitwiseAND(F.lit(~PLACE)), n), item)))))

    def split(items: Column) -> Column:
        first = opens(items)
        return F.concat(F.filter(items, first),
                        _let(F.filter(items, lambda item, i: ~first(item, i)), runs))

    return _let(F.sort_array(F.transform(keys, lambda key, i: key.bitwiseOR(i.cast("long")))), split)


def _numbered(keys: Column) -> Column:
    """Each k-mer's place, with a hash of the k-mer and its occurrence number.

    The hash of a first occurrence is that of the k-mer itself.
    """
    return _let(keys, lambda all_keys: F.when(
        F.size(F.array_distinct(all_keys)) == F.size(all_keys),
        F.transform(all_keys, lambda key, i: key.bitwiseOR(i.cast("long")))
    ).otherwise(_repeated(all_keys)))


def order_minhash(text: Column) -> Column:
    """The fingerprint of a text: a sorted array with one number for each filled slot.

    Words are separated by white space; in scripts without spaces, each character
    is a word. A text of fewer than three words is one
    k-mer. The work is in proportion to the length, but for sorting.
    """

    def kmers(words: Column) -> Column:
        last = F.greatest(F.size(words) - KMER_WORDS, F.lit(0))
        return F.transform(
            F.sequence(F.lit(0), last),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(KMER_WORDS)]).bitwiseAND(F.lit(~PLACE)))

    def slot(item: Column) -> Column:
        return F.shiftrightunsigned(item, 64 - SLOT_BITS)

    def by_slot(item: Column) -> Column:
        """Move the last bits of the hash, which name the slot, to the front."""
        own = F.shiftleft(F.shiftright(item, PLACE_BITS), 64 - SLOT_BITS)
        rest = F.shiftleft(F.shiftrightunsigned(item, PLACE_BITS + SLOT_BITS), PLACE_BITS)
        return own.bitwiseOR(rest).bitwiseOR(item.bitwiseAND(F.lit(PLACE)))

    def select(ordered: Column) -> Column:
        def smallest(item: Column, i: Column) -> Column:
            return (i < IN_SLOT) | (slot(item) != slot(F.get(ordered, i - IN_SLOT)))

        return _let(F.filter(ordered, smallest), tuples)

    def tuples(chosen: Column) -> Column:
        def opens(item: Column, i: Column) -> Column:
            return (i == 0) | (slot(item) != slot(F.get(chosen, i - 1)))

        def value(item: Column, i: Column) -> Column:
            # The second smallest k-mer of the slot, if it has one.
            other = F.get(chosen, i + 1)
            paired = F.coalesce(slot(item) == slot(other), F.lit(False))
            swapped = paired & (other.bitwiseAND(F.lit(PLACE)) < item.bitwiseAND(F.lit(PLACE)))
            keys = [F.shiftright(c, PLACE_BITS) for c in (item, other)]
            hashed = F.when(~paired, F.xxhash64(keys[0])).when(
                swapped, F.xxhash64(keys[1], keys[0])).otherwise(F.xxhash64(*keys))
            return F.when(opens(item, i), (slot(item) * 65536 + F.pmod(hashed, F.lit(65536))).cast("int"))

        return F.array_compact(F.transform(chosen, value))

    minimal = F.slice(F.sort_array(_numbered(_let(F.split(text, BETWEEN_WORDS), kmers))), 1, SELECTED)
    hashed = _let(F.sort_array(F.transform(minimal, by_slot)), select)
    return F.when(F.length(text) > 0, hashed).otherwise(F.array().cast("array<int>"))


def printed(fingerprint: Column) -> Column:
    """The fingerprint as text: six hexadecimal digits for each filled slot."""
    return F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.hex(v), SLOT_DIGITS, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """The share of equal slots among those that either text fills; 1 for two empty texts."""
    both = F.size(F.array_union(F.transform(one, lambda v: F.shiftright(v, 16)),
                                F.transform(other, lambda v: F.shiftright(v, 16))))
    return F.when(both == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / both)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and measure how an edit and the next text compare.

    The edited text has its last half replaced by the start of the next
    document's text by doc_id. Null texts are empty; the next of the last
    document is the first. A document without an id has no next one: half of
    its text is cut away. Repeated rows are kept. Other columns are ignored.
    """
    whole = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(whole, "doc_id", {"fingerprint": order_minhash(F.col("text"))},
                       {"next_text": "text", "next_fingerprint": "fingerprint"})
    n_chars = F.length("text")
    replaced = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - replaced),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), replaced))
    texts = paired.select("doc_id", n_chars.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint",
                          edited.alias("edited"))
    marked = texts.withColumn("edited_fingerprint", order_minhash(F.col("edited"))).withColumn(
        "edited_sha256", F.sha2("edited", 256))
    nothing = F.array().cast("array<int>")
    return marked.select(
        "doc_id", "n_chars", "edited_sha256",
        printed(F.col("fingerprint")).alias("fingerprint"),
        printed(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.coalesce("next_fingerprint", nothing)).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the whole documents table."""
    return fingerprint_documents(read(spark, data_dir, "documents"))
