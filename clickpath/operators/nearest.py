"""Closest earlier click by address, found without comparing all pairs of a key.

The addresses of a join key's clicks form a tree of four levels: the octets of
IPv4 addresses, or the first three parts of other addresses and then the rest.
Each node knows when its first click happened and how far its addresses spread.
A conversion descends from the root. The levels passed so far bound the distance
from below; the spread of a node with an earlier click bounds it from above. Nodes
that cannot hold a click as close as one known to exist are left out, so few
addresses are compared at the end, however many clicks share the key.

A node is one row with an array of its children, so a step is an equi-join that
adds no rows but the nodes kept. Nodes are named by two 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickpath.functions.addresses import IPV4_OCTET_WEIGHTS, SEGMENT_WEIGHT_UNITS
from clickpath.sources.storage import cut_lineage

LEVELS = len(IPV4_OCTET_WEIGHTS)
PARTS = len(SEGMENT_WEIGHT_UNITS)

#: Children in one row; a node with more of them, which no IPv4 node has, gets several rows.
ROW_CHILDREN = 1024
#: Nodes with several rows that are sent to every task; more of them are joined by a shuffle.
BROADCAST_NODES = 100_000
#: Tasks that share the conversions of one key at its root, where all of them start.
ROOT_COPIES = 16


def _node(level: int) -> list[Column]:
    """The name of an address's node: its key and the first ``level`` parts of its path."""
    path = [F.col("key"), F.lit(level), *[F.get("path", i) for i in range(level)]]
    return [F.xxhash64(*path).alias("h1"), F.xxhash64(F.lit("second"), *path).alias("h2")]


def _addressed(rows: DataFrame, octets: str, parts: str, family: str) -> DataFrame:
    """Add ``ipv4``, the ``parts`` that count, their ``sizes`` (octets or lengths) and the ``path``."""
    ipv4 = F.col(family) == -1
    known = F.slice(parts, 1, PARTS)
    rows = rows.withColumns({
        "ipv4": ipv4, "parts": F.when(~ipv4, known),
        "sizes": F.when(ipv4, F.col(octets)).otherwise(F.transform(known, F.length)),
    })
    text = F.array(*[F.get("parts", i) for i in range(LEVELS - 1)],
                   F.to_json(F.array(*[F.get("parts", i) for i in range(LEVELS - 1, PARTS)])))
    return rows.withColumn("path", F.when(F.col("ipv4"), F.transform("sizes", lambda n: n.cast("string"))).otherwise(text))


def _large_nodes(addresses: DataFrame) -> DataFrame | None:
    """Nodes whose children need several rows, and how many: p1, p2, rows. None if there are none.

    An octet has 256 values, so only the parts of other addresses can make such nodes.
    """
    steps = F.array(*[F.struct(*[c.alias(name) for c, name in zip([*_node(i), *_node(i + 1)], ("p1", "p2", "h1", "h2"))])
                      for i in range(LEVELS)])
    large = cut_lineage(
        addresses.where("parts IS NOT NULL").select(F.inline(steps)).distinct().groupBy("p1", "p2").count()
        .where(F.col("count") > ROW_CHILDREN).select("p1", "p2", F.ceil(F.col("count") / ROW_CHILDREN).alias("rows")))
    n = large.count()
    return None if not n else F.broadcast(large) if n <= BROADCAST_NODES else large


def _children(addresses: DataFrame, level: int, large: DataFrame | None) -> DataFrame:
    """Nodes of ``level`` with their children: h1, h2 and an array ``children``."""
    last = level + 1 == LEVELS
    own = [F.get("parts", i) for i in (range(level, PARTS) if last else [level])]
    spread = [] if last else list(range(level + 1, PARTS))
    nodes = addresses.select(
        *[c.alias(name) for c, name in zip(_node(level), ("p1", "p2"))], *_node(level + 1), "first", "sizes",
        F.get("sizes", level).alias("size"), F.array(*own).alias("own"))
    if not last:  # the last level has a node for each address
        nodes = nodes.groupBy("p1", "p2", "h1", "h2").agg(
            F.min("first").alias("first"), F.first("size").alias("size"), F.first("own").alias("own"),
            *[F.min(F.get("sizes", i)).alias(f"low{i}") for i in spread],
            *[F.max(F.get("sizes", i)).alias(f"high{i}") for i in spread])
    child = F.struct("h1", "h2", "first", "size", "own", *[
        F.array(*[F.col(f"{end}{i}") for i in spread]).cast("array<int>").alias(end) for end in ("low", "high")])
    row = F.lit(0)
    if large is not None:
        nodes = nodes.join(large, ["p1", "p2"], "left")
        row = F.pmod("h1", F.coalesce("rows", F.lit(1)))
    return nodes.groupBy("p1", "p2", row.alias("row")).agg(F.collect_list(child).alias("children")).select(
        F.col("p1").alias("h1"), F.col("p2").alias("h2"), "children")


def _squared(a: Column, b: Column) -> Column:
    return (a - b).cast("bigint") * (a - b)


def _step(level: int, child: Column) -> Column:
    """What this level adds to the distance of a conversion from a child."""
    covered = range(level, PARTS) if level + 1 == LEVELS else [level]
    edits = sum((F.lit(SEGMENT_WEIGHT_UNITS[i]).cast("bigint") * F.coalesce(
        F.levenshtein(F.get("parts", i), F.get(child["own"], i - level)), F.lit(0)) for i in covered), F.lit(0).cast("bigint"))
    return F.when(F.col("ipv4"), IPV4_OCTET_WEIGHTS[level] * _squared(F.get("sizes", level), child["size"])).otherwise(edits)


def _rest(level: int, child: Column) -> Column:
    """The most that later levels can add, given how far the child's addresses spread."""
    if level + 1 == LEVELS:
        return F.lit(0).cast("bigint")

    def ends(i: int) -> tuple[Column, Column, Column]:
        return F.get("sizes", i), F.get(child["low"], i - level - 1), F.get(child["high"], i - level - 1)

    octets = [(IPV4_OCTET_WEIGHTS[i], *ends(i)) for i in range(level + 1, LEVELS)]
    parts = [(SEGMENT_WEIGHT_UNITS[i], *ends(i)) for i in range(level + 1, PARTS)]
    # Two texts differ by as many edits as the longer one has characters at most.
    return F.when(F.col("ipv4"), sum((w * F.greatest(_squared(n, low), _squared(n, high)) for w, n, low, high in octets), F.lit(0))
                  ).otherwise(sum((F.lit(w).cast("bigint") * F.coalesce(F.greatest(n, high), F.lit(0)) for w, n, _, high in parts), F.lit(0)))


def _judged(level: int) -> Callable[[Column], Column]:
    """A child with the least and the most distance of its closest click."""

    def judged(child: Column) -> Column:
        least = F.col("least") + _step(level, child)
        return F.struct(child["h1"].alias("h1"), child["h2"].alias("h2"), least.alias("least"),
                        (least + _rest(level, child)).alias("most"))

    return judged


def _at_nodes(conversions: DataFrame, nodes: DataFrame, level: int) -> DataFrame:
    """Conversions with the children of their nodes; those at one root are shared by several tasks.

    Few bytes make much work here, so tasks are neither merged by their bytes
    nor left to the few that hold the nodes.
    """
    tasks, by = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")), ["h1", "h2"]
    if level == 0:
        copies = F.sequence(F.lit(0).cast("bigint"), F.lit(ROOT_COPIES - 1).cast("bigint"))
        conversions = conversions.withColumn("copy", F.pmod(F.xxhash64("conversion_id"), F.lit(ROOT_COPIES)))
        nodes, by = nodes.withColumn("copy", F.explode(copies)), [*by, "copy"]
    return conversions.repartition(tasks, *by).join(nodes.repartition(tasks, *by).hint("merge"), by)


def nearest_addresses(conversions: DataFrame, clicks: DataFrame) -> DataFrame:
    """For each conversion the clicks that may be its closest: one address, or several at equal distance.

    ``conversions`` has conversion_id, key (numbers that stand for all equi-join
    keys), v_time, v_family, v_octets and v_parts; ``clicks`` has click_id, key,
    c_time, c_family, c_octets and c_parts. Columns: conversion_id, click_id,
    rank_key (the exact distance). Conversions without an earlier click are left out.
    """
    placed = _addressed(clicks, "c_octets", "c_parts", "c_family")
    addresses = cut_lineage(placed.groupBy("key", "path").agg(
        F.min("c_time").alias("first"), F.first("sizes").alias("sizes"), F.first("parts").alias("parts")))
    large = _large_nodes(addresses)
    facts = ["conversion_id", "v_time", "ipv4", "sizes", "parts"]
    open_ = _addressed(conversions, "v_octets", "v_parts", "v_family").select(
        *facts, *_node(0), F.lit(0).cast("bigint").alias("least"), F.lit((1 << 63) - 1).alias("most"))
    for level in range(LEVELS):
        if level == LEVELS - 1:
            # A click known in one node rules out the others, before their addresses are looked at.
            known = F.min("most").over(Window.partitionBy("conversion_id"))
            open_ = open_.withColumn("most", known).where("least <= most")
        earlier = F.filter("children", lambda child: child["first"] < F.col("v_time"))
        open_ = (
            _at_nodes(open_, _children(addresses, level, large), level)
            .select(*facts, "most", F.transform(earlier, _judged(level)).alias("near"))
            .withColumn("most", F.least("most", F.array_min(F.transform("near", lambda n: n["most"]))))
            .select(*facts, "most", F.explode(F.filter("near", lambda n: n["least"] <= F.col("most"))).alias("node"))
            .select(*facts, "node.h1", "node.h2", "node.least", "most"))
    # An address may have many clicks: its lowest id so far is a running minimum, not a join.
    asked = open_.select("h1", "h2", "conversion_id", F.col("least").alias("rank_key"), F.col("v_time").alias("time"),
                         F.lit(None).cast("bigint").alias("click"))
    leaves = placed.select(*_node(LEVELS), F.lit(None).cast(conversions.schema["conversion_id"].dataType).alias("conversion_id"),
                           F.lit(None).cast("bigint").alias("rank_key"), F.col("c_time").alias("time"), F.col("click_id").alias("click"))
    so_far = Window.partitionBy("h1", "h2").orderBy("time", F.col("click").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return asked.unionByName(leaves).withColumn("click_id", F.min("click").over(so_far)).where(
        "conversion_id IS NOT NULL AND click_id IS NOT NULL").select("conversion_id", "click_id", "rank_key")
