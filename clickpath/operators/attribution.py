"""Conversion attribution: pick, for every install, the earlier matching click
whose client address is closest.

Eligibility of a (conversion, click) pair:

* both rows have non-null keys (``ad_id``, ``user_agent`` by default), time and
  address, and the keys are equal as exact values (the sentinels -1 and ''
  match each other);
* the click is strictly earlier than the conversion (optionally, by at most a
  look-back span);
* both or neither address is IPv4.

The winner has the smallest weighted address distance (see
:mod:`clickpath.functions.addresses`), ties going to the lowest click id. A
click may win many conversions.

Plan shape. Addresses are parsed once per row before the join, and the part
count of non-IPv4 addresses is an equi-join key, so incomparable pairs are
never formed. Two hashes stand for the keys from then on. A key with few clicks
sends them to its conversions as one array. For the other keys, each (keys,
address) group of clicks is first reduced to the clicks that can still win: a click is dropped when another click of the
same keys and address is no later and has a lower id, because that other click
is eligible whenever it is, is equally close, and wins the tie. The reduction
runs in two salted window passes so that a hot bot address never lands in one
task whole. Conversions with an eligible click at distance 0 (the same
address) are settled by an equi-join on the address and a minimum. The other
conversions descend through the addresses of their key (see
:mod:`clickpath.operators.nearest`), so a hot key costs each of them a few
hundred bounds instead of a comparison with all its clicks. With a look-back
they do so twice, for two spans of time. Join and window keys lead with a 64-bit hash of the text keys so sorts
compare longs first. The reduced inputs are written to the checkpoint folder
once, since several stages read them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickpath.functions.addresses import (
    SEGMENT_UNIT,
    address_family_key,
    ipv4_octets,
    ipv4_squared_distance,
    segment_distance_units,
    segments,
)
from clickpath.functions.logs import is_ipv4
from clickpath.operators.nearest import nearest_addresses
from clickpath.sources.storage import cut_lineage

DEFAULT_KEYS = ("ad_id", "user_agent")
# What is known of a pair of a conversion and a click.
PAIR_COLUMNS = ("conversion_id", "click_id", "is_ipv4", "v_ip", "c_ip", "c_time", "v_octets", "c_octets", "v_parts", "c_parts")
# Two 64-bit hashes that stand for the values of all keys once rows have been read.
HASHED_KEYS = ("_k1", "_k2")
# Up to so many clicks of a key meet each of its conversions as one array.
SMALL_KEY_CLICKS = 256
# Larger keys are named to every task up to this many; more of them are joined by a shuffle.
BROADCAST_KEYS = 500_000
# Salt buckets of the click reduction; a hot address is spread over this many tasks.
FRONTIER_SALTS = 32
# Join keys whose (conversions x clicks) exceeds this are split over several tasks.
HOT_KEY_PAIRS = 250_000
# The hot-key table is broadcast only up to this many rows.
HOT_KEY_BROADCAST_ROWS = 100_000
# Most tasks that form pairs; each has HOT_KEY_PAIRS of them unless there are too many for that.
PAIR_TASKS = 10_000
# Conversions of a key that take their bags from one copy of its clicks.
BAG_CONVERSIONS = 250
# Time buckets of the pair-free click counts: one hour of a key's clicks per window task.
PREFIX_BUCKET_MS = 3_600_000


def _not_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _hash_keys(rows: DataFrame, keys: Sequence[str], prefix: str = "") -> DataFrame:
    """Put :data:`HASHED_KEYS` in place of the key columns; they are null where a key is."""
    values = [F.col(f"{prefix}{k}") for k in keys]
    known = _not_null(*[f"{prefix}{k}" for k in keys])
    first, second = (f"{prefix}{k}" for k in HASHED_KEYS)
    return rows.withColumns({
        first: F.when(known, F.xxhash64(*values)), second: F.when(known, F.xxhash64(F.lit("second"), *values)),
    }).drop(*[f"{prefix}{k}" for k in keys])


def first_arrivals(table: DataFrame, key: str, columns: Sequence[str],
                   arrival: str = "received_at") -> DataFrame:
    """One row per ``key``: the copy that arrived first, with ``columns``.

    Copies delivered at the same instant are identical; should redeliveries
    disagree, the earliest arrival wins and remaining ties go to the smallest
    values, nulls first, so the choice never depends on partitioning. Without
    an ``arrival`` column any copy is kept.
    """
    if arrival not in table.columns:
        return table.select(key, *columns).dropDuplicates([key])
    first = F.min(F.struct(F.col(arrival), *[F.col(c) for c in columns])).alias("_first")
    return table.groupBy(key).agg(first).select(key, *[F.col(f"_first.{c}").alias(c) for c in columns])


def distinct_conversions(
    conversions: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    conversion_id: str = "conversion_id",
    time: str = "ts_ms",
    ip: str = "ip",
    arrival: str = "received_at",
) -> DataFrame:
    """One row per conversion id (its first arrival) with the columns attribution needs.

    Columns: conversion_id, v_time, v_ip, the key columns, v_ipv4 (never null),
    v_family (null when the address is null), v_octets, v_parts.
    """
    base = first_arrivals(conversions, conversion_id, [time, ip, *keys], arrival).select(
        F.col(conversion_id).alias("conversion_id"),
        F.col(time).alias("v_time"),
        F.col(ip).alias("v_ip"),
        *[F.col(k) for k in keys],
    )
    return base.select(
        "*",
        is_ipv4("v_ip").alias("v_ipv4"),
        F.when(F.col("v_ip").isNotNull(), address_family_key("v_ip")).alias("v_family"),
        ipv4_octets("v_ip").alias("v_octets"),
        segments("v_ip").alias("v_parts"),
    )


def eligible_clicks(
    clicks: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    click_id: str = "click_id",
    time: str = "ts_ms",
    ip: str = "ip",
    distinct: bool = True,
) -> DataFrame:
    """Clicks with non-null keys, time and address, renamed for the join.

    Copies of a click are identical, so ``distinct`` removes them with a
    key-only hash aggregation. Columns: click_id, c_time, c_ip, c_<key>...,
    c_ipv4, c_family.
    """
    base = clicks.where(_not_null(click_id, time, ip, *keys)).select(
        F.col(click_id).alias("click_id"),
        F.col(time).alias("c_time"),
        F.col(ip).alias("c_ip"),
        *[F.col(k).alias(f"c_{k}") for k in keys],
    )
    if distinct:
        base = base.distinct()
    return base.select(
        "*", is_ipv4("c_ip").alias("c_ipv4"), address_family_key("c_ip").alias("c_family")
    )


def winnable_clicks(clicks: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                    salts: int = FRONTIER_SALTS, bounded_lookback: bool = False) -> DataFrame:
    """Clicks of :func:`eligible_clicks` shape that can still win some conversion.

    Within one (keys, address) group a click can win only if every click that
    is no later has a higher id. Equal instants collapse to their lowest id
    first (a partial aggregation), then a salted running minimum drops dominated
    clicks per salt, and a second running minimum over the few survivors
    finishes the job exactly: a click dominated inside its salt is dominated
    overall.

    With a bounded look-back an earlier click can leave the window while a
    later one is still inside it, so only the equal-instant collapse is exact
    and it is the only reduction applied.
    """
    group = ["_gk"] + [f"c_{k}" for k in keys] + ["c_ip"]
    # A 64-bit hash leads every grouping key: sorts compare it first and reach the
    # long text keys only on equal hashes. The text keys keep grouping exact.
    clicks = clicks.withColumn("_gk", F.xxhash64(*[F.col(f"c_{k}") for k in keys], F.col("c_ip")))
    collapsed = clicks.groupBy(*group, "c_time").agg(
        F.min("click_id").alias("click_id"),
        F.first("c_ipv4").alias("c_ipv4"),
        F.first("c_family").alias("c_family"),
    )
    if bounded_lookback:
        return collapsed.drop("_gk")

    def frontier(df: DataFrame, partition: list) -> DataFrame:
        w = (
            Window.partitionBy(*partition)
            .orderBy("c_time", "click_id")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        earlier_min = F.min("click_id").over(w)
        return (
            df.withColumn("_earlier_min", earlier_min)
            .where(F.col("_earlier_min").isNull() | (F.col("click_id") < F.col("_earlier_min")))
            .drop("_earlier_min")
        )

    salted = collapsed.withColumn("_salt", F.pmod(F.xxhash64("click_id"), F.lit(salts)))
    stage1 = frontier(salted, group + ["_salt"]).drop("_salt")
    return frontier(stage1, group).drop("_gk")


def _pair_condition(keys: Sequence[str], family_col: str, click_family_col: str,
                    lookback: int | None) -> Column:
    cond = F.col(family_col) == F.col(click_family_col)
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"c_{k}"))
    cond = cond & (F.col("c_time") < F.col("v_time"))
    if lookback is not None:
        cond = cond & (F.col("v_time") - F.col("c_time") <= F.lit(lookback))
    return cond


def _lowest_ids_in_lookback(conv: DataFrame, clicks: DataFrame, keys: Sequence[str], lookback: int) -> DataFrame:
    """Per conversion the lowest id among clicks of its keys and address in the look-back, if any.

    No pair is formed. Time is cut into spans as long as the look-back, so a
    conversion can match the clicks before it in its own span, whose lowest id
    is a running minimum forwards, and the last clicks of the span before,
    whose lowest id is a running minimum backwards. Both minima run along one
    ``at``: the time, or the negative time for the second.
    Columns: conversion_id, _exact_click (null without such a click).
    """
    width = F.lit(int(lookback))

    def sides(time: Column, before: Column, shift: int) -> Column:
        span = F.floor(time / width)
        return F.inline(F.array(
            F.struct(span.alias("span"), F.lit(1).alias("way"), time.alias("at")),
            F.struct((span - shift).alias("span"), F.lit(-1).alias("way"), (-before).alias("at")),
        ))

    same = [F.col(k).alias(k) for k in keys]
    asked = conv.where(_not_null("v_time", "v_family", *keys)).select(
        F.col("_jk").alias("jk"), *same, F.slice("v_parts", 1, 8).alias("address"), F.col("v_family").alias("family"),
        "conversion_id", F.lit(None).cast("bigint").alias("click"),
        sides(F.col("v_time"), F.col("v_time") - width, 1))
    given = clicks.select(
        F.col("_c_jk").alias("jk"), *[F.col(f"c_{k}").alias(k) for k in keys],
        F.slice("c_parts", 1, 8).alias("address"), F.col("c_family").alias("family"),
        F.lit(None).cast(conv.schema["conversion_id"].dataType).alias("conversion_id"), F.col("click_id").alias("click"),
        sides(F.col("c_time"), F.col("c_time"), 0))
    # At one instant, a click is too late going forwards and still counts going backwards.
    late = F.col("click").isNotNull() == (F.col("way") == 1)
    running = (
        Window.partitionBy("jk", *keys, "family", "address", "span", "way").orderBy("at", late)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        asked.unionByName(given).withColumn("lowest", F.min("click").over(running))
        .where(F.col("conversion_id").isNotNull())
        .groupBy("conversion_id").agg(F.min("lowest").alias("_exact_click"))
    )


def _exact_address_winners(conv: DataFrame, clicks: DataFrame, keys: Sequence[str],
                           lookback: int | None) -> tuple[DataFrame, DataFrame]:
    """Settle conversions that have an eligible click at distance 0.

    Distance 0 means the same address family and the same first eight
    address parts (for IPv4: the same address). No click can beat it, and among
    such clicks the lowest id wins. Few clicks of an address can still win when
    there is no look-back, so an equi-join and a minimum decide; with one, all
    can, and running minima do. Returns (winners, remaining conversions).
    """
    c_key = clicks.select(
        "_c_jk", *[f"c_{k}" for k in keys], "c_family", "c_time", "click_id",
        F.slice("c_parts", 1, 8).alias("_c_addr"),
    )
    cond = (
        (F.col("_jk") == F.col("_c_jk"))
        & (F.slice("v_parts", 1, 8) == F.col("_c_addr"))
        & _pair_condition(keys, "v_family", "c_family", lookback)
    )
    winners = _lowest_ids_in_lookback(conv, clicks, keys, lookback) if lookback is not None else (
        conv.join(c_key, cond)
        .groupBy("conversion_id")
        .agg(F.min("click_id").alias("_exact_click"))
    )
    # One written table holds every conversion with its exact winner, if any;
    # both the settled and the remaining conversions are read from it.
    flagged = cut_lineage(conv.join(winners, "conversion_id", "left"))
    settled = flagged.where(F.col("_exact_click").isNotNull()).select(
        "conversion_id", "v_ipv4", F.col("v_ip").isNotNull().alias("has_ip"),
        F.col("_exact_click").alias("click_id"),
        F.lit(0).cast("bigint").alias("rank_key"), F.lit(0.0).alias("distance"),
    )
    remaining = flagged.where(F.col("_exact_click").isNull()).drop("_exact_click")
    return settled, remaining


def _salt_hot_keys(conv: DataFrame, clicks: DataFrame,
                   pairs_per_task: int | None = None) -> tuple[DataFrame, DataFrame, int]:
    """Put the rows of each key into blocks and spread the pair work of hot keys over a grid of tasks.

    The pairs of a key number at most n_v x n_c (its conversions times its
    clicks). A key above ``pairs_per_task`` gets ``s = ceil(pairs /
    pairs_per_task)`` cells, however many that are, arranged as an r x c grid
    with r / c close to n_v / n_c: each conversion takes one grid row and each
    click one grid column. The conversions of a row become one array ``ours``,
    copied into the c cells of that row; the clicks of a column become one array
    ``theirs`` without repeated elements, copied into its r cells. So every
    conversion still meets every click of its key exactly once, and only arrays
    are copied. Other keys keep the single cell (0, 0) and are not copied.

    There are no more cells than tasks can be, so that a cell, and not the
    number of copies, grows with the square of a key. Rows of a key that has
    none on the other side count as if it had one, which bounds their arrays.
    The hot-key table is counted first; it is broadcast only when that count
    is below ``HOT_KEY_BROADCAST_ROWS``, otherwise it is joined by a shuffle.
    Also returns the pairs of all keys, at most.
    """
    conv_n = conv.groupBy("_jk").agg(F.count("*").alias("_nv"))
    click_n = clicks.groupBy(F.col("_c_jk").alias("_jk")).agg(F.count("*").alias("_nc"))
    est = cut_lineage(conv_n.join(click_n, "_jk", "full").na.fill(1, ["_nv", "_nc"])
                      .withColumn("_pairs", F.col("_nv") * F.col("_nc")))
    total = est.agg(F.sum("_pairs")).first()[0] or 0
    pairs_per_task = max(pairs_per_task or HOT_KEY_PAIRS, total // PAIR_TASKS)
    cells = F.ceil(F.col("_pairs") / F.lit(pairs_per_task))
    rows = F.greatest(F.lit(1), F.least(cells, F.round(F.sqrt(cells * F.col("_nv") / F.col("_nc")))))
    hot = (
        est.where(F.col("_pairs") > pairs_per_task)
        .withColumn("_cells", cells)
        .withColumn("_gr", rows.cast("int"))
        .withColumn("_gc", F.ceil(F.col("_cells") / F.col("_gr")).cast("int"))
        .select("_jk", "_gr", "_gc")
    )
    hot = cut_lineage(hot)
    side = F.broadcast(hot) if hot.count() <= HOT_KEY_BROADCAST_ROWS else hot
    gr, gc = F.coalesce(F.col("_gr"), F.lit(1)), F.coalesce(F.col("_gc"), F.lit(1))

    def blocks(rows: DataFrame, key: str, line: str, row_id: str, lines: Column, cell: str, copies: Column,
               gathered: Column) -> DataFrame:
        return (
            rows.join(side.withColumnRenamed("_jk", key), key, "left")
            .withColumns({line: F.pmod(F.xxhash64(row_id), lines).cast("int"), "_copies": copies})
            .groupBy(key, line, "_copies").agg(gathered)
            .withColumn(cell, F.explode(F.sequence(F.lit(0), F.col("_copies") - 1))).drop("_copies")
        )

    def row(rows: DataFrame, key: str) -> Column:
        return F.struct(*[c for c in rows.columns if c != key])

    return (blocks(conv, "_jk", "_salt", "conversion_id", gr, "_cell", gc, F.collect_list(row(conv, "_jk")).alias("ours")),
            blocks(clicks, "_c_jk", "_c_cell", "click_id", gc, "_c_salt", gr,
                   F.collect_set(row(clicks, "_c_jk")).alias("theirs")), total)


def _distance(rank_key: Column) -> Column:
    """The distance that an exact integer rank stands for, given the conversion's ``v_ipv4``."""
    rank = rank_key.cast("double")
    return F.when(F.col("v_ipv4"), F.sqrt(rank)).otherwise(rank / F.lit(SEGMENT_UNIT))


def _parsed_clicks(clicks: DataFrame) -> DataFrame:
    return clicks.withColumn("c_octets", ipv4_octets("c_ip")).withColumn(
        "c_parts", segments("c_ip")
    )


def attribute(
    conversions: DataFrame,
    clicks: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    lookback: int | None = None,
    conversion_id: str = "conversion_id",
    click_id: str = "click_id",
    time: str = "ts_ms",
    ip: str = "ip",
    with_rank: bool = False,
    ipv4: bool | None = None,
) -> DataFrame:
    """Winning click per distinct conversion.

    Columns: conversion_id, click_id, distance, is_ipv4, has_ip; ``click_id``
    and ``distance`` are null when no click is eligible, ``is_ipv4`` describes
    the conversion's address and ``has_ip`` whether it has one. With
    ``with_rank`` the exact integer distance key ``rank_key`` is added, which
    orders winners found in separate runs the same way this run would.
    ``ipv4`` restricts the run to conversions with, or without, an IPv4 address.
    """
    conv = _hash_keys(distinct_conversions(conversions, keys, conversion_id, time, ip), keys)
    eligible = _hash_keys(eligible_clicks(clicks, keys, click_id, time, ip, distinct=False), keys, "c_")
    if ipv4 is not None:
        conv, eligible = conv.where(F.col("v_ipv4") == ipv4), eligible.where(F.col("c_ipv4") == ipv4)
    conv = cut_lineage(conv)
    few, many = _by_key_size(conv, eligible, "v_family", "c_family")
    best = _closest_of_few(*few, lookback)
    if many is not None:
        best = best.unionByName(_closest_of_many(*many, lookback))
    return best.select(
        "conversion_id",
        "click_id",
        "distance",
        F.col("v_ipv4").alias("is_ipv4"),
        "has_ip",
        *(["rank_key"] if with_rank else []),
    )


def _by_key_size(conv: DataFrame, clicks: DataFrame, family: str, click_family: str) -> tuple:
    """Conversions and clicks of keys with up to :data:`SMALL_KEY_CLICKS` clicks, and of the others.

    A key counts once for each address family. Conversions without clicks are
    among the first; the second is None if there is no such key.
    """
    given = [*[f"c_{k}" for k in HASHED_KEYS], click_family]
    names = [f"_large{i}" for i in range(len(given))]
    counts = clicks.groupBy(*[F.col(c).alias(n) for c, n in zip(given, names)]).agg(F.count("*").alias("n"))
    large = cut_lineage(counts.where(F.col("n") > SMALL_KEY_CLICKS).select(*names))
    n = large.count()
    if not n:
        return (conv, clicks), None
    large = F.broadcast(large) if n <= BROADCAST_KEYS else large

    def parted(how: str) -> tuple[DataFrame, DataFrame]:
        return tuple(rows.join(large, [F.col(c) == F.col(name) for c, name in zip(columns, names)], how)
                     for rows, columns in ((conv, [*HASHED_KEYS, family]), (clicks, given)))

    return parted("left_anti"), parted("left_semi")


def _closest_of_few(conv: DataFrame, clicks: DataFrame, lookback: int | None) -> DataFrame:
    """The closest click of conversions whose keys have few clicks.

    The clicks of a key are one array, so each click and each conversion is
    shuffled once and no pair becomes a row.
    """
    parsed = F.transform("clicks", lambda c: F.struct(
        c["c_time"].alias("time"), c["click_id"].alias("click_id"), ipv4_octets(c["c_ip"]).alias("octets"),
        F.when(F.col("family") != -1, segments(c["c_ip"])).alias("parts")))
    given = clicks.groupBy(*[F.col(f"c_{k}") for k in HASHED_KEYS], F.col("c_family").alias("family")).agg(
        F.collect_list(F.struct("c_time", "click_id", "c_ip")).alias("clicks")).withColumn("clicks", parsed)

    def counts(c: Column) -> Column:
        earlier = c["time"] < F.col("v_time")
        return earlier if lookback is None else earlier & (F.col("v_time") - c["time"] <= F.lit(lookback))

    def ranked(c: Column) -> Column:
        return F.struct(
            F.when(F.col("v_ipv4"), ipv4_squared_distance("v_octets", c["octets"]))
            .otherwise(segment_distance_units("v_parts", c["parts"])).alias("rank_key"), c["click_id"].alias("click_id"))

    same = [F.col(k) == F.col(f"c_{k}") for k in HASHED_KEYS] + [F.col("v_family") == F.col("family")]
    best = conv.join(given, same, "left").select(
        "conversion_id", "v_ipv4", F.col("v_ip").isNotNull().alias("has_ip"),
        F.array_min(F.transform(F.filter("clicks", counts), ranked)).alias("_best"))
    return best.select("conversion_id", "v_ipv4", "has_ip", "_best.click_id", "_best.rank_key",
                       _distance(F.col("_best.rank_key")).alias("distance"))


def _closest_of_many(conv: DataFrame, clicks: DataFrame, lookback: int | None) -> DataFrame:
    """The closest click of conversions whose keys have many clicks."""
    conv = conv.withColumn("_jk", F.xxhash64(*HASHED_KEYS, "v_family"))
    reduced = cut_lineage(_parsed_clicks(
        winnable_clicks(clicks, HASHED_KEYS, bounded_lookback=lookback is not None)
    ).withColumn("_c_jk", F.xxhash64(*[F.col(f"c_{k}") for k in HASHED_KEYS], F.col("c_family"))))
    exact, conv = _exact_address_winners(conv, reduced, HASHED_KEYS, lookback)
    return _closest(conv, reduced, HASHED_KEYS, lookback).unionByName(exact)


def _closest(conv: DataFrame, clicks: DataFrame, keys: Sequence[str], lookback: int | None) -> DataFrame:
    """The closest earlier click of each conversion, by a search through the addresses of its key.

    With a look-back, time is cut into spans of its length. A conversion asks for
    the clicks before it in its own span and, with time running backwards, for
    the last clicks of the span before. Either is a search for earlier clicks.
    """
    def sides(time: Column, before: Column, shift: int) -> list[Column]:
        if lookback is None:
            return [F.lit(0).alias("span"), F.lit(1).alias("way"), time.alias("at")]
        span = F.floor(time / F.lit(int(lookback)))
        return [F.inline(F.array(
            F.struct(span.alias("span"), F.lit(1).alias("way"), time.alias("at")),
            F.struct((span - shift).alias("span"), F.lit(-1).alias("way"), (-before).alias("at"))))]

    def named(*values: str) -> Column:
        return F.array(F.xxhash64(*values), F.xxhash64(F.lit("second"), *values)).alias("key")

    # A click as old as the look-back still counts, so the search backwards ends one later.
    asked = conv.where(_not_null("v_time", "v_family", *keys)).select(
        "conversion_id", *keys, "v_family", "v_octets", "v_parts",
        *sides(F.col("v_time"), F.col("v_time") - F.lit(int(lookback or 0)) - 1, 1)
    ).select("conversion_id", named(*keys, "v_family", "span", "way"), F.col("at").alias("v_time"),
             "v_family", "v_octets", "v_parts")
    given = clicks.select(
        "click_id", *[F.col(f"c_{k}") for k in keys], "c_family", "c_octets", "c_parts",
        *sides(F.col("c_time"), F.col("c_time"), 0)
    ).select("click_id", named(*[f"c_{k}" for k in keys], "c_family", "span", "way"), F.col("at").alias("c_time"),
             "c_family", "c_octets", "c_parts")
    best = nearest_addresses(asked, given).groupBy("conversion_id").agg(
        F.min(F.struct("rank_key", "click_id")).alias("_best"))
    return conv.join(best, "conversion_id", "left").select(
        "conversion_id", "v_ipv4", F.col("v_ip").isNotNull().alias("has_ip"), F.col("_best.click_id").alias("click_id"),
        F.col("_best.rank_key").alias("rank_key"), _distance(F.col("_best.rank_key")).alias("distance"))


def candidate_pairs(
    conversions: DataFrame,
    clicks: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    conversion_id: str = "conversion_id",
    click_id: str = "click_id",
    time: str = "ts_ms",
    ip: str = "ip",
    ipv4: bool | None = None,
    columns: Sequence[str] = PAIR_COLUMNS,
) -> DataFrame:
    """Every eligible (conversion, click) pair, with both addresses parsed.

    Address part counts are not checked. ``columns`` names those of
    :data:`PAIR_COLUMNS` to return; what is left out is not shuffled either.
    ``ipv4`` restricts the pairs to those with, or without, IPv4 addresses.
    """
    conv = _hash_keys(distinct_conversions(conversions, keys, conversion_id, time, ip), keys)
    cl = _parsed_clicks(_hash_keys(eligible_clicks(clicks, keys, click_id, time, ip, distinct=False), keys, "c_"))
    if ipv4 is not None:
        conv, cl = conv.where(F.col("v_ipv4") == ipv4), cl.where(F.col("c_ipv4") == ipv4)
    conv = conv.where(_not_null("v_time", "v_ip", *HASHED_KEYS))
    ours, theirs = (list(dict.fromkeys([*needed, *[c for c in columns if c.startswith(side)]])) for needed, side in (
        ([*HASHED_KEYS, "v_ipv4", "conversion_id", "v_time"], "v_"),
        ([*[f"c_{k}" for k in HASHED_KEYS], "c_ipv4", "click_id", "c_time"], "c_")))
    return _pairs(conv.select(ours), cl.select(theirs)).withColumnRenamed("v_ipv4", "is_ipv4").select(*columns)


def _pairs(conv: DataFrame, clicks: DataFrame) -> DataFrame:
    """The pairs of :func:`candidate_pairs`, formed in tasks of about equal numbers of them."""
    ours, theirs = [*HASHED_KEYS, "v_ipv4"], [*[f"c_{k}" for k in HASHED_KEYS], "c_ipv4"]
    conv, clicks, total = _salt_hot_keys(
        cut_lineage(conv.withColumn("_jk", F.struct(*ours)).drop(*ours)),
        clicks.withColumn("_c_jk", F.struct(*[F.col(b).alias(a) for a, b in zip(ours, theirs)])).drop(*theirs))
    # Few bytes make many pairs, so the tasks are counted by pairs.
    tasks = min(PAIR_TASKS, total // HOT_KEY_PAIRS + 1)

    def rows(blocks: DataFrame, key: str, names: list[str], cell: list[str], block: str) -> DataFrame:
        names = [*names, *cell]
        return blocks.select(*[F.col(f"{key}.{k}").alias(n) for k, n in zip(ours, names)], *cell, block).repartition(
            tasks, *names).select(*names, F.inline(block))

    cond = [F.col(a) == F.col(b) for a, b in zip([*ours, "_salt", "_cell"], [*theirs, "_c_salt", "_c_cell"])]
    return rows(conv, "_jk", ours, ["_salt", "_cell"], "ours").join(
        rows(clicks, "_c_jk", theirs, ["_c_salt", "_c_cell"], "theirs").hint("merge"),
        [*cond, F.col("c_time") < F.col("v_time")])


def ipv4_pair_distance(conversions: DataFrame, clicks: DataFrame, **kw) -> DataFrame:
    """Eligible IPv4 pairs with ``sqrt(1000*d1^2 + 100*d2^2 + 10*d3^2 + d4^2)``."""
    pairs = candidate_pairs(conversions, clicks, ipv4=True, columns=["conversion_id", "click_id", "v_octets", "c_octets"], **kw)
    sq = ipv4_squared_distance("v_octets", "c_octets")
    return pairs.select("conversion_id", "click_id", F.sqrt(sq.cast("double")).alias("distance"))


def ipv6_pair_distance(conversions: DataFrame, clicks: DataFrame, **kw) -> DataFrame:
    """Eligible non-IPv4 pairs with equal part counts and their weighted edit distance."""
    pairs = candidate_pairs(conversions, clicks, ipv4=False, columns=["conversion_id", "click_id", "v_parts", "c_parts"], **kw)
    units = segment_distance_units("v_parts", "c_parts")
    return pairs.where(F.size("v_parts") == F.size("c_parts")).select(
        "conversion_id", "click_id", (units.cast("double") / F.lit(SEGMENT_UNIT)).alias("distance")
    )


def candidate_click_bags(
    conversions: DataFrame,
    clicks: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    conversion_id: str = "conversion_id",
    click_id: str = "click_id",
    time: str = "ts_ms",
    ip: str = "ip",
) -> DataFrame:
    """One row per distinct conversion with its eligible clicks nested, by click id.

    Conversions without an eligible click get an empty array. A key sends its
    clicks as one array, no larger than a bag of its last conversion, from which
    each conversion takes its own, so no pairs are shuffled. The conversions of a
    key with many clicks share the work, :data:`BAG_CONVERSIONS` to a copy of them.
    """
    conv = cut_lineage(_hash_keys(distinct_conversions(conversions, keys, conversion_id, time, ip), keys))
    cl = _hash_keys(eligible_clicks(clicks, keys, click_id, time, ip, distinct=False), keys, "c_")
    element = F.struct(F.col("click_id").alias("click_id"), F.col("c_time").alias("ts_ms"), F.col("c_ip").alias("ip"))
    few, many = _by_key_size(conv, cl, "v_ipv4", "c_ipv4")
    ours, theirs = [*HASHED_KEYS, "v_ipv4"], [*[f"c_{k}" for k in HASHED_KEYS], "c_ipv4"]
    none = F.array().cast("array<struct<click_id:bigint,ts_ms:bigint,ip:string>>")

    def given(clicks: DataFrame) -> DataFrame:
        return clicks.groupBy(*theirs).agg(F.sort_array(F.collect_set(element)).alias("given"))

    def bags(conv: DataFrame, given: DataFrame, ours: list[str], theirs: list[str]) -> DataFrame:
        same = [F.col(a) == F.col(b) for a, b in zip(ours, theirs)] + [F.col("v_ip").isNotNull(), F.col("v_time").isNotNull()]
        return conv.join(given, same, "left").select(
            "conversion_id", F.coalesce(F.filter("given", lambda c: c["ts_ms"] < F.col("v_time")), none).alias("clicks"))

    found = bags(few[0], given(few[1]), ours, theirs)
    if many is None:
        return found
    conv, cl = many
    sizes = cut_lineage(conv.groupBy(*ours).agg(F.count("*").alias("_nv")).join(
        cl.groupBy(*[F.col(b).alias(a) for a, b in zip(ours, theirs)]).agg(F.count("*").alias("_nc")), ours
    ).withColumn("_copies", F.ceil(F.col("_nv") / F.lit(BAG_CONVERSIONS))))
    # Few bytes make large bags, so the tasks are counted by pairs.
    tasks = min(PAIR_TASKS, (sizes.agg(F.sum(F.col("_nv") * F.col("_nc"))).first()[0] or 0) // HOT_KEY_PAIRS + 1)
    sizes = sizes.select(*ours, "_copies")
    conv = conv.join(sizes, ours).withColumn("_copy", F.pmod(F.xxhash64("conversion_id"), "_copies"))
    copied = given(cl).join(sizes, [F.col(a) == F.col(b) for a, b in zip(ours, theirs)]).select(
        *theirs, "given", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_copies") - 1)).alias("_c_copy"))
    ours, theirs = [*ours, "_copy"], [*theirs, "_c_copy"]
    return found.unionByName(bags(
        conv.repartition(tasks, *ours), copied.repartition(tasks, *theirs).hint("merge"), ours, theirs))


def _prefix_counts(events: DataFrame, group: list[str], bucket_ms: int) -> DataFrame:
    """Running click counts at each conversion event, without forming pairs.

    ``events`` has the group columns, ``t`` (time), ``conversion_id`` (null for
    click rows), ``n`` (1 for click rows, 0 for conversion rows) and
    ``role``. The time line of each group is cut into ``bucket_ms`` buckets;
    per-bucket totals give each bucket's starting offset (a window over the
    buckets of one group), and a running sum inside each (group, bucket)
    finishes the count, so no window ever holds a whole hot group. Conversion
    rows sort before click rows of the same instant: only strictly earlier
    clicks count. Returns conversion_id, role, earlier.
    """
    width = F.lit(int(bucket_ms))
    events = cut_lineage(events.withColumn("bucket", F.floor(F.col("t") / width)))
    # Every bucket holding a conversion or a click gets a row, so no conversion
    # misses the clicks of the buckets before it.
    offsets = (
        events.groupBy(*group, "bucket")
        .agg(F.sum("n").alias("bucket_n"))
        .withColumn(
            "offset",
            F.coalesce(
                F.sum("bucket_n").over(
                    Window.partitionBy(*group).orderBy("bucket")
                    .rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .drop("bucket_n")
    )
    running = F.sum("n").over(
        Window.partitionBy(*group, "bucket")
        .orderBy("t", F.col("conversion_id").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.withColumn("_run", running)
        .where(F.col("conversion_id").isNotNull())
        .join(offsets, [*group, "bucket"], "inner")
        .select("conversion_id", "role", (F.col("_run") + F.col("offset")).alias("earlier"))
    )


def _click_count_events(clicks: DataFrame, keys: list[str], click_id: str, time: str,
                        ip: str) -> DataFrame:
    """One event per distinct click. Clicks of one instant are not summed first, as few share a millisecond."""
    cl = _hash_keys(eligible_clicks(clicks, keys, click_id, time, ip, distinct=False), keys, "c_")
    return cl.select(
        *[F.col(f"c_{k}").alias(k) for k in HASHED_KEYS], F.col("c_ipv4").alias("family"), F.col("c_time").alias("t"), "click_id",
    ).distinct().select(*HASHED_KEYS, "family", "t", F.lit(None).cast("bigint").alias("conversion_id"),
                        F.lit(1).cast("bigint").alias("n"), F.lit(None).cast("string").alias("role"))


def candidate_click_counts(
    conversions: DataFrame,
    clicks: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    conversion_id: str = "conversion_id",
    click_id: str = "click_id",
    time: str = "ts_ms",
    ip: str = "ip",
    bucket_ms: int = PREFIX_BUCKET_MS,
) -> DataFrame:
    """Number of eligible clicks per distinct conversion, without forming pairs.

    The count is a prefix sum over the clicks of the conversion's keys and
    address family with an earlier time (see :func:`_prefix_counts`).
    """
    keys = list(keys)
    conv = distinct_conversions(conversions, keys, conversion_id, time, ip)
    usable = _hash_keys(conv.where(_not_null("v_time", "v_ip", *keys)), keys).select(
        *HASHED_KEYS, F.col("v_ipv4").alias("family"), F.col("v_time").alias("t"),
        "conversion_id", F.lit(0).cast("bigint").alias("n"), F.lit("same").alias("role"),
    )
    events = usable.unionByName(_click_count_events(clicks, keys, click_id, time, ip))
    counted = _prefix_counts(events, [*HASHED_KEYS, "family"], bucket_ms).select(
        "conversion_id", F.col("earlier").alias("candidates")
    )
    return conv.select("conversion_id").join(counted, "conversion_id", "left").select(
        "conversion_id", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates")
    )


def label_clicks(
    clicks: DataFrame,
    attributed: DataFrame,
    click_id: str = "click_id",
    carry: Sequence[str] = ("ad_id", "advertiser_acct_id"),
) -> DataFrame:
    """Distinct clicks labelled 1.0 when they won at least one conversion, else 0.0."""
    winners = (
        attributed.where(F.col("click_id").isNotNull())
        .select(F.col("click_id").alias(click_id))
        .distinct()
        .withColumn("_won", F.lit(1.0))
    )
    distinct = clicks.select(click_id, *carry).distinct()
    return distinct.join(winners, click_id, "left").select(
        click_id, *carry, F.coalesce("_won", F.lit(0.0)).alias("label")
    )


def unattributed_reasons(
    conversions: DataFrame,
    clicks: DataFrame,
    attributed: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    bucket_ms: int = PREFIX_BUCKET_MS,
) -> DataFrame:
    """Why each conversion without a winning click got none.

    Reasons, in order: 'missing_field' (a key, the time or the address is
    null), 'no_earlier_click' (no earlier click with the same keys),
    'no_same_family_click' (earlier clicks exist, none of the same IPv4-or-not
    family), 'no_comparable_click' (same-family clicks exist, none with the
    same address part count). Each unattributed conversion is placed on the
    click time line of both address families of its keys, so one prefix-sum
    pass gives both counts; no pair is formed.
    Columns: conversion_id, the key columns, reason.
    """
    keys = list(keys)
    missing = attributed.where(F.col("click_id").isNull()).select("conversion_id")
    conv = distinct_conversions(conversions, keys).join(missing, "conversion_id", "left_semi")
    usable = _hash_keys(conv.where(_not_null("v_time", "v_ip", *keys)), keys)
    shadow = usable.select(
        *HASHED_KEYS, "v_time", "conversion_id",
        F.explode(F.array(
            F.struct(F.col("v_ipv4").alias("family"), F.lit("same").alias("role")),
            F.struct((~F.col("v_ipv4")).alias("family"), F.lit("other").alias("role")),
        )).alias("_e"),
    ).select(
        *HASHED_KEYS, F.col("_e.family").alias("family"), F.col("v_time").alias("t"), "conversion_id",
        F.lit(0).cast("bigint").alias("n"), F.col("_e.role").alias("role"),
    )
    events = shadow.unionByName(_click_count_events(clicks, keys, "click_id", "ts_ms", "ip"))
    counts = _prefix_counts(events, [*HASHED_KEYS, "family"], bucket_ms).groupBy("conversion_id").agg(
        F.sum(F.when(F.col("role") == "same", F.col("earlier"))).alias("_fam"),
        F.sum("earlier").alias("_any"),
    )
    reason = (
        F.when(~_not_null("v_time", "v_ip", *keys), F.lit("missing_field"))
        .when(F.coalesce(F.col("_any"), F.lit(0)) == 0, F.lit("no_earlier_click"))
        .when(F.coalesce(F.col("_fam"), F.lit(0)) == 0, F.lit("no_same_family_click"))
        .otherwise(F.lit("no_comparable_click"))
    )
    return conv.join(counts, "conversion_id", "left").select("conversion_id", *keys, reason.alias("reason"))


def join_load(conversions: DataFrame, clicks: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
              pairs_per_task: int | None = None) -> DataFrame:
    """Size of the attribution join per key: conversions, clicks left after pruning,
    the pair bound (their product) and the salts a hot key is split into.

    Columns: the key columns, address_family (-1 for IPv4, else the part
    count), conversions, clicks, max_pairs, salts.
    """
    keys = list(keys)
    budget = pairs_per_task or HOT_KEY_PAIRS
    conv = distinct_conversions(conversions, keys).where(_not_null("v_time", "v_ip", *keys))
    reduced = winnable_clicks(eligible_clicks(clicks, keys, distinct=False), keys)
    cn = conv.groupBy(*keys, F.col("v_family").alias("address_family")).agg(
        F.count("*").alias("conversions")
    )
    kn = reduced.groupBy(*[F.col(f"c_{k}").alias(k) for k in keys],
                         F.col("c_family").alias("address_family")).agg(F.count("*").alias("clicks"))
    pairs = F.col("conversions") * F.col("clicks")
    return cn.join(kn, [*keys, "address_family"]).select(
        *keys, F.col("address_family").cast("int"), "conversions", "clicks", pairs.alias("max_pairs"),
        F.when(pairs > budget, F.ceil(pairs / F.lit(budget))).otherwise(F.lit(1)).cast("int").alias("salts"),
    )
