"""Binary-classification metrics per group, computed for all groups at once.

Everything derives from one *threshold table*: one row per group and distinct
score, highest first, with the cumulative true and false positive counts
``tp``/``fp`` of rows scoring at or above it, its point number, and the group
totals ``P``/``N``. Because the previous point's counts are the current ones
minus this score's own rows, every curve segment (and so every trapezoid
area) is a per-row expression, and the areas are plain sums with map-side
partial aggregation.

Skew. A window over a whole group would hand one task all distinct scores of
the largest advertiser. Instead the distinct scores are range-partitioned by
group and score, so that parts are of nearly equal size however scores
cluster, and stored with their part number; per-part totals give each part's
starting offset (a window over at most one row per group and part), and the
running sums run inside each (group, part).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickpath.sources.storage import cut_lineage

# PR curves start at recall 0 with precision 1 by default; the alternative
# starts at the precision of the highest threshold.
PR_START_ONE = "one"
PR_START_FIRST_PRECISION = "first_precision"


def usable_scores(scored: DataFrame, score: str = "probability", label: str = "label") -> DataFrame:
    return scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())


def ranged_scores(per_score: DataFrame, group: Sequence[str], parts: int | None = None) -> DataFrame:
    """Store distinct scores in parts of nearly equal size, numbered by group and falling score.

    By default Spark chooses how many parts, from the session's settings and the data's size.
    """
    order = [*[F.asc(c) for c in group], F.desc("threshold")]
    dealt = per_score.repartitionByRange(*([parts] if parts else []), *order)
    return cut_lineage(dealt.withColumn("_part", F.spark_partition_id()))


def threshold_table(
    scored: DataFrame,
    group: Sequence[str] = ("advertiser_acct_id",),
    score: str = "probability",
    label: str = "label",
    parts: int | None = None,
) -> DataFrame:
    """Columns: group..., threshold, point, tp, fp, d_tp, d_fp, P, N.

    ``d_tp``/``d_fp`` are the positives and negatives scoring exactly at the
    threshold, so the previous point is ``(tp - d_tp, fp - d_fp)``.
    """
    group = list(group)
    positive = (F.col(label) > 0.5).cast("bigint")
    per_score = ranged_scores(
        usable_scores(scored, score, label)
        .groupBy(*group, F.col(score).alias("threshold"))
        .agg(F.sum(positive).alias("d_tp"), F.sum(1 - positive).alias("d_fp")),
        group, parts,
    )
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = (
        per_score.groupBy(*group, "_part")
        .agg(F.sum("d_tp").alias("_b_tp"), F.sum("d_fp").alias("_b_fp"), F.count("*").alias("_b_n"))
        .select(
            *group, "_part",
            F.coalesce(F.sum("_b_tp").over(before), F.lit(0)).alias("_o_tp"),
            F.coalesce(F.sum("_b_fp").over(before), F.lit(0)).alias("_o_fp"),
            F.coalesce(F.sum("_b_n").over(before), F.lit(0)).alias("_o_n"),
            F.sum("_b_tp").over(whole).alias("P"),
            F.sum("_b_fp").over(whole).alias("N"),
        )
    )
    # Null-safe on the group keys, so a null group is a group like any other.
    renamed = offsets.select(
        *[F.col(c).alias(f"_o_{c}") for c in group],
        F.col("_part").alias("_o_part"),
        *[c for c in offsets.columns if c not in group and c != "_part"],
    )
    cond = F.col("_part") == F.col("_o_part")
    for c in group:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    running = Window.partitionBy(*group, "_part").orderBy(F.desc("threshold")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        per_score.withColumn("_c_tp", F.sum("d_tp").over(running))
        .withColumn("_c_fp", F.sum("d_fp").over(running))
        .withColumn(
            "_c_n",
            F.row_number().over(Window.partitionBy(*group, "_part").orderBy(F.desc("threshold"))),
        )
        .join(renamed, cond)
        .select(
            *group,
            "threshold",
            (F.col("_o_n") + F.col("_c_n")).cast("int").alias("point"),
            (F.col("_o_tp") + F.col("_c_tp")).alias("tp"),
            (F.col("_o_fp") + F.col("_c_fp")).alias("fp"),
            "d_tp", "d_fp", "P", "N",
        )
    )


def _ratio_or_zero(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def precision(tp: Column | None = None, fp: Column | None = None) -> Column:
    tp = F.col("tp") if tp is None else tp
    fp = F.col("fp") if fp is None else fp
    return tp / (tp + fp)


def recall(tp: Column | None = None, p: Column | None = None) -> Column:
    tp = F.col("tp") if tp is None else tp
    p = F.col("P") if p is None else p
    return _ratio_or_zero(tp, p)


def f_beta(beta: float) -> Column:
    """``(1+b^2) p r / (b^2 p + r)`` written on counts: ``(1+b^2) tp / (b^2 P + tp + fp)``."""
    b2 = beta * beta
    return (1 + b2) * F.col("tp") / (b2 * F.col("P") + F.col("tp") + F.col("fp"))


def by_threshold(thresholds: DataFrame, group: Sequence[str], name: str, value: Column) -> DataFrame:
    return thresholds.select(*group, "threshold", value.cast("double").alias(name))


def roc_curve(thresholds: DataFrame, group: Sequence[str] = ("advertiser_acct_id",)) -> DataFrame:
    """(0, 0), one (fpr, tpr) point per threshold, then (1, 1) even if it repeats."""
    group = list(group)
    points = thresholds.select(
        *group, "point",
        _ratio_or_zero(F.col("fp"), F.col("N")).alias("fpr"),
        _ratio_or_zero(F.col("tp"), F.col("P")).alias("tpr"),
    )
    ends = thresholds.groupBy(*group).agg(F.max("point").alias("_m"))
    start = ends.select(*group, F.lit(0).alias("point"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    end = ends.select(*group, (F.col("_m") + 1).alias("point"), F.lit(1.0).alias("fpr"),
                      F.lit(1.0).alias("tpr"))
    return start.unionByName(points).unionByName(end).withColumn("point", F.col("point").cast("int"))


def _pr_start(start: str) -> Column:
    if start == PR_START_ONE:
        return F.lit(1.0)
    if start == PR_START_FIRST_PRECISION:
        return precision()
    raise ValueError(f"unknown PR curve start {start!r}")


def pr_curve(
    thresholds: DataFrame, group: Sequence[str] = ("advertiser_acct_id",), start: str = PR_START_ONE
) -> DataFrame:
    """Start point (recall 0), then one (recall, precision) point per threshold."""
    group = list(group)
    points = thresholds.select(*group, "point", recall().alias("recall"), precision().alias("precision"))
    first = thresholds.where(F.col("point") == 1).select(
        *group, F.lit(0).alias("point"), F.lit(0.0).alias("recall"), _pr_start(start).alias("precision")
    )
    return first.unionByName(points).withColumn("point", F.col("point").cast("int"))


def area_under_roc(thresholds: DataFrame, group: Sequence[str] = ("advertiser_acct_id",)) -> DataFrame:
    """Trapezoid area under the ROC curve, the end point (1, 1) included."""
    group = list(group)
    fpr = _ratio_or_zero(F.col("fp"), F.col("N"))
    tpr = _ratio_or_zero(F.col("tp"), F.col("P"))
    fpr0 = _ratio_or_zero(F.col("fp") - F.col("d_fp"), F.col("N"))
    tpr0 = _ratio_or_zero(F.col("tp") - F.col("d_tp"), F.col("P"))
    segment = (fpr - fpr0) * (tpr + tpr0) / 2
    # Last threshold point is (1 or 0, 1 or 0); close the curve at (1, 1).
    last_fpr = F.when(F.first("N") > 0, 1.0).otherwise(0.0)
    last_tpr = F.when(F.first("P") > 0, 1.0).otherwise(0.0)
    return thresholds.groupBy(*group).agg(
        (F.sum(segment) + (1 - last_fpr) * (1 + last_tpr) / 2).alias("area")
    )


def area_under_pr(
    thresholds: DataFrame, group: Sequence[str] = ("advertiser_acct_id",), start: str = PR_START_ONE
) -> DataFrame:
    """Trapezoid area under the PR curve in point order (not average precision)."""
    group = list(group)
    tp0, fp0 = F.col("tp") - F.col("d_tp"), F.col("fp") - F.col("d_fp")
    p1, r1 = precision(), recall()
    r0 = recall(tp0)
    start_p = F.lit(1.0) if start == PR_START_ONE else precision()
    p0 = F.when(F.col("point") == 1, start_p).otherwise(tp0 / (tp0 + fp0))
    if start not in (PR_START_ONE, PR_START_FIRST_PRECISION):
        raise ValueError(f"unknown PR curve start {start!r}")
    segment = (r1 - r0) * (p1 + p0) / 2
    return thresholds.groupBy(*group).agg(F.sum(segment).alias("area"))


def area_under_roc_binned(
    thresholds: DataFrame, group: Sequence[str] = ("advertiser_acct_id",), max_points: int = 1000
) -> DataFrame:
    """ROC area from at most ``max_points`` threshold points per group.

    Consecutive thresholds are merged into chunks of ``ceil(m / max_points)``
    and each chunk is represented by its last (lowest) threshold, whose
    cumulative counts include the whole chunk. Groups with ``max_points`` or
    fewer thresholds get the exact area.
    """
    group = list(group)
    sized = thresholds.join(
        thresholds.groupBy(*group).agg(F.max("point").alias("_m")), group
    ).withColumn("_g", F.greatest(F.lit(1), F.ceil(F.col("_m") / F.lit(max_points))))
    kept = sized.where((F.col("point") % F.col("_g") == 0) | (F.col("point") == F.col("_m")))
    kept = kept.select(
        *group, "point", "_g",
        _ratio_or_zero(F.col("fp"), F.col("N")).alias("fpr"),
        _ratio_or_zero(F.col("tp"), F.col("P")).alias("tpr"),
        "P", "N",
    )
    # The kept points of a group number at most max_points, so this window is bounded.
    w = Window.partitionBy(*group).orderBy("point")
    segment = (F.col("fpr") - F.lag("fpr", 1, 0.0).over(w)) * (
        F.col("tpr") + F.lag("tpr", 1, 0.0).over(w)
    ) / 2
    last_fpr = F.when(F.first("N") > 0, 1.0).otherwise(0.0)
    last_tpr = F.when(F.first("P") > 0, 1.0).otherwise(0.0)
    return (
        kept.withColumn("_seg", segment)
        .groupBy(*group)
        .agg((F.sum("_seg") + (1 - last_fpr) * (1 + last_tpr) / 2).alias("area"))
    )


def accuracy(
    scored: DataFrame,
    group: Sequence[str] = ("advertiser_acct_id",),
    score: str = "probability",
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Share of usable rows whose given prediction equals the label (null counts as wrong)."""
    hit = F.coalesce(F.col(prediction) == F.col(label), F.lit(False)).cast("bigint")
    return (
        usable_scores(scored, score, label)
        .groupBy(*group)
        .agg((F.sum(hit) / F.count("*")).alias("accuracy"))
    )


def score_quantiles(
    scored: DataFrame,
    group: Sequence[str] = ("advertiser_acct_id",),
    score: str = "probability",
    probs: Sequence[float] = tuple(i / 10 for i in range(1, 10)),
    accuracy_param: int = 10_000,
) -> DataFrame:
    """Row count and approximate quantiles of the non-null scores per group."""
    s = scored.where(F.col(score).isNotNull())
    return s.groupBy(*group).agg(
        F.count("*").alias("n"),
        F.percentile_approx(score, list(probs), accuracy_param).alias("deciles"),
    )


def _trapezoid(points: Column) -> Column:
    """Trapezoid area under an array of (x, y) structs taken in order."""
    zero = F.struct(F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("y"),
                    F.lit(0.0).alias("a"))

    def step(acc, p):
        seg = F.when(acc["x"].isNull(), F.lit(0.0)).otherwise(
            (p["_1"] - acc["x"]) * (p["_2"] + acc["y"]) / 2
        )
        return F.struct(p["_1"].alias("x"), p["_2"].alias("y"), (acc["a"] + seg).alias("a"))

    return F.aggregate(points, zero, step, lambda acc: acc["a"])


def curve_points(thresholds: DataFrame, group: Sequence[str] = ("advertiser_acct_id",)) -> DataFrame:
    """Every point of all six curves as a row (curve, point, x, y)."""
    group = list(group)
    values = {"precision": precision(), "recall": recall(), "f1Score": f_beta(1.0), "f2Score": f_beta(2.0)}
    rows = F.array(*[
        F.struct(F.lit(name).alias("curve"), F.col("point").cast("int").alias("point"),
                 F.col("threshold").alias("x"), value.cast("double").alias("y"))
        for name, value in values.items()
    ])
    prc = pr_curve(thresholds, group).select(
        *group, F.lit("prc").alias("curve"), "point", F.col("recall").alias("x"), F.col("precision").alias("y"))
    roc = roc_curve(thresholds, group).select(
        *group, F.lit("roc").alias("curve"), "point", F.col("fpr").alias("x"), F.col("tpr").alias("y"))
    return thresholds.select(*group, F.inline(rows)).unionByName(prc).unionByName(roc)


def calibration(
    scored: DataFrame,
    group: Sequence[str] = ("advertiser_acct_id",),
    score: str = "probability",
    label: str = "label",
) -> DataFrame:
    """Mean predicted probability and observed install rate per group and probability band.

    Bands are a tenth wide and numbered from 0; a score on a border is in the upper one.
    """
    reached = [(F.col(score) >= F.lit(tenth / 10)).cast("int") for tenth in range(1, 10)]
    return (
        usable_scores(scored, score, label)
        .groupBy(*group, sum(reached[1:], reached[0]).alias("band"))
        .agg(F.count("*").alias("n"), F.avg(score).alias("mean_probability"),
             F.avg((F.col(label) > 0.5).cast("double")).alias("install_rate"))
    )


def metrics_report(
    scored: DataFrame,
    identity: dict[str, str],
    group: Sequence[str] = ("advertiser_acct_id",),
    score: str = "probability",
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """One nested report row per group: identity, accuracy, both areas, thresholds and curves.

    The threshold table is built once; each group's points are gathered into
    one ordered array (the report layout holds whole curves in one row) and
    every curve and area is derived from that array with array functions. The
    long per-point tables (:func:`roc_curve`, :func:`pr_curve`, ...) are the
    scalable form of the same numbers.
    """
    group = list(group)
    th = threshold_table(scored, group, score, label)
    pt = F.struct(
        F.col("point"), F.col("threshold"), F.col("tp").cast("double").alias("tp"),
        F.col("fp").cast("double").alias("fp"),
    )
    collected = th.groupBy(*group).agg(
        F.sort_array(F.collect_list(pt)).alias("_pts"),
        F.first("P").cast("double").alias("_P"),
        F.first("N").cast("double").alias("_N"),
    )
    P, N = F.col("_P"), F.col("_N")

    def pair(a: Column, b: Column) -> Column:
        return F.struct(a.cast("double").alias("_1"), b.cast("double").alias("_2"))

    def ratio(num: Column, den: Column) -> Column:
        return F.when(den == 0, F.lit(0.0)).otherwise(num / den)

    def per_threshold(value):
        return F.transform("_pts", lambda x: pair(x["threshold"], value(x)))

    def prec(x):
        return x["tp"] / (x["tp"] + x["fp"])

    def rec(x):
        return ratio(x["tp"], P)

    roc = F.concat(
        F.array(pair(F.lit(0.0), F.lit(0.0))),
        F.transform("_pts", lambda x: pair(ratio(x["fp"], N), ratio(x["tp"], P))),
        F.array(pair(F.lit(1.0), F.lit(1.0))),
    )
    prc = F.concat(
        F.array(pair(F.lit(0.0), F.lit(1.0))),
        F.transform("_pts", lambda x: pair(rec(x), prec(x))),
    )
    reports = collected.select(
        *group,
        F.transform("_pts", lambda x: x["threshold"]).alias("thresholds"),
        per_threshold(prec).alias("precision"),
        per_threshold(rec).alias("recall"),
        per_threshold(lambda x: 2 * x["tp"] / (P + x["tp"] + x["fp"])).alias("f1Score"),
        per_threshold(lambda x: 5 * x["tp"] / (4 * P + x["tp"] + x["fp"])).alias("f2Score"),
        prc.alias("prc"),
        roc.alias("roc"),
    ).withColumn("areaUnderROC", _trapezoid(F.col("roc"))).withColumn(
        "areaUnderPRC", _trapezoid(F.col("prc"))
    )
    ident = [F.lit(identity.get(k)).cast("string").alias(k) for k in ("product", "version", "name")]
    return accuracy(scored, group, score, label, prediction).join(reports, group).select(
        *group, *ident, "accuracy", "areaUnderROC", "areaUnderPRC", "thresholds",
        "precision", "recall", "f1Score", "f2Score", "prc", "roc",
    )


def metrics_summary(
    scored: DataFrame,
    identity: dict[str, str],
    group: Sequence[str] = ("advertiser_acct_id",),
    score: str = "probability",
    label: str = "label",
    prediction: str = "prediction",
    thresholds: DataFrame | None = None,
) -> DataFrame:
    """One flat row per group: identity, accuracy and the ROC and PR areas.

    Give the ``thresholds`` of these scores if they are stored already.
    """
    group = list(group)
    th = thresholds if thresholds is not None else threshold_table(scored, group, score, label)
    out = (
        accuracy(scored, group, score, label, prediction)
        .join(area_under_roc(th, group).withColumnRenamed("area", "areaUnderROC"), group)
        .join(area_under_pr(th, group).withColumnRenamed("area", "areaUnderPRC"), group)
    )
    ident = [F.lit(identity.get(k)).cast("string").alias(k) for k in ("product", "version", "name")]
    return out.select(*group, *ident, "accuracy", "areaUnderROC", "areaUnderPRC")
