"""Checks, summaries and reshaping of the per-advertiser training table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP = "advertiser_acct_id"
# Fewer usable rows than this and an advertiser is not trained.
MIN_USABLE_ROWS = 10


class MissingColumnError(ValueError):
    pass


def require_columns(table: DataFrame, columns: Sequence[str]) -> None:
    missing = [c for c in columns if c not in table.columns]
    if missing:
        raise MissingColumnError(f"training table lacks configured columns: {missing}")


def all_not_null(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def usable_row(features: Sequence[str], label: str) -> Column:
    """A row the trainer can use: every feature present and the label exactly 0 or 1."""
    return all_not_null(features) & F.col(label).isin(0.0, 1.0)


def training_status(
    table: DataFrame, features: Sequence[str], label: str, group: str = GROUP,
    min_rows: int = MIN_USABLE_ROWS,
) -> DataFrame:
    """Per non-null group: rows, usable rows, positives, negatives and a trainability status."""
    usable = usable_row(features, label)
    pos = (usable & (F.col(label) == 1.0)).cast("bigint")
    neg = (usable & (F.col(label) == 0.0)).cast("bigint")
    counts = (
        table.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(
            F.count("*").alias("row_count"),
            F.sum(usable.cast("bigint")).alias("usable_rows"),
            F.sum(pos).alias("positives"),
            F.sum(neg).alias("negatives"),
        )
    )
    status = (
        F.when(F.col("usable_rows") < min_rows, F.lit("too_small"))
        .when((F.col("positives") == 0) | (F.col("negatives") == 0), F.lit("one_class"))
        .otherwise(F.lit("ok"))
    )
    return counts.withColumn("status", status)


def feature_summary(table: DataFrame, features: Sequence[str], group: str = GROUP) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each feature per group.

    One aggregation computes every statistic of every feature (with map-side
    partial aggregation); the result is then turned into one row per feature.
    """
    aggs = []
    for f in features:
        aggs += [
            F.count(f).alias(f"{f}__n"), F.avg(f).alias(f"{f}__mean"),
            F.stddev_samp(f).alias(f"{f}__sd"), F.min(f).alias(f"{f}__min"),
            F.max(f).alias(f"{f}__max"),
        ]
    wide = table.where(F.col(group).isNotNull()).groupBy(group).agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(f).alias("feature"), F.col(f"{f}__n").alias("n"), F.col(f"{f}__mean").alias("mean"),
            F.col(f"{f}__sd").alias("stddev"), F.col(f"{f}__min").alias("min_value"),
            F.col(f"{f}__max").alias("max_value"),
        )
        for f in features
    ])
    return wide.select(group, F.inline(rows))


def row_problems(table: DataFrame, features: Sequence[str], label: str, group: str = GROUP) -> Column:
    """First reason a row cannot be trained on, or null for a usable row."""
    return (
        F.when(F.col(group).isNull(), F.lit("null_advertiser"))
        .when(~all_not_null(features), F.lit("null_feature"))
        .when(~F.coalesce(F.col(label).isin(0.0, 1.0), F.lit(False)), F.lit("bad_label"))
    )


def assemble_features(
    table: DataFrame, features: Sequence[str], label: str, group: str = GROUP, row_id: str = "row_id"
) -> DataFrame:
    """Rows whose configured features are all present, with the features packed in order."""
    return table.where(all_not_null(features)).select(
        row_id, group, F.array(*[F.col(f).cast("double") for f in features]).alias("features"),
        F.col(label).alias("label"),
    )


def largest_groups(table: DataFrame, n: int, group: str = GROUP) -> list:
    """Ids of the ``n`` non-null groups with most rows, ties to the lowest id (a top-k report)."""
    top = (
        table.where(F.col(group).isNotNull())
        .groupBy(group)
        .count()
        .orderBy(F.desc("count"), F.asc(group))
        .limit(n)
        .collect()
    )
    return [r[group] for r in top]


def group_slice(table: DataFrame, group_id, group: str = GROUP) -> DataFrame:
    """All rows of one group, copies kept; a null id selects nothing."""
    return table.where(F.col(group) == F.lit(group_id))
