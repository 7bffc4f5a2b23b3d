"""Counts, sums, shares, pie layouts, extremes and extents.

All of these aggregate first (with map-side partial aggregation), so the
rows that reach any single-partition step are one per category, never one
per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintaka.functions.expressions import nan_to_null, percent_label, share_percent


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_by(df: DataFrame, key: Column | str, name: str = "n") -> DataFrame:
    """Rows per key; null forms its own group."""
    return df.groupBy(key).agg(F.count("*").alias(name))


def sum_by(df: DataFrame, key: Column | str, value: Column | str, name: str) -> DataFrame:
    """Sum of ``value`` per key, nulls skipped (null when all are null)."""
    return df.groupBy(key).agg(F.sum(value).cast("bigint").alias(name))


def with_total(counts: DataFrame, n: str = "n", name: str = "total") -> DataFrame:
    """Attach the grand total of ``n``; the total is a one-row broadcast."""
    total = counts.agg(F.sum(n).cast("bigint").alias(name))
    return counts.crossJoin(F.broadcast(total))


def share_by(df: DataFrame, key: str) -> DataFrame:
    """Count, grand total and percentage to two decimals (rounded half up) per key."""
    shares = with_total(count_by(df, key))
    return shares.select(key, "n", "total", share_percent("n", "total").alias("pct"))


def share_labels(df: DataFrame, key: str) -> DataFrame:
    """Legend text ``'<key> 12.34%'`` for every non-null key."""
    shares = with_total(count_by(df, key))
    return shares.filter(F.col(key).isNotNull()).select(key, percent_label(key, "n", "total").alias("label"))


def pie_layout(counts: DataFrame, key: str, n: str = "n") -> DataFrame:
    """Start and end fraction of each key's slice, largest first.

    Ties go to the smaller key, null last.  The ordering window sees one row
    per category (the aggregated counts), which is what a pie can show.
    """
    order = Window.orderBy(F.col(n).desc(), F.col(key).asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    tot = counts.agg(F.sum(n).cast("bigint").alias("__total"))
    ranked = counts.crossJoin(F.broadcast(tot)).select(
        key,
        n,
        F.row_number().over(order).cast("int").alias("rank"),
        (F.coalesce(F.sum(n).over(before), F.lit(0)) / F.col("__total")).alias("start_fraction"),
        "__total",
    )
    return ranked.select(
        key, n, "rank", "start_fraction", (F.col("start_fraction") + F.col(n) / F.col("__total")).alias("end_fraction")
    )


def extreme_groups(counts: DataFrame, key: str, n: str = "n") -> DataFrame:
    """Keys with the largest (``'max'``) and smallest (``'min'``) count, ties kept."""
    present = counts.filter(F.col(key).isNotNull())
    bounds = present.agg(F.max(n).alias("__max"), F.min(n).alias("__min"))
    joined = present.crossJoin(F.broadcast(bounds))
    tops = joined.filter(F.col(n) == F.col("__max")).select(F.lit("max").alias("extreme"), key, n)
    lows = joined.filter(F.col(n) == F.col("__min")).select(F.lit("min").alias("extreme"), key, n)
    return tops.unionByName(lows)


def flag_extremes(counts: DataFrame, key: str, n: str = "n") -> DataFrame:
    """Flag the largest and smallest non-null groups; the null group gets neither."""
    bounds = counts.filter(F.col(key).isNotNull()).agg(F.max(n).alias("__max"), F.min(n).alias("__min"))
    real = F.col(key).isNotNull()
    return counts.crossJoin(F.broadcast(bounds)).select(
        key,
        n,
        (real & (F.col(n) == F.col("__max"))).alias("is_largest"),
        (real & (F.col(n) == F.col("__min"))).alias("is_smallest"),
    )


def extent(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: ``<col>_min`` and ``<col>_max`` of each column, NaN and null skipped."""
    aggs = []
    for c in cols:
        dtype = df.schema[c].dataType.typeName()
        v = nan_to_null(c) if dtype in ("double", "float") else F.col(c)
        aggs += [F.min(v).alias(f"{c}_min"), F.max(v).alias(f"{c}_max")]
    return df.agg(*aggs)


def exceedances(df: DataFrame, by: Sequence[str], date: str, value: str, threshold: float) -> DataFrame:
    """Distinct days per group and year whose value is strictly above a threshold."""
    v = nan_to_null(value)
    return (
        df.filter(v > F.lit(threshold))
        .groupBy(*by, F.year(date).alias("year"))
        .agg(F.count_distinct(date).alias("days"))
    )
