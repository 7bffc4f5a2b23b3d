"""Table-shaping operators: renames, casts, splits, shifts, appends and previews."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Name columns by position (a headerless file's columns)."""
    return df.toDF(*names)


def conform(df: DataFrame, schema: T.StructType, constants: dict | None = None) -> DataFrame:
    """Pick, add constant and cast columns so the frame has exactly ``schema``."""
    constants = constants or {}
    cols = []
    for field in schema.fields:
        src = F.lit(constants[field.name]) if field.name in constants else F.col(field.name)
        cols.append(src.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def split_by_date(df: DataFrame, col: str, cutoff: datetime.date) -> tuple[DataFrame, DataFrame]:
    """Rows up to and including the cutoff, and the rows after it."""
    return df.filter(F.col(col) <= F.lit(cutoff)), df.filter(F.col(col) > F.lit(cutoff))


def side_by_date(col: str, cutoff: datetime.date) -> Column:
    """``'train'`` for rows up to and including the cutoff, else ``'rest'``."""
    return F.when(F.col(col) <= F.lit(cutoff), F.lit("train")).otherwise(F.lit("rest"))


def rows_at(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Rows whose ``col`` is one of ``values``; a missing value simply gives no row."""
    return df.filter(F.col(col).isin(list(values)))


def fill_missing(df: DataFrame, cols: Sequence[str], value: float = -99999) -> DataFrame:
    """Replace missing values in ``cols`` (null, and NaN in floating columns) with a sentinel."""
    return df.fillna(value, subset=list(cols))


def in_domain(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Rows whose value lies in the closed range ``[lo, hi]`` (NaN and null excluded)."""
    c = F.col(col)
    return df.filter(c.isNotNull() & ~F.isnan(c) & c.between(lo, hi))


def shift_column(col: str, by: Sequence[str], order: str, periods: int = 1) -> Column:
    """Value of ``col`` ``periods`` rows earlier (negative: later) within each ``by`` group.

    One window per key: right for series whose length the calendar bounds;
    :func:`shift_by_bucket` spreads a long or dominant key over many tasks.
    """
    w = Window.partitionBy(*by).orderBy(order)
    return F.lag(col, periods).over(w) if periods >= 0 else F.lead(col, -periods).over(w)


def shift_by_bucket(
    df: DataFrame, col: str, by: Sequence[str], order: str, bucket: Column, periods: int = 1, name: str = "shifted"
) -> DataFrame:
    """Add ``name``: ``col`` one row earlier (``periods=1``) or later (``-1``) within ``by``.

    Rows are shifted inside coarse ordered buckets (``bucket`` must never
    decrease along ``order``, for example the day of a time), so no task
    holds more than one bucket of one key.  The first (or last) row of a
    bucket takes its neighbour from a small table of per-bucket end values,
    shifted along the key's buckets.  A null value is a neighbour like any other.
    """
    if periods not in (1, -1):
        raise ValueError("periods must be 1 or -1")
    by = list(by)
    tagged = df.withColumn("__bucket", bucket)
    w = Window.partitionBy(*by, "__bucket").orderBy(order)
    step = F.lag if periods == 1 else F.lead
    ends = tagged.groupBy(*by, "__bucket").agg(
        F.max_by(col, order).alias("__last"), F.min_by(col, order).alias("__first")
    )
    bw = Window.partitionBy(*by).orderBy("__bucket")
    edge = step("__last" if periods == 1 else "__first", 1).over(bw)
    neighbours = ends.select(*by, "__bucket", edge.alias("__edge"))
    return (
        tagged.withColumns({"__inner": step(col, 1).over(w), "__inside": step(F.lit(True), 1).over(w)})
        .join(neighbours, [*by, "__bucket"], "left")
        .withColumn(name, F.when(F.col("__inside"), F.col("__inner")).otherwise(F.col("__edge")))
        .drop("__bucket", "__inner", "__inside", "__edge")
    )


def keyed_split(key: str, seed: int, weights: Sequence[float]) -> Column:
    """Index of the split a row falls in, from a hash of (seed, key) alone.

    Unlike ``randomSplit``, the result does not depend on partitioning or on
    the order rows arrive in, so reruns give the same sides.
    """
    total = float(sum(weights))
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    expr = None
    edge = 0.0
    for i, w in enumerate(weights[:-1]):
        edge += w / total
        expr = F.when(u < edge, F.lit(i)) if expr is None else expr.when(u < edge, F.lit(i))
    last = F.lit(len(weights) - 1)
    return last if expr is None else expr.otherwise(last)


def random_split(
    df: DataFrame, weights: Sequence[float] = (0.7, 0.3), seed: int = 100, key: str | None = None
) -> list[DataFrame]:
    """Seeded split; with ``key`` it is a stable hash split (see :func:`keyed_split`)."""
    if key is None:
        return df.randomSplit(list(weights), seed)
    idx = keyed_split(key, seed, weights)
    tagged = df.withColumn("__split", idx)
    return [tagged.filter(F.col("__split") == i).drop("__split") for i in range(len(weights))]


def new_rows(batch: DataFrame, history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not stored in ``history`` yet (anti join)."""
    return batch.join(history.select(*keys), list(keys), "left_anti")


def append_rows(history: DataFrame, batch: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """UNION ALL of history and batch; with ``keys`` only the unseen batch rows."""
    if keys:
        batch = new_rows(batch, history, keys)
    return history.unionByName(batch)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct: identical rows collapse, rows differing anywhere stay."""
    return df.distinct()


def join_on(frames: Sequence[DataFrame], on: str | Sequence[str]) -> DataFrame:
    """Chain of left joins: the first frame decides which keys survive."""
    out = frames[0]
    for other in frames[1:]:
        out = out.join(other, on, "left")
    return out


def time_series(df: DataFrame, time: str, cols: Sequence[str]) -> DataFrame:
    """Rows in ascending time order."""
    return df.select(time, *cols).orderBy(time)


def first_rows(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """First ``n`` rows by ``order`` (a top-k, planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(n)


def last_rows(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Last ``n`` rows by ``order``, returned in ascending order."""
    return df.orderBy(*[F.col(c).desc() for c in order]).limit(n).orderBy(*order)
