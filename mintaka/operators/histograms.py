"""Histograms over fixed or data-driven domains, every bin reported.

The bin of a value is the number of inner thresholds at or below it, which
makes each bin ``[x0, x1)`` and the last one closed at the domain's upper
end.  Values are binned and counted in one pass with a partial aggregation,
so the shuffle carries at most one row per (variable, bin) per task.  The
bin list itself comes from ``spark.range`` over the computed edges and is
left-joined to the counts, so empty bins appear with ``n = 0``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintaka.functions import bins as B
from mintaka.functions.expressions import nan_to_null


@dataclass(frozen=True)
class BinSpec:
    """Domain and inner thresholds of one variable's histogram."""

    variable: str
    lo: float
    hi: float
    inner: tuple[float, ...]

    @property
    def edges(self) -> list[float]:
        return B.edges(self.lo, self.hi, list(self.inner))

    @property
    def n_bins(self) -> int:
        return len(self.edges) - 1


def spec_for_hint(variable: str, lo: float | None, hi: float | None, hint: int) -> BinSpec | None:
    """Round-number bins for a hint over ``[lo, hi]``; None when there is no domain."""
    if lo is None or hi is None:
        return None
    return BinSpec(variable, float(lo), float(hi), tuple(B.thresholds(float(lo), float(hi), hint)))


def bin_index(value: Column, spec: BinSpec) -> Column:
    """Bin number of ``value``, or null when it is outside the domain, null or NaN."""
    v = nan_to_null(value)
    idx = sum(((v >= F.lit(float(t))).cast("int") for t in spec.inner), F.lit(0))
    return F.when(v.isNotNull() & (v >= F.lit(spec.lo)) & (v <= F.lit(spec.hi)), idx)


def bin_frame(spark: SparkSession, specs: Sequence[BinSpec]) -> DataFrame:
    """Every (variable, bin, x0, x1) of the given specs, from ``spark.range``."""
    variables, numbers, x0s, x1s = [], [], [], []
    for spec in specs:
        e = spec.edges
        for i in range(spec.n_bins):
            variables.append(spec.variable)
            numbers.append(i)
            x0s.append(float(e[i]))
            x1s.append(float(e[i + 1]))
    if not numbers:
        return spark.range(0).select(
            F.lit(None).cast("string").alias("variable"),
            F.lit(None).cast("int").alias("bin"),
            F.lit(None).cast("double").alias("x0"),
            F.lit(None).cast("double").alias("x1"),
        )

    def pick(values: list, typ: str) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in values]).cast(f"array<{typ}>"), (F.col("id") + 1).cast("int"))

    return spark.range(len(numbers)).select(
        pick(variables, "string").alias("variable"),
        pick(numbers, "int").alias("bin"),
        pick(x0s, "double").alias("x0"),
        pick(x1s, "double").alias("x1"),
    )


def histogram_many(df: DataFrame, columns: dict[str, Column | str], specs: Sequence[BinSpec]) -> DataFrame:
    """Histograms of several variables counted in one pass over ``df``.

    ``columns`` maps each variable name to its column.  Returns
    ``variable, bin, x0, x1, n`` with every bin of every spec.
    """
    specs = [s for s in specs if s is not None]
    spark = df.sparkSession
    if not specs:
        return bin_frame(spark, []).withColumn("n", F.lit(0).cast("bigint"))
    pairs = []
    for spec in specs:
        c = columns[spec.variable]
        col = F.col(c) if isinstance(c, str) else c
        pairs.append(F.struct(F.lit(spec.variable).alias("variable"), bin_index(col, spec).alias("bin")))
    counts = (
        df.select(F.explode(F.array(*pairs)).alias("vb"))
        .select("vb.variable", "vb.bin")
        .filter(F.col("bin").isNotNull())
        .groupBy("variable", "bin")
        .agg(F.count("*").alias("n"))
    )
    return (
        bin_frame(spark, specs)
        .join(F.broadcast(counts), ["variable", "bin"], "left")
        .select("variable", "bin", "x0", "x1", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )


def histogram(df: DataFrame, column: Column | str, spec: BinSpec) -> DataFrame:
    """``bin, x0, x1, n`` of one variable over one spec."""
    return histogram_many(df, {spec.variable: column}, [spec]).drop("variable")


def histogram_resolutions(df: DataFrame, column: str, lo: float, hi: float, hints: Sequence[int]) -> DataFrame:
    """The same variable at several bin-count hints, counted in one pass."""
    specs = [BinSpec(str(h), float(lo), float(hi), tuple(B.thresholds(lo, hi, h))) for h in hints]
    out = histogram_many(df, {s.variable: column for s in specs}, specs)
    return out.select(F.col("variable").cast("int").alias("bin_hint"), "bin", "x0", "x1", "n")


def extents_row(df: DataFrame, columns: dict[str, Column | str]) -> dict[str, tuple]:
    """Minimum and maximum of each column (NaN and null skipped), as one small row."""
    aggs = []
    for name, c in columns.items():
        col = nan_to_null(F.col(c) if isinstance(c, str) else c)
        aggs += [F.min(col).alias(f"{name}__lo"), F.max(col).alias(f"{name}__hi")]
    row = df.agg(*aggs).first()
    return {name: (row[f"{name}__lo"], row[f"{name}__hi"]) for name in columns}


def auto_histograms(df: DataFrame, columns: dict[str, Column | str], hint: int = 10) -> DataFrame:
    """Each variable over its own ``[min, max]`` with round-number bins."""
    ext = extents_row(df, columns)
    specs = [spec_for_hint(name, lo, hi, hint) for name, (lo, hi) in ext.items()]
    return histogram_many(df, columns, [s for s in specs if s is not None])


def modal_bins(hist: DataFrame) -> DataFrame:
    """The most populated bin or bins of a histogram, ties kept."""
    top = hist.agg(F.max("n").alias("__top"))
    return hist.join(F.broadcast(top), F.col("n") == F.col("__top")).drop("__top")
