"""Usual trading volumes from one stored summary per symbol and day.

A day's volumes are kept as a quantile sketch.  Sketches merge, so the
quantiles of any range of days come from a few stored rows instead of the
candles, and a new day adds a row without touching earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintaka.functions.expressions import utc_date

#: Size of a sketch. Ranks are off by about half a hundredth of the rows; up to so many values are exact.
ACCURACY = 1000


def daily_sketches(candles: DataFrame) -> DataFrame:
    """``symbol, day, n_candles, sketch`` of the non-null volumes ``v`` of each UTC day."""
    return candles.where("v is not null").groupBy("symbol", utc_date("ts").alias("day")).agg(
        F.count("v").alias("n_candles"), F.kll_sketch_agg_double("v", F.lit(ACCURACY)).alias("sketch")
    )


def trailing_quantiles(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Median and 95th percentile per symbol and stored day, over that day and the ``days - 1`` before it."""
    reach = F.posexplode(F.sequence("day", F.date_add("day", days - 1))).alias("ago", "until")
    merged = (
        sketches.select("symbol", "n_candles", "sketch", reach)
        .groupBy("symbol", F.col("until").alias("day"))
        .agg(F.sum("n_candles").alias("n_candles"), F.kll_merge_agg_double("sketch").alias("sketch"), F.min("ago").alias("ago"))
        .where("ago = 0")
    )
    at = lambda p: F.kll_sketch_get_quantile_double("sketch", F.lit(p))
    return merged.select("symbol", "day", "n_candles", at(0.5).alias("median_volume"), at(0.95).alias("p95_volume"))
