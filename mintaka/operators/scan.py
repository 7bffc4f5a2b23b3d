"""Running totals that stay balanced when one key holds most of the rows.

A window ``partitionBy(key).orderBy(order)`` sends every row of a key to one
task.  Here the rows are first cut into coarse, ordered buckets (an hour of
landing time, a range of scores); each bucket gets its running
totals in its own task, and a small table of per-bucket totals, prefixed per
key, supplies the offset of everything in earlier buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: str,
    values: Sequence[str],
    suffix: str = "_cum",
    inclusive: bool = True,
) -> DataFrame:
    """Add ``<value><suffix>``: the sum of ``value`` over rows up to this one.

    Rows are ordered by ``order`` within each combination of ``keys``;
    ``bucket`` must be a column that never decreases along that order.  With
    ``inclusive=False`` the current row is left out of its own total.
    """
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    end = Window.currentRow if inclusive else -1
    within_w = (
        Window.partitionBy(*keys, bucket).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)
    )
    within = df.select(
        "*", *[F.coalesce(F.sum(v).over(within_w), F.lit(0)).alias(f"__in_{v}") for v in values]
    )

    bucket_w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(*keys, bucket)
        .agg(*[F.sum(v).alias(f"__tot_{v}") for v in values])
        .select(
            *keys,
            bucket,
            *[F.coalesce(F.sum(f"__tot_{v}").over(bucket_w), F.lit(0)).alias(f"__off_{v}") for v in values],
        )
    )
    joined = within.join(offsets, on=[*keys, bucket], how="left")
    return joined.select(
        *df.columns,
        *[(F.col(f"__in_{v}") + F.coalesce(F.col(f"__off_{v}"), F.lit(0))).alias(f"{v}{suffix}") for v in values],
    )
