"""Small samples of very large tables, the same on every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that are looked at for each row wanted; that so many hold too few has no chance worth naming.
SPARE = 4


def place(*columns: Column | str, seed: int) -> Column:
    """A number from 0 to 1, drawn from a hash of the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns, F.lit(seed)), 11) / float(1 << 53)


def hash_sample(df: DataFrame, rows: int, most: int, *columns: str, seed: int) -> DataFrame:
    """The ``most`` rows of ``df`` with the smallest hash of ``columns``, of ``rows`` in all.

    Rows with far larger hashes are passed over first, so that tasks hand on
    a few rows each, however many tasks there are.
    """
    at = place(*columns, seed=seed)
    return df.where(at <= SPARE * most / max(rows, 1)).orderBy(at, *columns).limit(most)
