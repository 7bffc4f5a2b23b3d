"""Column expressions shared by the jobs.

Every function here returns a ``Column`` built only from Spark built-ins, so
it stays inside whole-stage code generation and never calls back into Python.
None of them depends on the session or host time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A finite decimal number as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
NUMBER_PATTERN = f"^{NUMBER}$"

SECONDS_PER_DAY = 86400


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(seconds: ColumnOrName) -> Column:
    """Epoch seconds to a timestamp instant (the same instant in every zone)."""
    return F.timestamp_seconds(_col(seconds))


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone is."""
    days = F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_text(ts: ColumnOrName) -> Column:
    """Instant written as UTC text ``yyyy-MM-dd HH:mm:ss``, zone independent."""
    secs = F.unix_seconds(_col(ts))
    day = F.floor(secs / SECONDS_PER_DAY)
    of_day = secs - day * SECONDS_PER_DAY

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.lit(" "),
        two(F.floor(of_day / 3600)),
        F.lit(":"),
        two(F.floor((of_day % 3600) / 60)),
        F.lit(":"),
        two(of_day % 60),
    )


def parse_date(text: ColumnOrName) -> Column:
    """ISO ``yyyy-MM-dd`` text to a date; null when it does not parse."""
    return F.try_to_date(_col(text), F.lit("yyyy-MM-dd"))


def to_number(text: ColumnOrName) -> Column:
    """Trimmed text read as a finite decimal number; anything else is null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def to_integer(text: ColumnOrName) -> Column:
    """Like :func:`to_number`, then truncated toward zero ('4.7' gives 4)."""
    return to_number(text).try_cast("int")


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes null, so that min, max and comparisons skip it."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def vector_distance(a: ColumnOrName, b: ColumnOrName, norm: int) -> Column:
    """Manhattan (norm 1) or Euclidean (norm 2) distance of two arrays, never squared."""
    if norm == 1:
        diffs = F.zip_with(_col(a), _col(b), lambda x, y: F.abs(x - y))
        return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)
    if norm == 2:
        diffs = F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y))
        return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x))
    raise ValueError(f"norm must be 1 or 2, got {norm}")


def relative_error(predicted: ColumnOrName, actual: ColumnOrName) -> Column:
    """Signed error as a fraction of the actual value; null when that is zero."""
    return F.try_divide(_col(predicted) - _col(actual), _col(actual))


def share_hundredths(n: ColumnOrName, total: ColumnOrName) -> Column:
    """100 * n / total in hundredths, rounded half up with integer arithmetic.

    ``(20000 * n + total) div (2 * total)``, computed exactly: the remainder is
    taken off first, so the division of whole multiples involves no rounding
    however large the counts are.
    """
    a = _col(n).cast("decimal(38,0)") * 20000 + _col(total).cast("decimal(38,0)")
    b = _col(total).cast("decimal(38,0)") * 2
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def share_percent(n: ColumnOrName, total: ColumnOrName) -> Column:
    """Percentage to two decimals as a double, rounded half up."""
    return share_hundredths(n, total) / F.lit(100.0)


def percent_label(key: ColumnOrName, n: ColumnOrName, total: ColumnOrName) -> Column:
    """``key``, a space, the percentage with exactly two decimals, then ``%``."""
    q = share_hundredths(n, total)
    return F.concat(
        _col(key),
        F.lit(" "),
        F.floor(q / 100).cast("string"),
        F.lit("."),
        F.lpad((q % 100).cast("string"), 2, "0"),
        F.lit("%"),
    )


def rescale(value: ColumnOrName, lo: ColumnOrName, hi: ColumnOrName) -> Column:
    """Min-max scaling to [0, 1]; null when the range is zero."""
    v, lo_, hi_ = _col(value), _col(lo), _col(hi)
    span = hi_ - lo_
    return F.when(span != 0, (v - lo_) / span)
