"""Round-number histogram bins.

A bin-count *hint* ``b`` over ``[lo, hi]`` picks a step of 1, 2 or 5 times a
power of ten: write ``(hi - lo) / b`` as ``m * 10**p`` with ``1 <= m < 10``
and take ``10**p`` times 1 if ``m < sqrt(2)``, 2 if ``m < sqrt(10)``, 5 if
``m < sqrt(50)``, else 10.  Bin edges are the domain ends plus every multiple
of the step strictly inside the domain, so the end bins may be narrower.
Fractional multiples are computed by division (``3 / 10``, not
``3 * 0.1``) so that thresholds are the exact decimal values.

These functions work on a handful of numbers on the driver; the counting is
done by Spark (see :mod:`mintaka.operators.histograms`).
"""

from __future__ import annotations

import math

SQRT_50 = math.sqrt(50)
SQRT_10 = math.sqrt(10)
SQRT_2 = math.sqrt(2)


def step_parts(lo: float, hi: float, hint: int) -> tuple[int, int]:
    """``(factor, power)`` with step ``factor * 10**power``; ``(0, 0)`` if no step."""
    span = (hi - lo) / hint
    if not (span > 0) or math.isinf(span):
        return 0, 0
    power = math.floor(math.log10(span))
    m = span / 10.0**power
    if m >= 10:
        power += 1
        m = span / 10.0**power
    elif m < 1:
        power -= 1
        m = span / 10.0**power
    if m >= SQRT_50:
        factor = 10
    elif m >= SQRT_10:
        factor = 5
    elif m >= SQRT_2:
        factor = 2
    else:
        factor = 1
    if factor == 10:
        factor, power = 1, power + 1
    return factor, power


def nice_step(lo: float, hi: float, hint: int) -> float:
    """The round step a bin-count hint gives over ``[lo, hi]``."""
    factor, power = step_parts(lo, hi, hint)
    if factor == 0:
        return 0.0
    return factor * 10.0**power if power >= 0 else factor / 10.0 ** (-power)


def _multiple(k: int, factor: int, power: int) -> float:
    if power >= 0:
        return float(k * factor * 10**power)
    return (k * factor) / float(10 ** (-power))


def thresholds(lo: float, hi: float, hint: int) -> list[float]:
    """Multiples of the step strictly inside ``(lo, hi)``, ascending."""
    factor, power = step_parts(lo, hi, hint)
    if factor == 0:
        return []
    step = nice_step(lo, hi, hint)
    first = math.floor(lo / step) - 1
    last = math.ceil(hi / step) + 1
    out = []
    for k in range(first, last + 1):
        t = _multiple(k, factor, power)
        if lo < t < hi:
            out.append(t)
    return out


def edges(lo: float, hi: float, inner: list[float]) -> list[float]:
    """All bin edges: the domain ends around the inner thresholds."""
    if lo == hi:
        return [lo, hi]
    return [lo, *inner, hi]
