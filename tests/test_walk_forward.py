"""Walk-forward forecasts against separate fits; bars on a shared calendar with long gaps."""

from __future__ import annotations

import datetime

import duckdb
import numpy as np
import pytest

from conftest import table_dirs
from mintaka.plans import bars as B


def separate_fits(root: str) -> dict:
    df = duckdb.sql(f"SELECT DISTINCT * FROM '{root}/daily_bars.parquet' ORDER BY symbol, bar_date").df()
    out = {}
    for symbol, g in df.groupby("symbol"):
        x, y = g[list(B.FEATURES)].to_numpy(float), g["high"].shift(-1).to_numpy(float)
        whole = ~np.isnan(x).any(axis=1)
        for i in range(len(g) - 1):
            past = np.flatnonzero(whole[:i])
            if len(past) < B.LEAST_TRAINING:
                continue
            mean, my = x[past].mean(0), y[past].mean()
            scale = x[past].std(0)
            scale[scale == 0] = 1
            beta = np.linalg.lstsq((x[past] - mean) / scale, y[past] - my, rcond=None)[0]
            predicted = my + (x[i] - mean) / scale @ beta if whole[i] else None
            out[symbol, g["bar_date"].iloc[i].date()] = (predicted, y[i])
    return out


@pytest.mark.parametrize("root", table_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_forecasts_equal_separate_fits(spark, root):
    want = separate_fits(root)
    got = {(r["symbol"], r["bar_date"]): r for r in B.price_walk_forward(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, (predicted, actual) in want.items():
        r = got[key]
        assert r["actual"] == actual
        if predicted is None:
            assert r["predicted"] is None and r["relative_error"] is None
        else:
            assert r["predicted"] == pytest.approx(predicted, rel=1e-7)
            assert r["relative_error"] == pytest.approx((predicted - actual) / actual, abs=1e-6)


@pytest.mark.parametrize("bucket", [1, 3, 250])
def test_last_known_bar_is_carried_over_any_gap(spark, bucket):
    """Made-up bars: B misses most of the calendar that A sets, and one bar has nulls."""
    day = lambda n: datetime.date(2024, 1, 1) + datetime.timedelta(days=n)
    rows = [("A", day(2 * n), 1.0, 2.0, 0.5, float(n), 1.0, n) for n in range(20)]
    rows += [("B", day(n), None if n == 24 else 9.0, 9.0, 9.0, float(n), 9.0, None) for n in (4, 6, 24)]
    bars = spark.createDataFrame(rows, "symbol string, bar_date date, open double, high double, low double, close double, adj_close double, volume long")
    got = {(r["symbol"], r["day"]): r for r in B.on_shared_calendar(bars, bucket).collect()}
    want = {}
    for symbol in "AB":
        own = sorted((r for r in rows if r[0] == symbol), key=lambda r: r[1])
        for n in range(20):
            known = [r for r in own if r[1] <= day(2 * n)]
            if known:
                want[symbol, day(2 * n)] = (*known[-1][1:], n - (known[-1][1] - day(0)).days // 2)
    assert {k: tuple(r)[2:] for k, r in got.items()} == want
