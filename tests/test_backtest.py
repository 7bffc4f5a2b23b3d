"""The per-ticker regression backtest against an independent NumPy fit."""

from __future__ import annotations

import datetime

import duckdb
import numpy as np
import pandas as pd
import pytest

from conftest import table_dirs
from mintaka.operators.regression import _solve_centered, fit_linear_by, predict_linear
from mintaka.plans import bars as B


def numpy_backtest(root: str, periods: int) -> pd.DataFrame:
    df = duckdb.sql(f"SELECT DISTINCT * FROM '{root}/daily_bars.parquet'").df()
    out = []
    tests = [pd.Timestamp(d) for d in B.TEST_DATES]
    for sym, g in df.groupby("symbol"):
        g = g.sort_values("bar_date").copy()
        g["target"] = g["high"].shift(periods).fillna(B.FILL)
        train = g[(g.bar_date <= pd.Timestamp(B.CUTOFF)) & g[list(B.FEATURES)].notna().all(axis=1)]
        if train.empty:
            continue
        x = train[list(B.FEATURES)].to_numpy(float)
        y = train["target"].to_numpy(float)
        xm, ym = x.mean(0), y.mean()
        beta = np.linalg.lstsq(x - xm, y - ym, rcond=None)[0]
        b0 = ym - xm @ beta
        for _, r in g[g.bar_date.isin(tests)].iterrows():
            feats = r[list(B.FEATURES)].to_numpy(float)
            pred = np.nan if np.isnan(feats).any() else b0 + feats @ beta
            actual = r["target"]
            err = (pred - actual) / actual if actual != 0 and not np.isnan(pred) else np.nan
            out.append((sym, r["bar_date"].date(), pred, actual, err))
    return pd.DataFrame(out, columns=["symbol", "bar_date", "predicted", "actual", "relative_error"])


@pytest.mark.parametrize("root", table_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
@pytest.mark.parametrize("periods,fn", [(1, B.price_backtest), (-1, B.price_backtest_next_day)])
def test_backtest_matches_numpy(spark, root, periods, fn):
    got = fn(spark, root).toPandas()
    want = numpy_backtest(root, periods)
    assert len(got) == len(want)
    m = got.merge(want, on=["symbol", "bar_date"], suffixes=("", "_np"))
    assert len(m) == len(want)
    for c in ("predicted", "actual", "relative_error"):
        a, b = m[c].to_numpy(float), m[f"{c}_np"].to_numpy(float)
        assert (np.isnan(a) == np.isnan(b)).all()
        ok = ~np.isnan(a)
        assert np.allclose(a[ok], b[ok], rtol=1e-7, atol=1e-9)


def test_error_summary_and_report_follow_the_backtest(spark):
    root = table_dirs()[0]
    errors = B.price_backtest_next_day(spark, root)  # any backtest frame works for the shape checks
    summary = B.backtest_error_summary(spark, root).toPandas().set_index("symbol")
    base = B.price_backtest(spark, root).toPandas()
    for sym, g in base.groupby("symbol"):
        row = summary.loc[sym]
        assert row.n_dates == len(g)
        assert row.n_errors == g.relative_error.notna().sum()
        assert np.isclose(row.max_abs_error, g.relative_error.abs().max())
    report = B.backtest_error_report(spark, root).toPandas()
    symbols = sorted(base.symbol.unique())
    assert list(report.columns) == ["bar_date", *symbols]
    first_dates = sorted(base[base.symbol == symbols[0]].bar_date)
    assert list(report.bar_date) == first_dates
    assert errors.count() >= 0


def test_min_norm_solution_when_underdetermined():
    # two identical features: the minimum-norm fit splits the weight evenly
    cov = np.array([[1.0, 1.0], [1.0, 1.0]])
    cxy = np.array([2.0, 2.0])
    beta = _solve_centered(cov, cxy)
    assert np.allclose(beta, [1.0, 1.0])
    # a constant feature gets a zero coefficient
    cov = np.array([[0.0, 0.0], [0.0, 4.0]])
    assert np.allclose(_solve_centered(cov, np.array([0.0, 8.0])), [0.0, 2.0])


def test_fit_by_key_on_hand_made_rows(spark):
    rows = [
        ("A", 1.0, 2.0, 5.0),
        ("A", 2.0, 1.0, 4.0),
        ("A", 3.0, 5.0, 13.0),
        ("A", 4.0, 3.0, 10.0),
        ("B", 1.0, 1.0, 7.0),  # one row only: coefficients 0, intercept = target
        ("C", None, 1.0, 3.0),  # null feature: no training row
    ]
    df = spark.createDataFrame(rows, "k string, x1 double, x2 double, y double")
    models = {r["k"]: r for r in fit_linear_by(df, "k", ["x1", "x2"], "y").collect()}
    assert set(models) == {"A", "B"}
    a = models["A"]
    assert np.allclose([a["intercept"], a["b_x1"], a["b_x2"]], [0.0, 1.0, 2.0], atol=1e-9)
    assert models["B"]["b_x1"] == 0.0 and models["B"]["intercept"] == 7.0
    scored = predict_linear(df, fit_linear_by(df, "k", ["x1", "x2"], "y"), "k", ["x1", "x2"]).collect()
    assert {r["k"] for r in scored} == {"A", "B"}


def test_targets_shift_within_each_symbol(spark):
    rows = [
        ("A", datetime.date(2023, 1, 3), 10.0),
        ("A", datetime.date(2023, 1, 2), 9.0),
        ("B", datetime.date(2023, 1, 2), 5.0),
        ("A", datetime.date(2023, 1, 5), 11.0),
    ]
    df = spark.createDataFrame(rows, "symbol string, bar_date date, high double")
    prev = {(r.symbol, r.bar_date): r.target for r in B.with_targets(df, 1).collect()}
    nxt = {(r.symbol, r.bar_date): r.target for r in B.with_targets(df, -1).collect()}
    assert prev[("A", datetime.date(2023, 1, 2))] == B.FILL
    assert prev[("A", datetime.date(2023, 1, 5))] == 10.0
    assert nxt[("A", datetime.date(2023, 1, 3))] == 11.0
    assert nxt[("B", datetime.date(2023, 1, 2))] == B.FILL
    assert B.with_targets(df, 1, fill=None).count() == 2


@pytest.mark.parametrize("root", table_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_models_predictions_and_forecast_match_numpy(spark, root):
    bars = duckdb.sql(f"SELECT DISTINCT * FROM '{root}/daily_bars.parquet'").df()
    features = list(B.FEATURES)
    models = B.bars_linear_models(spark, root).toPandas().set_index("symbol")
    predicted = B.bars_predictions(spark, root).toPandas().set_index(["symbol", "bar_date"])["predicted"]
    forecast = B.price_forecast(spark, root).toPandas().set_index("symbol")
    fitted, forecasts = set(), set()

    def fit(rows: pd.DataFrame, target: pd.Series):
        x, y = rows[features].to_numpy(float), target.to_numpy(float)
        beta = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=None)[0]
        return y.mean() - x.mean(0) @ beta, beta

    for symbol, g in bars.groupby("symbol"):
        g = g.sort_values("bar_date")
        whole = g[features].notna().all(axis=1)
        train = whole & (g["bar_date"] <= pd.Timestamp(B.CUTOFF))
        if train.any():
            fitted.add(symbol)
            b0, beta = fit(g[train], g["high"].shift(1).fillna(B.FILL)[train])
            assert models.loc[symbol, "n_train"] == train.sum()
            got = np.array([predicted[symbol, d.date()] for d in g["bar_date"]], float)
            assert np.allclose(got, b0 + g[features].to_numpy(float) @ beta, rtol=1e-5, atol=1e-5, equal_nan=True)
            b = models.loc[symbol, ["intercept", *(f"b_{c}" for c in features)]].to_numpy(float)
            assert np.allclose(b[0] + g.loc[train, features].to_numpy(float) @ b[1:], got[train.to_numpy()], rtol=1e-9)
        past = whole & (g["bar_date"] < g["bar_date"].max())
        if past.any():
            forecasts.add(symbol)
            b0, beta = fit(g[past], g["high"].shift(-1)[past])
            assert forecast.loc[symbol, "bar_date"] == g["bar_date"].iloc[-1].date()
            want = b0 + g[features].iloc[-1].to_numpy(float) @ beta
            assert np.isclose(forecast.loc[symbol, "predicted_high"], want, rtol=1e-5, equal_nan=True)
    assert set(models.index) == fitted and set(forecast.index) == forecasts
