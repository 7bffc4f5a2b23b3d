"""Round-number bins, boundary cases and data-driven histograms."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest

from conftest import table_dirs
from mintaka.functions import bins as B
from mintaka.operators import histograms as H
from mintaka.plans import cars, weather


def test_steps_for_hints():
    assert [B.nice_step(0, 10, h) for h in (5, 10, 15, 20, 25)] == [2, 1, 0.5, 0.5, 0.5]
    assert B.nice_step(10, 30, 10) == 2
    assert B.thresholds(0, 10, 20)[:3] == [0.5, 1.0, 1.5]
    # fractional thresholds are exact decimals, not accumulated products
    assert 0.3 in B.thresholds(0, 1, 10)
    # end bins may be narrower than the step
    assert B.thresholds(0.3, 2.7, 10) == [0.4, 0.6, 0.8, 1.0, 1.2, 1.4, 1.6, 1.8, 2.0, 2.2, 2.4, 2.6]
    assert B.thresholds(5, 5, 10) == []


def test_bins_on_edges_and_missing_values(spark):
    values = [0.0, 1.0, 9.99, 10.0, -0.1, 10.1, None, float("nan"), 1.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    spec = H.BinSpec("x", 0.0, 10.0, tuple(B.thresholds(0, 10, 10)))
    got = {r.bin: (r.x0, r.x1, r.n) for r in H.histogram(df, "x", spec).collect()}
    assert len(got) == 10
    assert got[0] == (0.0, 1.0, 1)
    assert got[1] == (1.0, 2.0, 2)
    assert got[9] == (9.0, 10.0, 2)  # 9.99 and the closed upper bound
    assert sum(n for _, _, n in got.values()) == 5


def test_constant_and_empty_columns(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    out = H.auto_histograms(df, {"x": "x"}).collect()
    assert [(r.bin, r.x0, r.x1, r.n) for r in out] == [(0, 3.0, 3.0, 2)]
    empty = spark.createDataFrame([(None,)], "x double")
    assert H.auto_histograms(empty, {"x": "x"}).count() == 0


def brute_force(values: np.ndarray, hint: int):
    vals = values[~np.isnan(values)]
    lo, hi = float(vals.min()), float(vals.max())
    edges = B.edges(lo, hi, B.thresholds(lo, hi, hint))
    counts = [0] * (len(edges) - 1)
    for v in vals:
        for i in range(len(edges) - 1):
            last = i == len(edges) - 2
            if edges[i] <= v and (v < edges[i + 1] or (last and v <= edges[i + 1])):
                counts[i] += 1
                break
    return [(i, edges[i], edges[i + 1], counts[i]) for i in range(len(counts))]


@pytest.mark.parametrize("root", table_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_weather_auto_histograms(spark, root):
    got = weather.weather_variable_histograms(spark, root).toPandas()
    obs = duckdb.sql(f"SELECT * FROM '{root}/weather_obs.parquet'").df()
    for var in weather.MEASURES:
        want = brute_force(obs[var].to_numpy(float), 10)
        g = got[got.variable == var].sort_values("bin")
        assert [tuple(r) for r in g[["bin", "x0", "x1", "n"]].itertuples(index=False)] == want
    precip = weather.precipitation_histogram_auto(spark, root).toPandas().sort_values("bin")
    assert [tuple(r) for r in precip.itertuples(index=False)] == brute_force(obs["precipitation"].to_numpy(float), 10)


@pytest.mark.parametrize("root", table_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_car_variable_histograms(spark, root):
    got = cars.car_variable_histograms(spark, root).toPandas()
    typed = cars.cars_typed(spark, root).toPandas()
    for var in cars.DOUBLE_COLUMNS:
        want = brute_force(typed[var].to_numpy(float), 10)
        g = got[got.variable == var].sort_values("bin")
        assert [tuple(r) for r in g[["bin", "x0", "x1", "n"]].itertuples(index=False)] == want
        assert not math.isnan(g.n.sum())
