"""Properties: bins add up, running totals equal a plain cumulative sum, partitioning changes nothing."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mintaka.functions import bins as B
from mintaka.operators import histograms as H
from mintaka.operators.candles import candle_history
from mintaka.operators.scan import running_totals

FAST = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FAST
@given(
    st.lists(st.one_of(st.none(), st.just(float("nan")), st.floats(-50, 150)), min_size=1, max_size=60),
    st.sampled_from([5, 10, 15, 20, 25]),
)
def test_bin_counts_add_up_to_in_domain_rows(spark, values, hint):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    spec = H.BinSpec("x", 0.0, 100.0, tuple(B.thresholds(0.0, 100.0, hint)))
    rows = H.histogram(df, "x", spec).collect()
    inside = [v for v in values if v is not None and not math.isnan(v) and 0.0 <= v <= 100.0]
    assert sum(r.n for r in rows) == len(inside)
    edges = spec.edges
    for r in rows:
        last = r.bin == len(edges) - 2
        want = sum(1 for v in inside if edges[r.bin] <= v and (v < edges[r.bin + 1] or (last and v <= edges[r.bin + 1])))
        assert r.n == want


@FAST
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 200), st.integers(-5, 5)),
        min_size=1,
        max_size=80,
        unique_by=lambda t: (t[0], t[1]),
    ),
    st.integers(1, 50),
)
def test_running_totals_equal_a_plain_cumulative_sum(spark, rows, width):
    df = spark.createDataFrame([(k, t, v, t // width) for k, t, v in rows], "k string, t int, v int, b int")
    got = {(r.k, r.t): r.v_cum for r in running_totals(df, ["k"], ["t"], "b", ["v"]).collect()}
    for k in {r[0] for r in rows}:
        acc = 0
        for _, t, v in sorted(r for r in rows if r[0] == k):
            acc += v
            assert got[(k, t)] == acc


def test_repartitioning_changes_nothing(spark):
    from conftest import table_dirs

    root = table_dirs()[0]
    payloads = spark.read.parquet(f"{root}/candle_payloads.parquet")
    a = candle_history(payloads)
    b = candle_history(payloads.repartition(11))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    obs = spark.read.parquet(f"{root}/weather_obs.parquet")
    h1 = H.auto_histograms(obs, {"wind": "wind"}).collect()
    h2 = H.auto_histograms(obs.repartition(5), {"wind": "wind"}).collect()
    assert sorted(h1) == sorted(h2)
    assert np.isfinite([r.n for r in h1]).all()
