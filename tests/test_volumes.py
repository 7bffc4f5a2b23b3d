"""Volume quantiles of a week from stored daily sketches, against the volumes themselves."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from conftest import table_dirs
from mintaka.plans import candles as P
from mintaka.streaming.revisions import current_candles


@pytest.mark.parametrize("root", table_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_quantiles_are_close(spark, root):
    rows = current_candles(P.payloads(spark, root)).where("v is not null").selectExpr("symbol", "date(ts) day", "v").toPandas()
    volumes = {k: g.to_numpy() for k, g in rows.groupby(["symbol", "day"])["v"]}
    got = P.volume_baseline(spark, root).collect()
    assert {(r["symbol"], r["day"]) for r in got} == volumes.keys()
    for r in got:
        week = [volumes.get((r["symbol"], r["day"] - datetime.timedelta(days=i))) for i in range(7)]
        v = np.concatenate([x for x in week if x is not None])
        assert r["n_candles"] == len(v)
        for p, x in ((0.5, r["median_volume"]), (0.95, r["p95_volume"])):
            assert (v < x).mean() <= p + 0.01 and (v <= x).mean() >= p - 0.01
