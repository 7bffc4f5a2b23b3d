"""K-medians against NumPy, over whole tables and for values that are hard to narrow down."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import table_dirs
from mintaka.operators import medians as M
from mintaka.operators.clustering import Run, collect_seeds
from mintaka.plans import clustering as P


def plain_kmedians(x: np.ndarray, centres: dict[int, np.ndarray], rounds: int = 20) -> tuple[dict, dict, list]:
    costs = []
    for _ in range(rounds):
        ids = np.array(sorted(centres))
        away = np.stack([np.abs(x - centres[k]).sum(axis=1) for k in ids])
        own = ids[away.argmin(axis=0)]
        costs.append(away.min(axis=0).sum())
        sizes = {int(k): int((own == k).sum()) for k in np.unique(own)}
        centres = {k: np.median(x[own == k], axis=0) for k in sizes}
    return centres, sizes, costs


@pytest.mark.parametrize("few", [256, 5])
@pytest.mark.parametrize("root", table_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_centres_of_the_table(spark, root, few, monkeypatch):
    monkeypatch.setattr(M, "FEW", few)
    rounds = 20 if few > 5 else 4
    points = P.points(spark, root)
    x = np.stack([r["vec"] for r in points.collect()])
    seeds = collect_seeds(P.seeds(spark, root))
    for run in M.kmedians(points, [Run(s, 1, dict(seeds[s])) for s in seeds], rounds):
        centres, sizes, costs = plain_kmedians(x, {k: np.array(v) for k, v in seeds[run.seed_set].items()}, rounds)
        assert run.sizes == sizes
        np.testing.assert_allclose(run.costs, costs, rtol=1e-12)
        assert (np.diff(run.costs) <= 1e-9 * costs[0]).all()
        for k, c in centres.items():
            np.testing.assert_allclose(run.centroids[k], c, rtol=1e-15)


def test_medians_of_repeated_and_extreme_values(spark, monkeypatch):
    """Made-up coordinates: one constant, one of three values, one over all magnitudes and signs, one with two far clumps."""
    monkeypatch.setattr(M, "FEW", 3)
    rng = np.random.default_rng(2)
    for n in (1, 2, 999, 1000):
        x = np.stack([np.full(n, -0.5), rng.choice([-1.0, 0.0, 2.0], n), rng.choice([-1, 1], n) * 10.0 ** rng.uniform(-300, 300, n),
                      np.r_[np.full(n // 2, 1.0), np.full(n - n // 2, 1e9)] + rng.random(n)], axis=1)
        points = spark.createDataFrame([(r,) for r in x.tolist()], "vec array<double>")
        run = Run("s", 1, {3: [0.0] * 4})
        keys = M.order_keys(np.stack([x.min(0), x.max(0)]))
        got = M.medians(points, [run], {(0, 3): n}, *keys)
        np.testing.assert_allclose(got[0, 3], np.median(x, axis=0), rtol=1e-15)


def test_no_points(spark):
    assert M.kmedians(spark.createDataFrame([], "vec array<double>"), [Run("s", 1, {0: [1.0]})])[0].costs == []
