"""Node importance against the exact solution of its linear system."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from conftest import table_dirs
from mintaka.operators.graph import node_importance
from mintaka.plans import graph as P


def exact_importance(ids: list[int], links: list[tuple[int, int, int]]) -> np.ndarray:
    place = {x: i for i, x in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for a, b, value in links:
        if a != b and value > 0 and a in place and b in place:
            w[place[a], place[b]] += value
            w[place[b], place[a]] += value
    out = w.sum(1)
    step = np.where(out[:, None] > 0, w / np.where(out, out, 1)[:, None], 1 / n).T
    return np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))


@pytest.mark.parametrize("root", table_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_importance_of_the_whole_graph(spark, root):
    ids = [r[0] for r in duckdb.sql(f"SELECT node_id FROM '{root}/graph_nodes.parquet'").fetchall()]
    links = duckdb.sql(f"SELECT source, target, value FROM '{root}/graph_links.parquet'").fetchall()
    got = P.node_importance(spark, root).toPandas().set_index("node_id")["importance"]
    assert len(got) == len(ids) and got.sum() == pytest.approx(1)
    np.testing.assert_allclose(got.loc[ids], exact_importance(ids, links), rtol=5e-5)


def test_importance_without_links_or_nodes(spark):
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "node_id long")
    links = spark.createDataFrame([(1, 1, 5), (1, 9, 5), (1, 2, 0)], "source long, target long, value int")
    assert [r["importance"] for r in node_importance(nodes, links).collect()] == pytest.approx([1 / 3] * 3)
    assert node_importance(nodes.limit(0), links).count() == 0
