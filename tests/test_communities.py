"""Communities of made-up graphs with planted groups; triangles of a star and by brute force."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd

from conftest import data_dir
from mintaka.operators import communities as C
from mintaka.operators import graph as G
from mintaka.plans import graph as P


def modularity(links: pd.DataFrame, group: dict[int, int]) -> float:
    links = links[(links.source != links.target) & (links.value > 0) & links.source.isin(group) & links.target.isin(group)]
    a, b, w = links.source.map(group), links.target.map(group), links.value
    weight = pd.concat([w.groupby(a).sum(), w.groupby(b).sum()]).groupby(level=0).sum() / (2 * w.sum())
    return float(w[a == b].sum() / w.sum() - (weight**2).sum())


def planted(seed: int, groups: int = 5, size: int = 16) -> tuple[list, list]:
    """Dense groups, few links between them, and one hub that is linked to every node."""
    rng = np.random.default_rng(seed)
    n = groups * size
    links = [(a, b, int(rng.integers(1, 6))) for a, b in combinations(range(n), 2) if rng.random() < (0.5 if a // size == b // size else 0.01)]
    return [(i,) for i in range(n + 3)], links + [(n, i, 1) for i in range(n)] + [(n + 1, n + 1, 9), (n + 2, 999, 9)]


def test_planted_groups_are_found_again(spark):
    nodes, links = planted(4)
    found = []
    for parts in (1, 7):
        frame = spark.createDataFrame(links, "source long, target long, value int").repartition(parts)
        rows = C.communities(spark.createDataFrame(nodes, "node_id long"), frame).collect()
        found.append({r["node_id"]: r["community"] for r in rows})
    assert found[0] == found[1] and len(found[0]) == len(nodes)
    assert [found[0][i] for i in range(80)] == [i // 16 * 16 for i in range(80)]
    assert found[0][81] == 81 and found[0][82] == 82


def test_communities_of_the_table_beat_its_stored_groups(spark):
    root = f"{data_dir()}/sf0.01"
    got = P.graph_communities(spark, root).toPandas()
    links = pd.read_parquet(f"{root}/graph_links.parquet")
    assert got["node_id"].is_unique and (got.groupby("community")["node_id"].min() == got.groupby("community")["community"].min()).all()
    quality = modularity(links, dict(zip(got.node_id, got.community)))
    assert quality > modularity(links, dict(zip(got.node_id, got.node_group.fillna(-1)))) + 0.01 and quality > 0.1
    assert got["placed_group"].notna().mean() > 0.99


def test_graph_without_links(spark):
    nodes = spark.createDataFrame([(3,), (5,)], "node_id long")
    links = spark.createDataFrame([], "source long, target long, value int")
    assert {tuple(r) for r in C.communities(nodes, links).collect()} == {(3, 3), (5, 5)}


def test_no_table_passes_through_the_driver(spark):
    """However small the tables look, the joins of every round are planned without broadcasts."""
    nodes = spark.range(1, 9).selectExpr("id AS node_id", "CAST(id % 3 AS INT) AS node_group")
    links = spark.range(1, 9).selectExpr("id AS source", "id % 8 + 1 AS target", "4 AS value")
    edges = C.undirected_weights(nodes, links)
    state = nodes.selectExpr("node_id AS node", "8L AS k", "node_id AS home")
    for df in (edges, C._look_around(edges, state, 64), C.placed(nodes, nodes.selectExpr("node_id", "node_id % 2 AS community"))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan, plan


def test_triangles(spark):
    rng = np.random.default_rng(8)
    pairs = sorted({tuple(sorted(map(int, rng.integers(0, 40, 2)))) for _ in range(250)} | {(0, i) for i in range(1, 400)})
    pairs = [p for p in pairs if p[0] != p[1]]
    linked = set(pairs)
    want = dict.fromkeys(range(400), 0)
    for t in combinations(range(40), 3):
        if linked.issuperset(combinations(t, 2)):
            for i in t:
                want[i] += 1
    got = G.triangles(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r["node_id"]: r["triangles"] for r in got} == {k: v for k, v in want.items() if v}
    star = spark.createDataFrame([(0, i) for i in range(1, 3000)], "a long, b long")
    assert G.triangles(star).count() == 0
