"""Connected components against a plain union-find."""

from __future__ import annotations

import random

from mintaka.llm.components import connected_components


def plain_roots(edges: list[tuple[int, int]]) -> dict[int, int]:
    root = {x: x for e in edges for x in e}

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_chain_star_loops_and_repeats(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 60)]
    loose = [(rng.randint(200, 300), rng.randint(200, 300)) for _ in range(45)]
    edges = chain + star + loose + chain[:5] + [(b, a) for a, b in star[:5]]
    rng.shuffle(edges)
    found = connected_components(spark.createDataFrame([*edges, (None, 4), (9, None)], "x long, y long"))
    got = {r["node"]: r["root"] for r in found.collect()}
    assert got == plain_roots([e for e in edges if e[0] != e[1]])


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0
