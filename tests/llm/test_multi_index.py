"""Nearest vectors: recall and scores against brute force, and vectors that can't take part."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from mintaka.llm import jobs, multi_index

SCHEMA = "vec_id long, embedding array<float>"


def plain_neighbours(ids: np.ndarray, x: np.ndarray, queries: np.ndarray, k: int) -> dict[int, list[tuple[int, float]]]:
    out = {}
    for q in queries:
        scores = x @ x[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:k]
        out[int(ids[q])] = [(int(ids[i]), float(scores[i])) for i in best]
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_recall_over_the_whole_table(spark, scale):
    root = f"{data_dir()}/{scale}"
    table = pd.read_parquet(f"{root}/embeddings.parquet")
    column = next(c for c in table.columns if c != "vec_id" and isinstance(table[c].dropna().iloc[0], np.ndarray))
    table = table[table["vec_id"].notna() & table[column].map(
        lambda v: v is not None and len(v) > 0 and np.isfinite(np.asarray(v, float)).all() and np.any(v)
    )].drop_duplicates("vec_id")
    ids, x = table["vec_id"].to_numpy(np.int64), np.stack(table[column]).astype(np.float64)
    want = plain_neighbours(ids, x, np.flatnonzero(ids % 20 == 0), 20)
    got = jobs.nearest_vectors(spark, root).toPandas().sort_values(["query_id", "rank"])
    assert set(got["query_id"]) == set(want)
    hits = 0
    place = {i: n for n, i in enumerate(ids.tolist())}
    for query, rows in got.groupby("query_id"):
        assert rows["rank"].tolist() == list(range(1, min(20, len(ids) - 1) + 1))
        assert (rows["score"].diff().dropna() <= 0).all()
        exact = x[[place[i] for i in rows["vec_id"]]] @ x[place[query]]
        np.testing.assert_allclose(rows["score"], exact, rtol=1e-12, atol=1e-12)
        hits += len(set(rows["vec_id"]) & {i for i, _ in want[query]})
    assert hits >= 0.9 * sum(map(len, want.values()))


def test_ties_and_vectors_that_take_no_part(spark):
    one, nan = [1.0, 0.0, 0.5], float("nan")
    rows = [(i, one) for i in range(30)] + [
        (40, None), (60, [0.0, 0.0, 0.0]), (80, [1.0, None, 2.0]), (100, [nan, 1.0, 1.0]), (120, [float("inf"), 0.0, 1.0]),
        (None, one), (140, [1.0]), (0, one),
    ]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as cell", "1 as id")
    is_query = docs["vec_id"] % 20 == 0
    got = multi_index.neighbours(docs, is_query, k=5).toPandas().sort_values(["query_id", "rank"])
    assert got["query_id"].unique().tolist() == [0, 20]
    assert got["vec_id"].tolist() == [1, 2, 3, 4, 5, 0, 1, 2, 3, 4]


def test_few_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0])], SCHEMA)
    got = multi_index.neighbours(docs, docs["vec_id"] == 0).collect()
    assert [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got] == [(0, 1, 1, 4.0)]
    assert multi_index.neighbours(docs.limit(1), docs["vec_id"] == 0).count() == 0
    assert multi_index.neighbours(docs.limit(0), docs["vec_id"] == 0).count() == 0


def test_cells_come_in_the_order_of_summed_distance():
    rng = np.random.default_rng(4)
    books = rng.normal(size=(5, 3)), rng.normal(size=(7, 3))
    index = multi_index.Index(books, (1.0, 1.0), np.ones(35, int))
    query = rng.normal(size=4)
    a, b = (index.distances(query[None], h, False)[0] for h in (0, 1))
    cells = list(index.visits(query))
    sums = [a[c // 7] + b[c % 7] for c in cells]
    assert sorted(cells) == list(range(35)) and sums == sorted(sums)
