"""Approximate nearest neighbours by an inverted multi-index.

Each vector is cut into two halves, and each half is assigned to the nearest
of its own few centroids; a cell is a pair of centroids.  A query visits
cells in the order of summed distance, which a heap yields one by one, until
it has seen a set share of all entries; those are ranked by their exact
inner product.

Nearness is the inner product, so entries get one more component per half
that brings all halves to the same length: the closest is then also the one
with the largest inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintaka.llm.durable import written
from mintaka.llm.sampling import hash_sample

#: Rows from which the centroids are learnt, at most.
TRAIN_ROWS = 20_000
#: Queries on which the share of entries to visit is measured, at most.
PROBE_ROWS = 200
#: Share of the true neighbours of those queries that must be visited.
RECALL = 0.97
#: Entries and queries that one task compares at a time, about.
SHARD_ROWS, QUERY_ROWS = 8192, 4096
SEED = 42


@dataclass(frozen=True)
class Index:
    """Centroids of both halves, longest half-vectors, entries per cell, and the share to visit."""

    centroids: tuple[np.ndarray, np.ndarray]
    longest: tuple[float, float]
    counts: np.ndarray
    share: float = 1.0

    def distances(self, vectors: np.ndarray, half: int, entries: bool) -> np.ndarray:
        """Squared distances of half-vectors to that half's centroids."""
        x = halves(vectors)[half]
        if entries:
            x = lengthened(x, self.longest[half])
        else:
            x = np.hstack([x, np.zeros((len(x), 1))])
        c = self.centroids[half]
        return (x * x).sum(1)[:, None] - 2 * x @ c.T + (c * c).sum(1)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = (self.distances(vectors, h, True).argmin(1) for h in (0, 1))
        return first * len(self.centroids[1]) + second

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """All cells in the order of the query's summed distance to their two centroids."""
        a, b = (self.distances(query[None], h, False)[0] for h in (0, 1))
        rows, columns = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
        heap = [(a[rows[0]] + b[columns[0]], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield int(rows[i]) * len(b) + int(columns[j])
            if j + 1 < len(b):
                heapq.heappush(heap, (a[rows[i]] + b[columns[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[rows[i + 1]] + b[columns[0]], i + 1, 0))

    def visited(self, query: np.ndarray) -> list[int]:
        """The cells that the query searches, empty ones left out."""
        goal, seen, out = self.share * self.counts.sum(), 0, []
        for cell in self.visits(query):
            if self.counts[cell]:
                out.append(cell)
                seen += self.counts[cell]
                if seen >= goal:
                    break
        return out


def halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = (vectors.shape[1] + 1) // 2
    return vectors[:, :middle], vectors[:, middle:]


def lengthened(x: np.ndarray, longest: float) -> np.ndarray:
    """``x`` with one more component that brings every row to the length ``longest``."""
    return np.hstack([x, np.sqrt(np.maximum(longest**2 - (x * x).sum(1), 0))[:, None]])


def kmeans(x: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    rng = np.random.default_rng(SEED)
    centroids = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        nearest = ((centroids * centroids).sum(1) - 2 * x @ centroids.T).argmin(1)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, x)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def usable(vector: Column) -> Column:
    """Whether a vector can take part: no null or non-finite component, and not all zero."""
    fine = F.forall(vector, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64, copy=False)


def nearest(queries: np.ndarray, query_ids: np.ndarray, entries: np.ndarray, ids: np.ndarray, k: int, allowed: np.ndarray | None = None) -> pd.DataFrame:
    """The k entries of largest inner product for each query, other than itself; ties to smaller ids.

    The matrix product finds the candidates; their scores are then summed in
    one fixed order, so that equal vectors have equal scores.
    """
    rough = queries @ entries.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    if allowed is not None:
        rough[~allowed] = -np.inf
    out = []
    for i, row in enumerate(rough):
        if len(row) > k:
            least = np.partition(row, len(row) - k)[len(row) - k]
            least -= 1e-9 * (1 + abs(least)) if np.isfinite(least) else 0
        else:
            least = -np.inf
        near = np.flatnonzero((row >= least) & (row > -np.inf))
        scores = (entries[near] * queries[i]).sum(axis=1)
        best = np.lexsort((ids[near], -scores))[:k]
        out.append(pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[near][best], "score": scores[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


FOUND = "query_id long, vec_id long, score double"


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def build(entries: DataFrame, rows: int, k: int) -> tuple[Index, DataFrame]:
    """An index over (id, vector), and the entries with their cell, written to shared storage.

    The centroids come from a hash sample of at most TRAIN_ROWS rows; every
    row is indexed.  The share of entries that a query visits is measured:
    on at most PROBE_ROWS queries, it covers RECALL of their true k nearest.
    """
    sample = _matrix(hash_sample(entries, rows, TRAIN_ROWS, "id", seed=SEED).toPandas()["vector"])
    squares = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x * x)
    middle = (sample.shape[1] + 1) // 2
    longest = entries.agg(
        F.sqrt(F.max(squares(F.slice("vector", 1, middle)))), F.sqrt(F.max(squares(F.slice("vector", middle + 1, sample.shape[1]))))
    ).first()
    size = int(np.clip(round(rows**0.25), 2, 256))
    books = tuple(kmeans(lengthened(x, top), size) for x, top in zip(halves(sample), longest))
    bare = Index(books, tuple(longest), np.zeros(len(books[0]) * len(books[1]), np.int64))

    @F.pandas_udf("int")
    def cell(vectors: pd.Series) -> pd.Series:
        return pd.Series(bare.cells(_matrix(vectors)) if len(vectors) else [], dtype="int32")

    placed = written(entries.withColumn("cell", cell("vector")), "multi_index")
    counts = bare.counts.copy()
    for r in placed.groupBy("cell").count().collect():
        counts[r["cell"]] = r["count"]

    probes = hash_sample(entries, rows, PROBE_ROWS, "id", seed=SEED).toPandas()
    vectors, ids = _matrix(probes["vector"]), probes["id"].to_numpy()

    def exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield nearest(vectors, ids, _matrix(batch["vector"]), batch["id"].to_numpy(), k)

    truth = _ranked(placed.select("id", "vector").mapInPandas(exact, FOUND), k)
    cells = truth.join(placed, truth["vec_id"] == placed["id"]).select("query_id", "cell").toPandas()
    depths = []
    index = Index(books, tuple(longest), counts)
    for vector, probe in zip(vectors, ids):
        visits = np.fromiter(index.visits(vector), int)
        seen = np.zeros(len(counts))
        seen[visits] = np.cumsum(counts[visits])
        depths.append(seen[cells.loc[cells["query_id"] == probe, "cell"].to_numpy()])
    depths = np.concatenate(depths)
    share = float(np.quantile(depths, RECALL)) / counts.sum() if len(depths) else 1.0
    return Index(books, tuple(longest), counts, share), placed


def neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest entries found for every query, nearest first.

    All rows are entries, those with ``is_query`` also queries; a query never
    finds its own id.  Rows with a null id, and vectors that are null, zero,
    hold a null or non-finite component or differ in length from most, take
    no part.  Rows that share an id count once, with the smallest of their
    vectors.  Fewer than k other entries are all returned.
    """
    entries = written(
        vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("is_query"),
        ).groupBy("id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query")),
        "vectors",
    )
    lengths = entries.groupBy(F.size("vector").alias("n")).agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_query").alias("queries"))
    usual = lengths.orderBy(F.desc("rows"), "n").first()
    if usual is None:
        return entries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    entries = entries.where(F.size("vector") == usual["n"])
    index, placed = build(entries, usual["rows"], k)

    # consecutive cells share a shard; a cell with more rows than a shard is spread over several
    ends = np.cumsum(index.counts)
    first = (ends - index.counts) // SHARD_ROWS
    spread = np.maximum(1, -(-index.counts // SHARD_ROWS))
    # queries of neighbouring shards visit much the same cells, so they are searched together
    width = max(1, QUERY_ROWS * usual["rows"] // (SHARD_ROWS * max(1, usual["queries"])))

    @F.pandas_udf("long")
    def shard(ids: pd.Series, cells: pd.Series) -> pd.Series:
        return pd.Series(first[cells] + pd.util.hash_array(ids.to_numpy()) % spread[cells].astype("uint64"), dtype="int64")

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, block, vector in zip(batch["id"], batch["block"], batch["vector"]):
                cells = np.array(index.visited(np.asarray(vector, float)), np.int64)
                shards = np.unique(np.concatenate([np.arange(first[c], first[c] + spread[c]) for c in cells]))
                rows += [(int(s), block, i, vector, cells[(first[cells] <= s) & (s < first[cells] + spread[cells])]) for s in shards]
            yield pd.DataFrame(rows, columns=["shard", "block", "id", "vector", "cells"])

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        chosen = np.zeros((len(left), len(index.counts)), bool)
        for i, cells in enumerate(left["cells"]):
            chosen[i, cells] = True
        return nearest(
            _matrix(left["vector"]), left["id"].to_numpy(), _matrix(right["vector"]), right["id"].to_numpy(), k,
            chosen[:, right["cell"].to_numpy()],
        )

    asked = written(
        placed.where("is_query").select("id", "vector", F.floor(shard("id", "cell") / width).alias("block"))
        .repartition(placed.sparkSession.sparkContext.defaultParallelism, "id")
        .mapInPandas(route, "shard long, block long, id long, vector array<double>, cells array<long>"),
        "multi_index_queries",
    )
    visited = asked.select(F.col("shard").alias("at"), F.col("block").alias("by")).distinct()
    held = (
        placed.select(shard("id", "cell").alias("shard"), "id", "vector", "cell")
        .join(visited, F.col("shard") == F.col("at"))
        .select("shard", F.col("by").alias("block"), "id", "vector", "cell")
    )
    found = asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block")).applyInPandas(search, FOUND)
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")
