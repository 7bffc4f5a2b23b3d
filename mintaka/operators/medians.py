"""K-medians: seeded clustering under L1 distance whose centres are exact medians.

A mean doesn't minimise a sum of absolute differences, a median does, so here
the cost never rises.  An exact median can't be put together from medians of
parts.  It is found by narrowing: every task counts how many of its values fall
in each slice of a range, the slice that holds the middle value becomes the new
range, and once few values are left they are fetched.  All clusters, coordinates
and runs are narrowed in the same pass, and no task holds a cluster.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintaka.operators.clustering import Run, _matrix, cluster_sums, nearest

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICES = 64
#: So many values of one coordinate of a cluster are fetched to pick its median.
FEW = 256


def order_keys(x: np.ndarray) -> np.ndarray:
    """Whole numbers in the order of the given doubles, and back again for ``order_values``."""
    bits = np.ascontiguousarray(x, np.float64).view(np.int64)
    return np.where(bits < 0, bits ^ np.int64(2**63 - 1), bits)


def order_values(keys: np.ndarray) -> np.ndarray:
    return np.where(keys < 0, keys ^ np.int64(2**63 - 1), keys).view(np.float64)


class Ranges:
    """Where the wanted values lie: for each run, cluster, middle rank and coordinate a range of keys."""

    def __init__(self, sizes: dict[tuple[int, int], int], low: np.ndarray, high: np.ndarray):
        self.clusters = {c: i for i, c in enumerate(sizes)}
        n = np.array([*sizes.values()], np.int64)
        shape = (len(sizes), 2, len(low))
        #: Rank of the value within its range, values in the range, and the range's ends (both inside).
        self.rank = np.broadcast_to(np.stack([(n - 1) // 2, n // 2], axis=1)[:, :, None], shape).copy()
        self.count = np.broadcast_to(n[:, None, None], shape).copy()
        self.low, self.high = np.broadcast_to(low, shape).copy(), np.broadcast_to(high, shape).copy()

    def wide(self) -> np.ndarray:
        return (self.count > FEW) & (self.high > self.low)

    def width(self) -> np.ndarray:
        """Keys in a slice; unsigned, as a range can span more than half of all keys."""
        return (self.high.view(np.uint64) - self.low.view(np.uint64)) // np.uint64(SLICES) + np.uint64(1)

    def narrow(self, slices: np.ndarray) -> None:
        """Go on with the slice that holds the wanted value; ``slices`` counts values on a last axis."""
        wide = self.wide()
        upto = slices.cumsum(axis=-1)
        at = (upto <= self.rank[..., None]).sum(axis=-1).clip(max=SLICES - 1)
        pick = lambda x: np.take_along_axis(x, at[..., None], axis=-1)[..., 0]
        low = self.low.view(np.uint64) + at.astype(np.uint64) * self.width()
        last = np.minimum(low - self.low.view(np.uint64) + self.width() - np.uint64(1), self.high.view(np.uint64) - self.low.view(np.uint64))
        high = (self.low.view(np.uint64) + last).view(np.int64)
        self.rank = np.where(wide, self.rank - pick(upto) + pick(slices), self.rank)
        self.count = np.where(wide, pick(slices), self.count)
        self.low, self.high = np.where(wide, low.view(np.int64), self.low), np.where(wide, high, self.high)


def _by_cluster(points: DataFrame, runs: list[Run], ranges: Ranges, found: Callable, schema: str) -> DataFrame:
    """Apply ``found(place of the cluster, keys of its points)`` to every batch of points."""
    frozen = [(r.norm, r.centroids) for r in runs]

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch["vec"])
                for i, (norm, centroids) in enumerate(frozen):
                    cluster, _ = nearest(x, centroids, norm)
                    for k in np.unique(cluster):
                        yield found(ranges.clusters[i, int(k)], order_keys(x[cluster == k]))

    return points.select("vec").mapInPandas(per_task, schema)


def _slice_counts(points: DataFrame, runs: list[Run], ranges: Ranges) -> np.ndarray:
    wide, width = ranges.wide(), ranges.width()

    def count(place: int, keys: np.ndarray) -> pd.DataFrame:
        cells = []
        for side, d in zip(*np.nonzero(wide[place])):
            inside = keys[:, d][(keys[:, d] >= ranges.low[place, side, d]) & (keys[:, d] <= ranges.high[place, side, d])]
            slices = (inside.view(np.uint64) - ranges.low[place, side, d].view(np.uint64)) // width[place, side, d]
            cells.append(((place * 2 + side) * keys.shape[1] + d) * SLICES + slices.astype(np.int64))
        cell, n = np.unique(np.concatenate(cells or [np.empty(0, np.int64)]), return_counts=True)
        return pd.DataFrame({"cell": cell, "n": n})

    counts = _by_cluster(points, runs, ranges, count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    slices = np.zeros((*wide.shape, SLICES), np.int64)
    slices.reshape(-1)[counts["cell"].to_numpy(np.int64)] = counts["n"]
    return slices


def medians(points: DataFrame, runs: list[Run], sizes: dict[tuple[int, int], int], low: np.ndarray, high: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
    """Exact median of every coordinate over the points nearest to each centre.

    ``sizes`` holds the points of every (run, cluster); ``low`` and ``high``
    are keys that bound each coordinate.  The mean of the two middle values
    stands for an even number.
    """
    ranges = Ranges(sizes, low, high)
    while ranges.wide().any():
        ranges.narrow(_slice_counts(points, runs, ranges))

    def fetch(place: int, keys: np.ndarray) -> pd.DataFrame:
        parts = [np.empty((2, 0), np.int64)]
        for side, d in zip(*np.nonzero(ranges.high[place] > ranges.low[place])):
            inside = keys[:, d][(keys[:, d] >= ranges.low[place, side, d]) & (keys[:, d] <= ranges.high[place, side, d])]
            parts.append(np.stack([np.full(len(inside), (place * 2 + side) * keys.shape[1] + d), inside]))
        cell, key = np.concatenate(parts, axis=1)
        return pd.DataFrame({"cell": cell, "key": key})

    middle = ranges.low.copy()  # a range of one key needs no fetching
    values = _by_cluster(points, runs, ranges, fetch, "cell long, key long").toPandas().sort_values(["cell", "key"])
    cells, starts = np.unique(values["cell"].to_numpy(np.int64), return_index=True)
    middle.reshape(-1)[cells] = values["key"].to_numpy(np.int64)[starts + ranges.rank.reshape(-1)[cells]]
    return {c: order_values(middle[i]).mean(axis=0) for c, i in ranges.clusters.items()}


def kmedians(points: DataFrame, runs: list[Run], rounds: int = 20) -> list[Run]:
    """Run ``rounds`` rounds of every run, with no early stop.

    Each round records the cost (sum of L1 distances to the nearest centre,
    ties to the lowest id) and the clusters' sizes, then moves every centre to
    its points' median.  A centre without points disappears; ids never change.
    """
    if not runs:
        return runs
    dim = len(next(iter(runs[0].centroids.values())))
    pts = points.select("vec").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bounds = pts.agg(*(f(F.col("vec")[d]) for f in (F.min, F.max) for d in range(dim))).first()
        if bounds[0] is None:
            return runs
        low, high = order_keys(np.array(bounds, float)).reshape(2, dim)
        for _ in range(rounds):
            sums = sorted(cluster_sums(pts, runs, dim).collect(), key=lambda r: (r["run"], r["cluster"]))
            centres = medians(pts, runs, {(r["run"], r["cluster"]): r["n"] for r in sums}, low, high)
            for i, run in enumerate(runs):
                mine = [r for r in sums if r["run"] == i]
                run.costs.append(sum(r["cost"] for r in mine))
                run.sizes = {r["cluster"]: r["n"] for r in mine}
                run.centroids = {r["cluster"]: centres[i, r["cluster"]].tolist() for r in mine}
    finally:
        pts.unpersist()
    return runs
