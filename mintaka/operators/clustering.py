"""Seeded k-means under L1 or L2 distance, and nearest-centroid assignment.

Spark ML's KMeans takes neither given seeds nor L1 distance, and its cost is
squared, so the iteration is written out: every round is one Spark job that
assigns each point to its nearest centroid and adds up counts, distances and
coordinates per cluster, first within each task, then over all of them.  The
driver receives one row per run and cluster and turns it into the next
centroids.  Several runs (seed set x norm) advance together in the same job.

The centroids travel with the task, and distances are computed with NumPy
one centroid at a time, so memory does not grow with their number.  The plan
is the same size in every round, so no lineage has to be cut; the points are
persisted (memory, then disk) and re-read from the source if an executor is
lost.  Ties in distance go to the lowest cluster id.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Per-batch kernels run on executors; ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Run:
    """One k-means run: its seed set, norm, current centroids and history."""

    seed_set: str
    norm: int
    centroids: dict[int, list[float]]
    costs: list[float] = field(default_factory=list)
    sizes: dict[int, int] = field(default_factory=dict)


def collect_seeds(seeds: DataFrame) -> dict[str, dict[int, list[float]]]:
    """Seed centroids per seed set, brought to the driver."""
    out: dict[str, dict[int, list[float]]] = {}
    for r in seeds.collect():
        out.setdefault(r["seed_set"], {})[int(r["cluster"])] = [float(x) for x in r["centroid"]]
    return out


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64, copy=False)


def distances(x: np.ndarray, centroid: np.ndarray, norm: int) -> np.ndarray:
    """L1 or L2 distance of every row of ``x`` to one centroid."""
    diff = x - centroid
    return np.abs(diff).sum(axis=1) if norm == 1 else np.sqrt((diff * diff).sum(axis=1))


def nearest(x: np.ndarray, centroids: dict[int, list[float]], norm: int) -> tuple[np.ndarray, np.ndarray]:
    """Cluster id and distance of the nearest centroid for every row of ``x``."""
    cluster, best = np.zeros(len(x), np.int32), np.full(len(x), np.inf)
    for k in sorted(centroids):
        d = distances(x, np.asarray(centroids[k], np.float64), norm)
        closer = d < best
        cluster[closer], best[closer] = k, d[closer]
    return cluster, best


def cluster_sums(points: DataFrame, runs: list[Run], dim: int) -> DataFrame:
    """``run, cluster, n, cost, s0, s1 ...``: what one round adds up over the points ``vec``.

    ``run`` is the place in ``runs``, ``cost`` the sum of unsquared distances,
    ``s0 ...`` the coordinate sums.  Every task adds up its own points first.
    """
    frozen = [(r.norm, r.centroids) for r in runs]
    names = [f"s{i}" for i in range(dim)]

    def add_up(batches):
        sums: dict[tuple[int, int], np.ndarray] = {}
        for pdf in batches:
            if not len(pdf):
                continue
            x = _matrix(pdf["vec"])
            for i, (norm, centroids) in enumerate(frozen):
                cluster, best = nearest(x, centroids, norm)
                for k in np.unique(cluster):
                    mine = cluster == k
                    part = np.r_[mine.sum(), best[mine].sum(), x[mine].sum(axis=0)]
                    sums[i, int(k)] = sums.get((i, int(k)), 0) + part
        rows = [(i, k, int(v[0]), *v[1:].tolist()) for (i, k), v in sums.items()]
        yield pd.DataFrame(rows, columns=["run", "cluster", "n", "cost", *names])

    schema = "run int, cluster int, n bigint, cost double, " + ", ".join(f"{x} double" for x in names)
    partial = points.select("vec").mapInPandas(add_up, schema)
    return partial.groupBy("run", "cluster").agg(*(F.sum(x).alias(x) for x in ("n", "cost", *names)))


def lloyd(points: DataFrame, runs: list[Run], rounds: int = 20) -> list[Run]:
    """Run ``rounds`` Lloyd iterations of every run, with no early stop.

    Each round records the cost (sum of unsquared distances to the nearest
    centroid, before the update) and sets every centroid to the mean of its
    points, under L1 too.  A cluster left empty disappears; ids never change.
    """
    if not runs:
        return runs
    dim = len(next(iter(runs[0].centroids.values())))
    pts = points.select("vec").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(rounds):
            rows = sorted(cluster_sums(pts, runs, dim).collect(), key=lambda r: (r["run"], r["cluster"]))
            for i, r in enumerate(runs):
                mine = [row for row in rows if row["run"] == i]
                r.costs.append(sum(row["cost"] for row in mine))
                r.sizes = {row["cluster"]: row["n"] for row in mine}
                r.centroids = {row["cluster"]: [row[f"s{d}"] / row["n"] for d in range(dim)] for row in mine}
    finally:
        pts.unpersist()
    return runs


def assign(points: DataFrame, centroids: dict[int, list[float]], norm: int) -> DataFrame:
    """``point_id, cluster, distance`` to the nearest of the given centroids."""

    def per_batch(batches):
        for pdf in batches:
            if len(pdf):
                cluster, best = nearest(_matrix(pdf["vec"]), centroids, norm)
                yield pd.DataFrame({"point_id": pdf["point_id"], "cluster": cluster, "distance": best})

    return points.select("point_id", "vec").mapInPandas(per_batch, "point_id bigint, cluster int, distance double")


def nearest_seeds(points: DataFrame, seeds: dict[str, dict[int, list[float]]]) -> DataFrame:
    """Nearest seed of each set under L1 and under L2, with the distances, in one pass."""

    def per_batch(batches):
        for pdf in batches:
            if len(pdf):
                x = _matrix(pdf["vec"])
                for name, centroids in seeds.items():
                    (c1, d1), (c2, d2) = (nearest(x, centroids, norm) for norm in (1, 2))
                    found = {"cluster_l1": c1, "dist_l1": d1, "cluster_l2": c2, "dist_l2": d2}
                    yield pd.DataFrame({"point_id": pdf["point_id"], "seed_set": name, **found})

    return points.select("point_id", "vec").mapInPandas(
        per_batch, "point_id bigint, seed_set string, cluster_l1 int, dist_l1 double, cluster_l2 int, dist_l2 double"
    )


def seed_distances(points: DataFrame, seeds: dict[str, dict[int, list[float]]]) -> DataFrame:
    """Manhattan and Euclidean distance from every point to every seed."""

    def per_batch(batches):
        for pdf in batches:
            if len(pdf):
                x = _matrix(pdf["vec"])
                for name, centroids in seeds.items():
                    for k, c in centroids.items():
                        l1, l2 = (distances(x, np.asarray(c), norm) for norm in (1, 2))
                        yield pd.DataFrame({"point_id": pdf["point_id"], "seed_set": name, "cluster": k, "l1": l1, "l2": l2})

    return points.select("point_id", "vec").mapInPandas(
        per_batch, "point_id bigint, seed_set string, cluster int, l1 double, l2 double"
    )


def principal_axes(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean of the points and their two main axes of variation (dimension x 2).

    The axes are the top two eigenvectors of the covariance, computed by a
    distributed aggregation; each axis's sign is arbitrary.
    """
    from pyspark.ml.feature import PCA, StandardScaler
    from pyspark.ml.functions import array_to_vector

    vecs = points.select(array_to_vector("vec").alias("v"))
    scaler = StandardScaler(inputCol="v", outputCol="c", withMean=True, withStd=False).fit(vecs)
    axes = PCA(k=2, inputCol="c", outputCol="xy").fit(scaler.transform(vecs)).pc.toArray()
    return scaler.mean.toArray(), axes


def project_2d(points: DataFrame, axes: tuple[np.ndarray, np.ndarray], centroids: dict[int, list[float]], norm: int) -> DataFrame:
    """``point_id, cluster, x, y``: the nearest centroid and the place on the two main axes, in one pass."""
    mean, directions = axes

    def per_batch(batches):
        for pdf in batches:
            if len(pdf):
                vectors = _matrix(pdf["vec"])
                x, y = ((vectors - mean) @ directions).T
                yield pd.DataFrame({"point_id": pdf["point_id"], "cluster": nearest(vectors, centroids, norm)[0], "x": x, "y": y})

    return points.select("point_id", "vec").mapInPandas(per_batch, "point_id bigint, cluster int, x double, y double")


def silhouettes(points: DataFrame, runs: list[Run]) -> DataFrame:
    """``run, n_clusters, silhouette``: the mean silhouette of every run's final clusters.

    Points join their nearest final centroid; dissimilarity is the squared
    Euclidean distance.  Its mean from a point to a whole cluster follows
    from the cluster's size, mean and spread, so two passes over the points
    replace a comparison of all pairs.  Null for a single cluster.
    """
    frozen = [(r.norm, r.centroids) for r in runs]

    def spreads(batches):
        sums: dict[tuple[int, int], float] = {}
        for pdf in batches:
            if len(pdf):
                x = _matrix(pdf["vec"])
                for i, (norm, centroids) in enumerate(frozen):
                    cluster, _ = nearest(x, centroids, norm)
                    for k in np.unique(cluster):
                        mine = x[cluster == k]
                        sums[i, int(k)] = sums.get((i, int(k)), 0.0) + float(((mine - means[i][int(k)]) ** 2).sum())
        yield pd.DataFrame([(i, k, v) for (i, k), v in sums.items()], columns=["run", "cluster", "spread"])

    dim = len(next(iter(runs[0].centroids.values())))
    means: list[dict[int, np.ndarray]] = [{} for _ in runs]
    sizes: list[dict[int, int]] = [{} for _ in runs]
    for r in cluster_sums(points, runs, dim).collect():
        sizes[r["run"]][r["cluster"]] = r["n"]
        means[r["run"]][r["cluster"]] = np.array([r[f"s{d}"] / r["n"] for d in range(dim)])
    around = points.select("vec").mapInPandas(spreads, "run int, cluster int, spread double").groupBy("run", "cluster")
    spread = {(r["run"], r["cluster"]): r["spread"] for r in around.agg(F.sum("spread").alias("spread")).collect()}

    def scores(batches):
        total = np.zeros(len(frozen))
        for pdf in batches:
            if len(pdf):
                x = _matrix(pdf["vec"])
                for i, (norm, centroids) in enumerate(frozen):
                    own, _ = nearest(x, centroids, norm)
                    a, b = np.zeros(len(x)), np.full(len(x), np.inf)
                    for k, n in sizes[i].items():
                        away = n * ((x - means[i][k]) ** 2).sum(axis=1) + spread[i, k]
                        mine = own == k
                        a[mine] = away[mine] / max(n - 1, 1)
                        b[~mine] = np.minimum(b, away / n)[~mine]
                    alone = np.isin(own, [k for k, n in sizes[i].items() if n == 1])
                    most = np.maximum(a, b)
                    fine = ~alone & (most > 0) & np.isfinite(most)
                    total[i] += ((b - a)[fine] / most[fine]).sum()
        yield pd.DataFrame({"run": range(len(frozen)), "total": total})

    added = points.select("vec").mapInPandas(scores, "run int, total double").groupBy("run").agg(F.sum("total").alias("total"))
    counts = F.create_map(*(F.lit(x) for i, s in enumerate(sizes) for x in (i, sum(s.values()))))
    clusters = F.create_map(*(F.lit(x) for i, s in enumerate(sizes) for x in (i, len(s))))
    return added.select(
        "run", clusters[F.col("run")].alias("n_clusters"),
        F.when(clusters[F.col("run")] > 1, F.col("total") / counts[F.col("run")]).alias("silhouette"),
    )


def runs_frame(spark: SparkSession, runs: list[Run]) -> tuple[DataFrame, DataFrame]:
    """Final centroids with sizes, and the cost trace, as small DataFrames."""
    cent_rows = [
        (r.seed_set, r.norm, k, r.centroids[k], r.sizes.get(k, 0)) for r in runs for k in sorted(r.centroids)
    ]
    cost_rows = [(r.seed_set, r.norm, i + 1, float(c)) for r in runs for i, c in enumerate(r.costs)]
    cents = spark.createDataFrame(
        cent_rows, "seed_set string, norm int, cluster int, centroid array<double>, size bigint"
    )
    costs = spark.createDataFrame(cost_rows, "seed_set string, norm int, iteration int, cost double")
    return cents, costs
