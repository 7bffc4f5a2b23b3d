"""Clustering jobs over ``points`` (vector lines) and ``centroid_seeds``.

The primary run is 20 Lloyd rounds from seed set ``c1`` under Euclidean
distance; the jobs here also cover seed set ``c2`` and Manhattan distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintaka.operators import clustering as K
from mintaka.operators.medians import kmedians
from mintaka.session import new_run_dir, tune
from mintaka.sources.tables import read_table
from mintaka.sources.vectors import parse_points, parse_seeds

DIM = 20
ROUNDS = 20
SEED_SETS = ("c1", "c2")
NORMS = (1, 2)
PRIMARY_RUN = ("c1", 2)


def points(spark: SparkSession, root: str) -> DataFrame:
    tune(spark)
    return parse_points(read_table(spark, root, "points"), DIM)


def seeds(spark: SparkSession, root: str) -> DataFrame:
    return parse_seeds(read_table(spark, root, "centroid_seeds"))


def points_parse(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed vector lines as ``point_id, vec``."""
    return points(spark, root)


def centroid_seeds_parse(spark: SparkSession, root: str) -> DataFrame:
    """Seed centroids; the cluster id is the line number."""
    return seeds(spark, root)


def point_seed_distances(spark: SparkSession, root: str) -> DataFrame:
    """Manhattan and Euclidean distance from every point to every seed."""
    return K.seed_distances(points(spark, root), K.collect_seeds(seeds(spark, root)))


def nearest_seed_centroid(spark: SparkSession, root: str) -> DataFrame:
    """Nearest seed of each set under L1 and L2."""
    return K.nearest_seeds(points(spark, root), K.collect_seeds(seeds(spark, root)))


def seed_clustering_cost(spark: SparkSession, root: str) -> DataFrame:
    """Total distance from the points to their nearest seed, per seed set and norm."""
    runs = _seeded(spark, root, [(s, n) for s in SEED_SETS for n in NORMS])
    sums = K.cluster_sums(points(spark, root), runs, DIM).groupBy("run")
    total = sums.agg(F.sum("n").alias("n_points"), F.sum("cost").alias("cost"))
    return total.select(*_named(runs), "n_points", "cost")


def cluster_means(spark: SparkSession, root: str) -> DataFrame:
    """One k-means update from the c1 seeds under Euclidean distance."""
    sums = K.cluster_sums(points(spark, root), _seeded(spark, root, [PRIMARY_RUN]), DIM)
    return sums.select("cluster", "n", F.array(*(F.col(f"s{i}") / F.col("n") for i in range(DIM))).alias("mean"))


def _seeded(spark: SparkSession, root: str, combos) -> list[K.Run]:
    by_set = K.collect_seeds(seeds(spark, root))
    return [K.Run(s, n, dict(by_set[s])) for s, n in combos if s in by_set]


def _named(runs: list[K.Run]) -> list[Column]:
    """Seed set and norm of the run whose number stands in column ``run``."""
    pick = lambda values: F.array(*map(F.lit, values))[F.col("run")]
    return [pick([r.seed_set for r in runs]).alias("seed_set"), pick([r.norm for r in runs]).alias("norm")]


def _all_runs(spark: SparkSession, root: str, combos) -> list[K.Run]:
    return K.lloyd(points(spark, root), _seeded(spark, root, combos), ROUNDS)


def _four_runs(spark: SparkSession, root: str) -> list[K.Run]:
    return _all_runs(spark, root, [(s, n) for s in SEED_SETS for n in NORMS])


def kmeans_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Final centroids and cluster sizes of the four runs."""
    cents, _ = K.runs_frame(spark, _four_runs(spark, root))
    return cents


def kmeans_cost_trace(spark: SparkSession, root: str) -> DataFrame:
    """Cost at every round of the four runs."""
    _, costs = K.runs_frame(spark, _four_runs(spark, root))
    return costs


def kmedians_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Final centres and cluster sizes of k-medians from both seed sets.

    The cost of every round is written to a table in the session's shared folder.
    """
    runs = kmedians(points(spark, root), _seeded(spark, root, [(s, 1) for s in SEED_SETS]), ROUNDS)
    cents, costs = K.runs_frame(spark, runs)
    costs.drop("norm").write.parquet(new_run_dir(spark, "kmedians_costs"))
    return cents.drop("norm")


def kmeans_silhouette(spark: SparkSession, root: str) -> DataFrame:
    """How well each of the four runs separates the points, as a mean silhouette."""
    runs = _four_runs(spark, root)
    return K.silhouettes(points(spark, root), runs).select(*_named(runs), "n_clusters", "silhouette")


def kmeans_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every point under the primary run's final centroids."""
    (run,) = _all_runs(spark, root, [PRIMARY_RUN])
    return K.assign(points(spark, root), run.centroids, run.norm)


def cluster_projection_2d(spark: SparkSession, root: str) -> DataFrame:
    """Plotting coordinates from a principal-axis projection, with the final cluster."""
    (run,) = _all_runs(spark, root, [PRIMARY_RUN])
    pts = points(spark, root)
    return K.project_2d(pts, K.principal_axes(pts), run.centroids, run.norm)


# Equivalent SQL (DuckDB dialect) for the results SQL states directly.

_POINTS_CTE = r"""
WITH toks AS (
    SELECT point_id, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS tok
    FROM points
),
pts AS (
    SELECT point_id, list_transform(tok, lambda x: CAST(x AS DOUBLE)) AS vec FROM toks
    WHERE len(tok) = 20
      AND list_bool_and(list_transform(tok, lambda x: regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')))
),
seeds AS (
    SELECT seed_set, line_no AS cluster,
           list_transform(string_split_regex(trim(line), '\s+'), lambda x: CAST(x AS DOUBLE)) AS centroid
    FROM centroid_seeds
),
dist AS (
    SELECT p.point_id, s.seed_set, s.cluster,
           list_sum(list_transform(list_zip(p.vec, s.centroid), lambda z: abs(z[1] - z[2]))) AS l1,
           sqrt(list_sum(list_transform(list_zip(p.vec, s.centroid), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS l2
    FROM pts p, seeds s
)
"""

POINTS_PARSE_SQL = _POINTS_CTE + "SELECT point_id, vec FROM pts"

CENTROID_SEEDS_PARSE_SQL = _POINTS_CTE + "SELECT seed_set, CAST(cluster AS INTEGER) AS cluster, centroid FROM seeds"

POINT_SEED_DISTANCES_SQL = _POINTS_CTE + "SELECT point_id, seed_set, CAST(cluster AS INTEGER) AS cluster, l1, l2 FROM dist"

NEAREST_SEED_CENTROID_SQL = _POINTS_CTE + """
, n1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY point_id, seed_set ORDER BY l1, cluster) AS r FROM dist) WHERE r = 1),
n2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY point_id, seed_set ORDER BY l2, cluster) AS r FROM dist) WHERE r = 1)
SELECT n1.point_id, n1.seed_set, CAST(n1.cluster AS INTEGER) AS cluster_l1, n1.l1 AS dist_l1,
       CAST(n2.cluster AS INTEGER) AS cluster_l2, n2.l2 AS dist_l2
FROM n1 JOIN n2 ON n1.point_id = n2.point_id AND n1.seed_set = n2.seed_set
"""

SEED_CLUSTERING_COST_SQL = _POINTS_CTE + """
, best AS (SELECT point_id, seed_set, min(l1) AS d1, min(l2) AS d2 FROM dist GROUP BY point_id, seed_set)
SELECT seed_set, 1 AS norm, count(*) AS n_points, sum(d1) AS cost FROM best GROUP BY seed_set
UNION ALL
SELECT seed_set, 2 AS norm, count(*) AS n_points, sum(d2) AS cost FROM best GROUP BY seed_set
"""

CLUSTER_MEANS_SQL = _POINTS_CTE + """
, near AS (
    SELECT * FROM (SELECT d.*, row_number() OVER (PARTITION BY point_id ORDER BY l2, cluster) AS r
                   FROM dist d WHERE seed_set = 'c1') WHERE r = 1
),
elems AS (
    SELECT n.cluster, p.point_id, unnest(range(1, 21)) AS i FROM near n JOIN pts p USING (point_id)
),
vals AS (SELECT e.cluster, e.i, avg(p.vec[e.i]) AS m FROM elems e JOIN pts p USING (point_id) GROUP BY e.cluster, e.i)
SELECT CAST(v.cluster AS INTEGER) AS cluster,
       (SELECT count(*) FROM near n WHERE n.cluster = v.cluster) AS n,
       list(v.m ORDER BY v.i) AS mean
FROM vals v GROUP BY v.cluster
"""
