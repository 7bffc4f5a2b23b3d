"""Jobs describing the co-occurrence graph held in ``graph_nodes`` and ``graph_links``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintaka.operators import aggregates as agg
from mintaka.operators import communities as C
from mintaka.operators import graph as G
from mintaka.session import new_run_dir, tune
from mintaka.sources import graph_lists
from mintaka.sources.tables import read_table


def _graph(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    tune(spark)
    return read_table(spark, root, "graph_nodes"), read_table(spark, root, "graph_links")


def graph_edges_resolved(spark: SparkSession, root: str) -> DataFrame:
    """Every link with both endpoints' names and groups."""
    return G.resolve_edges(*_graph(spark, root))


def node_importance(spark: SparkSession, root: str) -> DataFrame:
    """Every node with its name and its importance by weighted links."""
    nodes, links = _graph(spark, root)
    return nodes.select("node_id", "name").join(G.node_importance(nodes, links), "node_id")


def graph_communities(spark: SparkSession, root: str) -> DataFrame:
    """Every node with its stored group, the group its links put it in, and a group for nodes that have none."""
    nodes, links = _graph(spark, root)
    return C.placed(nodes.select("node_id", "name", "node_group"), C.communities(nodes, links))


def graph_json_load(spark: SparkSession, root: str) -> DataFrame:
    """The graph exported as JSON lists and loaded again, every link with what its ends' positions hold.

    Links to missing nodes are kept in a table beside the lists.
    """
    path = new_run_dir(spark, "graph_json")
    graph_lists.write_graph(*_graph(spark, root), path).write.parquet(f"{path}/set_aside")
    return graph_lists.with_ends(*graph_lists.read_graph_lists(spark, path))


def group_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Members per node group, flagging the largest and smallest groups."""
    nodes, _ = _graph(spark, root)
    return agg.flag_extremes(agg.count_by(nodes, "node_group"), "node_group")


def node_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Distinct neighbours per node, flagging nodes with exactly one."""
    deg = G.degrees(*_graph(spark, root))
    return deg.select("node_id", "degree", (F.col("degree") == 1).alias("one_neighbour"))


def node_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Triangles of every node, and the share of its neighbours that are linked to each other."""
    return G.node_clustering(*_graph(spark, root))


def isolated_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Nodes linked to no other node."""
    return G.isolated_nodes(*_graph(spark, root))


def group_link_weights(spark: SparkSession, root: str) -> DataFrame:
    """Links and total weight between each pair of node groups."""
    return G.group_link_weights(*_graph(spark, root))


def graph_description(spark: SparkSession, root: str) -> DataFrame:
    """One-row description of the graph."""
    return G.describe(*_graph(spark, root))


# Equivalent SQL (DuckDB dialect).

_DEGREES = """
WITH pairs AS (
    SELECT DISTINCT least(source, target) AS a, greatest(source, target) AS b
    FROM graph_links
    WHERE source <> target
      AND source IN (SELECT node_id FROM graph_nodes) AND target IN (SELECT node_id FROM graph_nodes)
),
deg AS (
    SELECT n.node_id, (SELECT count(*) FROM pairs p WHERE p.a = n.node_id OR p.b = n.node_id) AS degree
    FROM graph_nodes n
)
"""

GRAPH_EDGES_RESOLVED_SQL = """
SELECT l.link_id, l.source, l.target, l.value, s.name AS source_name, s.node_group AS source_group,
       t.name AS target_name, t.node_group AS target_group
FROM graph_links l
LEFT JOIN graph_nodes s ON s.node_id = l.source
LEFT JOIN graph_nodes t ON t.node_id = l.target
"""

GROUP_SIZES_SQL = """
WITH c AS (SELECT node_group, count(*) AS n FROM graph_nodes GROUP BY node_group)
SELECT node_group, n,
       node_group IS NOT NULL AND n = (SELECT max(n) FROM c WHERE node_group IS NOT NULL) AS is_largest,
       node_group IS NOT NULL AND n = (SELECT min(n) FROM c WHERE node_group IS NOT NULL) AS is_smallest
FROM c
"""

NODE_DEGREES_SQL = _DEGREES + """
SELECT node_id, degree, degree = 1 AS one_neighbour FROM deg
"""

ISOLATED_NODES_SQL = _DEGREES + """
SELECT n.node_id, n.name FROM graph_nodes n JOIN deg d ON d.node_id = n.node_id WHERE d.degree = 0
"""

GRAPH_JSON_LOAD_SQL = """
WITH n AS (SELECT *, row_number() OVER (ORDER BY node_id) - 1 AS position FROM graph_nodes)
SELECT s.position AS source, t.position AS target, l.value, s.name AS source_name, s.node_group AS source_group,
       t.name AS target_name, t.node_group AS target_group
FROM graph_links l JOIN n s ON s.node_id = l.source JOIN n t ON t.node_id = l.target
"""

NODE_CLUSTERING_SQL = _DEGREES + """
, both_ways AS (SELECT a AS x, b AS y FROM pairs UNION ALL SELECT b, a FROM pairs),
closed AS (
    SELECT p.x, count(*) AS triangles
    FROM both_ways p JOIN both_ways q ON p.x = q.x AND p.y < q.y JOIN pairs r ON r.a = p.y AND r.b = q.y
    GROUP BY p.x
)
SELECT node_id, degree, coalesce(triangles, 0) AS triangles,
       CASE WHEN degree > 1 THEN coalesce(triangles, 0) / (degree * (degree - 1) / 2) END AS clustering
FROM deg LEFT JOIN closed ON x = node_id
"""

GROUP_LINK_WEIGHTS_SQL = """
SELECT least(s.node_group, t.node_group) AS group_a, greatest(s.node_group, t.node_group) AS group_b,
       count(*) AS links, CAST(sum(l.value) AS BIGINT) AS total_value
FROM graph_links l
JOIN graph_nodes s ON s.node_id = l.source
JOIN graph_nodes t ON t.node_id = l.target
WHERE l.source <> l.target AND s.node_group IS NOT NULL AND t.node_group IS NOT NULL
GROUP BY ALL
"""

GRAPH_DESCRIPTION_SQL = _DEGREES + """
SELECT (SELECT count(*) FROM graph_nodes) AS n_nodes,
       (SELECT count(*) FROM graph_links) AS n_links,
       (SELECT count(*) FROM graph_links WHERE source = target) AS n_self_loops,
       (SELECT count(*) FROM graph_links WHERE value = 0) AS n_zero_value,
       (SELECT count(*) FROM graph_links
         WHERE source NOT IN (SELECT node_id FROM graph_nodes)
            OR target NOT IN (SELECT node_id FROM graph_nodes)) AS n_dangling,
       (SELECT count(*) FROM deg WHERE degree = 0) AS n_isolated,
       (SELECT count(*) FROM deg WHERE degree = 1) AS n_one_neighbour,
       (SELECT max(degree) FROM deg) AS max_degree
"""
