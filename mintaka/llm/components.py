"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintaka.llm.durable import written


def _min_neighbour(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with ``m``, the smallest of u and all of u's neighbours.

    The minimum is a partial aggregate and comes back by a join, so a node
    with very many neighbours is split over tasks.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("low"))
    return edges.join(least, "u").select("u", "v", F.least("u", "low").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that has an edge; root is its component's smallest node.

    ``edges`` holds two columns of one orderable type, in any order and
    direction; loops and repeats do no harm, edges with a null end are
    ignored.  Alternates two star operations (every node links its larger
    neighbours, then its smaller ones, to the smallest it knows) until the
    edges are stars around the roots, in a number of passes that grows with
    the logarithm of a component's size.  Each pass is written to shared
    storage.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    current = written(
        pairs.where(edges[a].isNotNull() & edges[b].isNotNull() & (F.col("u") != F.col("v"))).distinct(),
        "components",
    )
    before = None
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            _min_neighbour(both)
            .where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .where("u != v")
            .distinct()
        )
        starred = _min_neighbour(large)
        small = (
            starred.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
            .where("u != v")
            .distinct()
        )
        current = written(small, "components")
        after = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))
        ).first()
        if after == before:
            break
        before = after
    nodes = current.select(F.col("u").alias("node"), F.col("v").alias("root"))
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return nodes.unionByName(roots)
