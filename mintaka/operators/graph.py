"""Statistics of an undirected, weighted link graph held as two tables.

Nodes and links are ordinary DataFrames of any size.  Hub nodes make the
link table skewed on its endpoint columns, so every per-node count first
de-duplicates (a, b) pairs, which spreads the hub's links over many tasks,
and then counts with a partial aggregation.  Joins to the node table are
left to the planner: it broadcasts a node table that its size estimate shows
to be small and otherwise uses a sort-merge join whose skewed partitions
adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintaka.session import new_run_dir, stored


def resolve_edges(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Every link with both endpoints' names and groups (null for a dangling id)."""
    src = nodes.select(
        F.col("node_id").alias("source"), F.col("name").alias("source_name"), F.col("node_group").alias("source_group")
    )
    dst = nodes.select(
        F.col("node_id").alias("target"), F.col("name").alias("target_name"), F.col("node_group").alias("target_group")
    )
    return (
        links.join(src, "source", "left")
        .join(dst, "target", "left")
        .select(
            "link_id", "source", "target", "value", "source_name", "source_group", "target_name", "target_group"
        )
    )


def node_pairs(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct unordered pairs ``(a, b)``, ``a < b``, of nodes joined by a link.

    Self-loops and links to ids that are not nodes are left out; zero-weight
    links count.
    """
    ids = nodes.select("node_id")
    valid = (
        links.filter(F.col("source") != F.col("target"))
        .join(ids.withColumnRenamed("node_id", "source"), "source", "left_semi")
        .join(ids.withColumnRenamed("node_id", "target"), "target", "left_semi")
    )
    return valid.select(
        F.least("source", "target").alias("a"), F.greatest("source", "target").alias("b")
    ).distinct()


def degrees(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct neighbours of every node (0 for isolated nodes)."""
    ends = node_pairs(nodes, links).select(F.explode(F.array("a", "b")).alias("node_id"))
    counts = ends.groupBy("node_id").agg(F.count("*").alias("degree"))
    return nodes.select("node_id").join(counts, "node_id", "left").select(
        "node_id", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree")
    )


def triangles(pairs: DataFrame) -> DataFrame:
    """``node_id, triangles`` for the nodes of ``pairs`` (a, b) that belong to a triangle.

    Every pair points from its end with fewer neighbours to the one with more.
    A triangle then has one corner from which both its links start, and no node
    starts more than about the square root of twice the number of pairs: a hub
    with a million neighbours of its own yields no pairs of them.
    """
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("degree"))
    rank = lambda end: ends.select(F.col("node").alias(end), F.struct("degree", "node").alias(f"rank_{end}"))
    ranked = pairs.join(rank("a"), "a").join(rank("b"), "b")
    links = stored(
        ranked.select(F.least("rank_a", "rank_b").alias("low"), F.greatest("rank_a", "rank_b").alias("high")), "triangles"
    )
    second = links.select("low", F.col("high").alias("other"))
    wedges = links.join(second, "low").where(F.col("high") < F.col("other"))
    closed = wedges.join(links.select(F.col("low").alias("high"), F.col("high").alias("other")), ["high", "other"], "left_semi")
    corners = closed.select(F.explode(F.array("low.node", "high.node", "other.node")).alias("node_id"))
    return corners.groupBy("node_id").agg(F.count(F.lit(1)).alias("triangles"))


def node_clustering(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node_id, degree, triangles, clustering``: how many of a node's neighbours are linked to each other.

    ``clustering`` is the share of linked pairs among all pairs of neighbours,
    null for a node with fewer than two.
    """
    pairs = stored(node_pairs(nodes, links), "node_pairs")
    counts = pairs.select(F.explode(F.array("a", "b")).alias("node_id")).groupBy("node_id").agg(F.count(F.lit(1)).alias("degree"))
    all_nodes = nodes.select("node_id").join(counts, "node_id", "left").join(triangles(pairs), "node_id", "left").na.fill(0)
    possible = F.col("degree") * (F.col("degree") - 1) / 2
    return all_nodes.select("node_id", "degree", "triangles", F.when(F.col("degree") > 1, F.col("triangles") / possible).alias("clustering"))


def isolated_nodes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Nodes with no neighbour (only self-loops or dangling links count as none)."""
    linked = node_pairs(nodes, links).select(F.explode(F.array("a", "b")).alias("node_id")).distinct()
    return nodes.join(linked, "node_id", "left_anti").select("node_id", "name")


def group_link_weights(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Links and total weight between each unordered pair of node groups."""
    groups = nodes.filter(F.col("node_group").isNotNull()).select("node_id", "node_group")
    src = groups.select(F.col("node_id").alias("source"), F.col("node_group").alias("g_s"))
    dst = groups.select(F.col("node_id").alias("target"), F.col("node_group").alias("g_t"))
    joined = links.filter(F.col("source") != F.col("target")).join(src, "source").join(dst, "target")
    return joined.groupBy(
        F.least("g_s", "g_t").alias("group_a"), F.greatest("g_s", "g_t").alias("group_b")
    ).agg(F.count("*").alias("links"), F.sum("value").cast("bigint").alias("total_value"))


def describe(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """One row of sizes, defects and degree facts about the graph."""
    ids = nodes.select("node_id")
    src_known = ids.select(F.col("node_id").alias("source"), F.lit(True).alias("s_ok"))
    dst_known = ids.select(F.col("node_id").alias("target"), F.lit(True).alias("t_ok"))
    flagged = links.join(src_known, "source", "left").join(dst_known, "target", "left")
    link_facts = flagged.agg(
        F.count("*").alias("n_links"),
        F.count_if(F.col("source") == F.col("target")).alias("n_self_loops"),
        F.count_if(F.col("value") == 0).alias("n_zero_value"),
        F.count_if(F.col("s_ok").isNull() | F.col("t_ok").isNull()).alias("n_dangling"),
    )
    deg = degrees(nodes, links).agg(
        F.count("*").alias("n_nodes"),
        F.count_if(F.col("degree") == 0).alias("n_isolated"),
        F.count_if(F.col("degree") == 1).alias("n_one_neighbour"),
        F.max("degree").alias("max_degree"),
    )
    return deg.crossJoin(link_facts).select(
        F.col("n_nodes").cast("bigint"),
        F.col("n_links").cast("bigint"),
        F.col("n_self_loops").cast("bigint"),
        F.col("n_zero_value").cast("bigint"),
        F.col("n_dangling").cast("bigint"),
        F.col("n_isolated").cast("bigint"),
        F.col("n_one_neighbour").cast("bigint"),
        F.col("max_degree").cast("bigint"),
    )


def node_importance(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """``node_id, importance``: a node matters if it is strongly linked to nodes that matter.

    Importance is where a walker is found who follows links in proportion to
    their weight and starts again at a random node with probability
    ``1 - damping``, or where no link leads on; it adds up to 1.  Links count
    in both directions, without loops, ends that name no node, and weights of
    zero or less.  Because the graph is undirected, Chebyshev's weighting of
    each round with the last two needs about a third of the plain rounds; they
    end when no node moves by more than ``tolerance`` of its value.  Every
    round is written to the session's shared folder, so none is repeated.
    """
    spark = nodes.sparkSession
    folder = new_run_dir(spark, "node_importance")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    ids = nodes.select("node_id").distinct()
    valid = links.filter((F.col("source") != F.col("target")) & (F.col("value") > 0)).select(
        F.col("source").alias("a"), F.col("target").alias("b"), F.col("value").cast("double").alias("w")
    )
    known = valid.join(ids.withColumnRenamed("node_id", "a"), "a", "left_semi").join(
        ids.withColumnRenamed("node_id", "b"), "b", "left_semi"
    )
    both = known.unionByName(known.select(F.col("b").alias("a"), F.col("a").alias("b"), "w"))
    pairs = both.groupBy("a", "b").agg(F.sum("w").alias("w"))
    weights = pairs.groupBy("a").agg(F.sum("w").alias("out"))
    shares = written(pairs.join(weights, "a").select("a", "b", (F.col("w") / F.col("out")).alias("share")), "shares")
    n = ids.count()
    if not n:
        return ids.withColumn("importance", F.lit(0.0))
    state = ids.select("node_id", F.lit(1.0 / n).alias("r"), F.lit(0.0).alias("before"))
    # A walker at a lone node starts again anywhere, as all do at times: leaving that
    # out scales every value alike, so one division at the end puts it right.
    omega, moved, rounds = 1.0, 1.0, 0
    while moved > tolerance:
        rounds += 1
        given = (
            shares.join(state, shares["a"] == state["node_id"])
            .groupBy(F.col("b").alias("node_id"))
            .agg(F.sum(F.col("share") * F.col("r")).alias("given"))
        )
        plain = F.lit((1 - damping) / n) + damping * F.coalesce("given", F.lit(0.0))
        new = omega * (plain - F.col("before")) + F.col("before")
        moves = state.join(given, "node_id", "left").select("node_id", new.alias("r"), F.col("r").alias("before"))
        state = written(moves, f"round_{rounds}")
        moved = state.agg(F.max(F.abs(F.col("r") - F.col("before")) / F.col("r"))).first()[0]
        omega = 2 / (2 - damping**2) if omega == 1.0 else 1 / (1 - damping**2 * omega / 4)
    total = state.agg(F.sum("r")).first()[0]
    return state.select("node_id", (F.col("r") / total).alias("importance"))
