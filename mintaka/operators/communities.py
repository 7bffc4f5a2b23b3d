"""Groups of closely linked nodes, found from the links alone.

A grouping is good if more link weight lies inside its groups than would by
chance between nodes of these weights: its modularity.  Every node starts as
its own group.  In each round nodes look at their neighbours' groups and move
to the one that gains most; once no node gains, groups become the nodes of a
smaller graph and the search goes on there, until nothing changes.

All nodes look at once, so two could swap places for ever: only half of them,
drawn by a hash of node and round, may move in a round.  Weights are whole
numbers and are added exactly, so the result doesn't depend on partitioning.

Both sides of every join are shuffled.  Broadcasts would pass through the driver
in each of the many rounds, and most of them would hold a row per node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintaka.session import stored

#: A level ends once so many rounds in a row have not raised the modularity by GAIN.
PATIENCE = 3
GAIN = 1e-4


def _joined(left: DataFrame, right: DataFrame, on: str | Column, how: str = "inner") -> DataFrame:
    """A join whose sides meet on the executors, whatever their size."""
    return left.join(right.hint("merge"), on, how)


def undirected_weights(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``a, b, w`` in both directions: total weight between nodes, without loops, unknown ends and weights of zero or less."""
    ids = nodes.select("node_id").distinct()
    known = links.where("source != target and value > 0")
    for end in ("source", "target"):
        known = _joined(known, ids.withColumnRenamed("node_id", end), end, "left_semi")
    ends = F.explode(F.array(F.struct(F.col("source").alias("a"), F.col("target").alias("b")), F.struct(F.col("target").alias("a"), F.col("source").alias("b"))))
    return known.select(ends.alias("e"), "value").groupBy("e.a", "e.b").agg(F.sum("value").cast("long").alias("w"))


def _look_around(edges: DataFrame, state: DataFrame, total: int) -> DataFrame:
    """``node, k, home, inside, size, next``: the group that each node would rather be in.

    ``k`` is a node's whole weight, ``inside`` its weight within its present
    group and ``size`` that group's whole weight.
    """
    sizes = state.groupBy("home").agg(F.sum("k").alias("size"))
    there = _joined(edges, state.select(F.col("node").alias("b"), "home"), "b").select(
        F.col("a").alias("node"), "home", "w", F.when(F.col("a") != F.col("b"), F.col("w")).otherwise(0).alias("to")
    )
    staying = state.select("node", "home", F.lit(0).cast("long").alias("w"), F.lit(0).cast("long").alias("to"))
    options = there.unionByName(staying).groupBy("node", "home").agg(F.sum("to").alias("to"), F.sum("w").alias("w"))
    options = _joined(options, state.select("node", "k", F.col("home").alias("now")), "node")
    options = _joined(options, sizes, "home")
    stays = F.col("home") == F.col("now")
    others = F.col("size") - F.when(stays, F.col("k")).otherwise(0)
    loss = F.col("k").cast("double") * others / total - F.col("to")
    # the largest gain, then the present group, then the smallest number
    choice = F.min(F.struct(loss.alias("loss"), (~stays).alias("away"), "home"))
    return options.groupBy("node", "k", "now").agg(
        choice.alias("choice"), F.sum(F.when(stays, F.col("w"))).alias("inside"), F.max(F.when(stays, F.col("size"))).alias("size")
    ).select("node", "k", F.col("now").alias("home"), "inside", "size", F.col("choice.home").alias("next"))


def _settled(edges: DataFrame, total: int, level: int) -> DataFrame:
    """``node, home``: the best grouping found before nodes stop gaining by moves."""
    state = stored(edges.groupBy(F.col("a").alias("node")).agg(F.sum("w").alias("k")), "communities")
    state, best, quality, stale, turn = state.withColumn("home", F.col("node")), None, float("-inf"), 0, 0
    while True:
        looked = stored(_look_around(edges, state, total), "communities")
        # each group's squared size, added up over its members
        square = F.col("k").cast("decimal(19,0)") * F.col("size")
        inside, squares, moves = looked.agg(F.sum("inside"), F.sum(square), F.count_if(F.col("next") != F.col("home"))).first()
        now = inside / total - int(squares) / total**2
        stale = 0 if now > quality + GAIN else stale + 1
        if now > quality:
            best, quality = looked.select("node", "home"), now
        if not moves or stale == PATIENCE:
            return best
        turn += 1
        may_move = F.xxhash64("node", F.lit(level), F.lit(turn)) % 2 == 0
        state = looked.select("node", "k", F.when(may_move, F.col("next")).otherwise(F.col("home")).alias("home"))


def communities(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node_id, community`` for every node; a community is named after its smallest node.

    Nodes without links to others are communities of their own.
    """
    edges = stored(undirected_weights(nodes, links), "communities")
    found = nodes.select("node_id", F.col("node_id").alias("community")).distinct()
    total = edges.agg(F.sum("w")).first()[0]
    level = 0
    while total:
        homes = _settled(edges, total, level)
        count = homes.agg(F.count(F.lit(1)), F.count_distinct("home")).first()
        if count[0] == count[1]:
            break
        found = stored(
            _joined(found, homes, F.col("community") == F.col("node"), "left").select("node_id", F.coalesce("home", "community").alias("community")),
            "communities",
        )
        a, b = (homes.select(F.col("node").alias(x), F.col("home").alias(f"home_{x}")) for x in "ab")
        edges = stored(
            _joined(_joined(edges, a, "a"), b, "b").groupBy(F.col("home_a").alias("a"), F.col("home_b").alias("b")).agg(F.sum("w").alias("w")),
            "communities",
        )
        level += 1
    names = found.groupBy("community").agg(F.min("node_id").alias("name"))
    return _joined(found, names, "community").select("node_id", F.col("name").alias("community"))


def placed(nodes: DataFrame, found: DataFrame) -> DataFrame:
    """``nodes`` with their ``community`` and ``placed_group``: the stored group or, where that is null, the community's most common one."""
    members = _joined(nodes, found, "node_id")
    counts = members.where("node_group is not null").groupBy("community", "node_group").agg(F.count(F.lit(1)).alias("n"))
    common = counts.groupBy("community").agg(F.min(F.struct((-F.col("n")).alias("n"), "node_group")).alias("common"))
    return _joined(members, common, "community", "left").select(
        *nodes.columns, "community", F.coalesce("node_group", "common.node_group").alias("placed_group")
    )
