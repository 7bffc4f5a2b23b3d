"""A graph as two JSON lists of any size: nodes, and links that name their ends by position.

A list is a folder of text files.  Joined in the order of their names they are
one JSON array, as a web page reads it; each element has a line of its own, so
Spark reads and writes the files in parallel.  An element's position is its
place in the whole list, counted from 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mintaka.session import stored

NODE = "name string, group int"
LINK = "source bigint, target bigint, value int"


def numbered(df: DataFrame, order: str, name: str = "position") -> DataFrame:
    """Add each row's place in the ascending order of the unique column ``order``.

    Rows are dealt to tasks by ranges of ``order``; each task counts its own,
    and the sizes of earlier ranges (one row per task) are added.
    """
    ranged = stored(df.repartitionByRange(order).withColumn("__range", F.spark_partition_id()), "numbered")
    return _placed(ranged, "__range", order, name)


def _placed(df: DataFrame, part: str, order: str, name: str) -> DataFrame:
    """Number the rows of parts that follow each other, in the order within each part."""
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(part).agg(F.count(F.lit(1)).alias("__n")).select(part, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    within = F.row_number().over(Window.partitionBy(part).orderBy(order))
    return df.withColumn("__within", within).join(F.broadcast(starts), part).withColumn(
        name, (F.col("__start") + F.col("__within") - 1).cast("bigint")
    ).drop(part, "__n", "__start", "__within")


def write_list(df: DataFrame, position: str, element: Column, path: str) -> None:
    """Write ``element`` of every row as a JSON list in the order of ``position``, which counts from 0."""
    text = F.to_json(element, {"ignoreNullFields": "false"})
    lines = df.select(F.col(position).alias("at"), F.concat(F.when(F.col(position) > 0, ",").otherwise(""), text).alias("line"))
    last = df.agg(F.coalesce(F.max(position) + 1, F.lit(0)).alias("at")).withColumn("line", F.lit("]"))
    first = df.sparkSession.createDataFrame([(-1, "[")], "at bigint, line string")
    lines.unionByName(last).unionByName(first).orderBy("at").select("line").write.text(path, lineSep="\n")


def read_list(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """``position`` and the fields of every element of a JSON list that :func:`write_list` wrote."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.struct("_metadata.file_name", "_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"), "value"
    )
    elements = stored(lines.where("value not in ('[', ']')"), "graph_list")
    return _placed(elements, "block", "id", "position").select(
        "position", F.from_json(F.ltrim("value", F.lit(",")), schema).alias("element")
    ).select("position", "element.*")


def write_graph(nodes: DataFrame, links: DataFrame, path: str) -> DataFrame:
    """Write both lists below ``path``; returns the links that have no place in them.

    Nodes stand in the order of ``node_id``.  A link with an end that is no
    node can't be written.
    """
    places = stored(numbered(nodes.select("node_id", "name", "node_group"), "node_id"), "graph_nodes")
    write_list(places, "position", F.struct("name", F.col("node_group").alias("group")), f"{path}/nodes")
    at = lambda end: places.select(F.col("node_id").alias(end), F.col("position").alias(f"{end}_at"))
    ends = stored(links.join(at("source"), "source", "left").join(at("target"), "target", "left"), "graph_links")
    whole = F.col("source_at").isNotNull() & F.col("target_at").isNotNull()
    element = F.struct(F.col("source_at").alias("source"), F.col("target_at").alias("target"), "value")
    write_list(numbered(ends.where(whole), "link_id"), "position", element, f"{path}/links")
    return ends.where(~whole).select(links.columns)


def read_graph_lists(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(nodes, links)`` below ``path``; a node's ``position`` is what links name."""
    return read_list(spark, f"{path}/nodes", NODE), read_list(spark, f"{path}/links", LINK).drop("position")


def with_ends(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Every link with the name and group found at the positions of its ends."""
    end = lambda x: nodes.select(F.col("position").alias(x), F.col("name").alias(f"{x}_name"), F.col("group").alias(f"{x}_group"))
    return links.join(end("source"), "source").join(end("target"), "target").select(
        "source", "target", "value", "source_name", "source_group", "target_name", "target_group"
    )
