"""Node-link graph documents.

A document holds ``nodes`` (objects with a name and a group) and ``links``
(objects whose ``source`` and ``target`` are node positions).  A single JSON
document is read by one task, so this is an import step: the two tables it
returns can be written out and every graph job works on tables of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField(
            "nodes",
            T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("group", T.IntegerType())])),
        ),
        T.StructField(
            "links",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("source", T.LongType()),
                        T.StructField("target", T.LongType()),
                        T.StructField("value", T.IntegerType()),
                    ]
                )
            ),
        ),
    ]
)


def read_graph(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(nodes, links)`` of a node-link document; a node's id is its position."""
    doc = spark.read.schema(DOCUMENT_SCHEMA).option("multiLine", True).json(path)
    nodes = doc.select(F.posexplode("nodes").alias("node_id", "node")).select(
        F.col("node_id").cast("bigint").alias("node_id"),
        F.col("node.name").alias("name"),
        F.col("node.group").alias("node_group"),
    )
    links = doc.select(F.posexplode("links").alias("link_id", "link")).select(
        F.col("link_id").cast("bigint").alias("link_id"),
        F.col("link.source").alias("source"),
        F.col("link.target").alias("target"),
        F.col("link.value").alias("value"),
    )
    return nodes, links
