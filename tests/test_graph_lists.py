"""Graphs written as JSON lists come back whole, and are JSON as others read it."""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F

from mintaka.sources import graph_lists as L

#: Made-up names with characters that JSON, text files or Spark could trip over.
NAMES = ["plain", "", None, 'quote " and \\', "line\nbreak\r\n", ",comma first", "]", "[", "  \x00 \x1f", "é 你好 \U0001f600", "null", " " * 50]


def test_lists_are_one_json_document_and_come_back(spark, scratch_dir):
    nodes = spark.createDataFrame([(7 * i - 20, n, i if i % 3 else None) for i, n in enumerate(NAMES)], "node_id long, name string, node_group int").repartition(5)
    links = spark.createDataFrame([(i, 7 * (i % 12) - 20, 7 * (i % 5) - 20 if i % 7 else 999, i % 4) for i in range(60)], "link_id long, source long, target long, value int")
    aside = L.write_graph(nodes, links, scratch_dir)
    assert {r["link_id"] for r in aside.collect()} == set(range(0, 60, 7))
    texts = {x: "".join(open(f, encoding="utf-8", newline="").read() for f in sorted(glob.glob(os.path.join(scratch_dir, x, "part-*")))) for x in ("nodes", "links")}
    assert json.loads(texts["nodes"]) == [{"name": n, "group": i if i % 3 else None} for i, n in enumerate(NAMES)]
    assert json.loads(texts["links"]) == [{"source": i % 12, "target": i % 5, "value": i % 4} for i in range(60) if i % 7]
    back, ends = L.read_graph_lists(spark, scratch_dir)
    assert [tuple(r) for r in back.orderBy("position").collect()] == [(i, n, i if i % 3 else None) for i, n in enumerate(NAMES)]
    for r in L.with_ends(back, ends).collect():
        assert (r["source_name"], r["target_name"]) == (NAMES[r["source"]], NAMES[r["target"]])


def test_positions_in_many_blocks(spark, scratch_dir):
    """Files are read in pieces of a few hundred bytes, out of order."""
    df = spark.range(5000).select((F.col("id") * 3).alias("key"), F.col("id").cast("string").alias("name"), F.lit(None).cast("int").alias("group"))
    L.write_list(L.numbered(df.repartition(9), "key"), "position", F.struct("name", "group"), f"{scratch_dir}/list")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        back = L.read_list(spark, f"{scratch_dir}/list", L.NODE)
        assert back.where("position = cast(name as long)").count() == back.count() == 5000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_empty_graph(spark, scratch_dir):
    nodes = spark.createDataFrame([], "node_id long, name string, node_group int")
    links = spark.createDataFrame([(1, 1, 1, 1)], "link_id long, source long, target long, value int")
    assert L.write_graph(nodes, links, scratch_dir).count() == 1
    assert L.with_ends(*L.read_graph_lists(spark, scratch_dir)).count() == 0
