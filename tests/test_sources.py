"""Sources: graph documents, headerless and per-ticker CSV files (all made up for the tests)."""

from __future__ import annotations

import datetime
import json
import os

from mintaka.sources.csv import read_csv_inferred, read_daily_bars
from mintaka.sources.graph import read_graph
from mintaka.operators import graph as G


def test_graph_document_round_trip(spark, scratch_dir):
    doc = {
        "nodes": [{"name": "a", "group": 1}, {"name": "b", "group": 1}, {"name": "c", "group": 2}, {"name": "d"}],
        "links": [
            {"source": 1, "target": 0, "value": 3},
            {"source": 0, "target": 1, "value": 0},  # reversed repeat, zero weight
            {"source": 2, "target": 2, "value": 1},  # self-loop
            {"source": 2, "target": 9, "value": 1},  # dangling
        ],
    }
    path = os.path.join(scratch_dir, "graph.json")
    with open(path, "w") as f:
        json.dump(doc, f, indent=2)
    nodes, links = read_graph(spark, path)
    assert [(r.node_id, r.name, r.node_group) for r in nodes.orderBy("node_id").collect()] == [
        (0, "a", 1),
        (1, "b", 1),
        (2, "c", 2),
        (3, "d", None),
    ]
    assert links.count() == 4
    degrees = {r.node_id: r.degree for r in G.degrees(nodes, links).collect()}
    assert degrees == {0: 1, 1: 1, 2: 0, 3: 0}
    assert {r.node_id for r in G.isolated_nodes(nodes, links).collect()} == {2, 3}
    desc = G.describe(nodes, links).first()
    assert (desc.n_self_loops, desc.n_zero_value, desc.n_dangling, desc.max_degree) == (1, 1, 1, 1)


def test_headerless_csv_with_comma_space_separators(spark, scratch_dir):
    path = os.path.join(scratch_dir, "people.csv")
    with open(path, "w") as f:
        f.write("39, State-gov, 77516, <=50K\n50, Self-emp, 83311, >50K\n")
    df = read_csv_inferred(spark, path, names=["age", "workclass", "fnlwgt", "income"])
    rows = df.collect()
    assert dict(df.dtypes)["age"] == "int"
    assert rows[0].workclass == "State-gov" and rows[1].income == ">50K"
    untrimmed = read_csv_inferred(spark, path, names=["age", "workclass", "fnlwgt", "income"], trim=False)
    assert untrimmed.first().workclass == " State-gov"


def test_per_ticker_files_take_the_symbol_from_the_name(spark, scratch_dir):
    header = "Date,Open,High,Low,Close,Adj Close,Volume\n"
    with open(os.path.join(scratch_dir, "AAA_stock_data.csv"), "w") as f:
        f.write(header + "2023-01-03,1,2,0.5,1.5,1.4,100\n2023-10-17,1,2,0.5,1.5,1.4,\n")
    with open(os.path.join(scratch_dir, "BB-X_stock_data.csv"), "w") as f:
        f.write(header)  # a header only
    with open(os.path.join(scratch_dir, "notes.txt"), "w") as f:
        f.write("not a bar file\n")
    bars = read_daily_bars(spark, scratch_dir, start=datetime.date(2023, 1, 1), end=datetime.date(2023, 10, 17))
    rows = bars.collect()
    assert [(r.symbol, r.bar_date, r.volume) for r in rows] == [("AAA", datetime.date(2023, 1, 3), 100)]
    everything = read_daily_bars(spark, scratch_dir).collect()
    assert len(everything) == 2 and any(r.volume is None for r in everything)
