"""Column expressions: numbers from text, shares, labels and distances."""

from __future__ import annotations

import pytest

from mintaka.functions.expressions import percent_label, share_percent, to_integer, to_number, vector_distance
from mintaka.operators.aggregates import pie_layout


def test_text_to_numbers(spark):
    texts = ["4.7", " 3504", "", "?", None, "abc", "1e2", "-0.5", "NaN", "Infinity"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(to_number("s").alias("d"), to_integer("s").alias("i")).collect()
    assert [r.d for r in rows] == [4.7, 3504.0, None, None, None, None, 100.0, -0.5, None, None]
    assert [r.i for r in rows] == [4, 3504, None, None, None, None, 100, 0, None, None]


def test_percentages_round_half_up(spark):
    df = spark.createDataFrame([("a", 1, 32), ("b", 1, 3), ("c", 2, 3)], "k string, n long, total long")
    rows = df.select(share_percent("n", "total").alias("p"), percent_label("k", "n", "total").alias("l")).collect()
    assert [r.p for r in rows] == [3.13, 33.33, 66.67]
    assert [r.l for r in rows] == ["a 3.13%", "b 33.33%", "c 66.67%"]


def test_pie_layout_orders_largest_first_nulls_last(spark):
    counts = spark.createDataFrame([("x", 2), ("y", 2), (None, 2), ("z", 4)], "k string, n long")
    rows = sorted(pie_layout(counts, "k").collect(), key=lambda r: r.rank)
    assert [r.k for r in rows] == ["z", "x", "y", None]
    assert rows[0].start_fraction == 0.0 and rows[-1].end_fraction == pytest.approx(1.0)


def test_distances(spark):
    df = spark.createDataFrame([([0.0, 0.0], [3.0, 4.0])], "a array<double>, b array<double>")
    r = df.select(vector_distance("a", "b", 1).alias("l1"), vector_distance("a", "b", 2).alias("l2")).first()
    assert (r.l1, r.l2) == (7.0, 5.0)
