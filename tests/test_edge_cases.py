"""Small edge cases: zero targets, tied groups, degenerate projections, ragged CSV rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import types as T

from mintaka.functions.expressions import relative_error
from mintaka.operators.aggregates import count_by, extreme_groups, flag_extremes
from mintaka.operators.clustering import principal_axes, project_2d
from mintaka.sources.csv import read_csv_table


def test_relative_error_is_null_for_a_zero_actual(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.5, 1.0), (None, 2.0)], "p double, a double")
    assert [r.e for r in df.select(relative_error("p", "a").alias("e")).collect()] == [None, 0.5, None]


def test_tied_group_sizes_flag_every_tied_group(spark):
    nodes = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 1), (5, 2), (6, None)], "node_id long, node_group int")
    flags = {r.node_group: (r.n, r.is_largest, r.is_smallest) for r in flag_extremes(count_by(nodes, "node_group"), "node_group").collect()}
    assert flags == {0: (2, True, False), 1: (2, True, False), 2: (1, False, True), None: (1, False, False)}
    ext = sorted((r.extreme, r.node_group) for r in extreme_groups(count_by(nodes, "node_group"), "node_group").collect())
    assert ext == [("max", 0), ("max", 1), ("min", 2)]


def test_projection_of_points_on_a_line_far_from_the_origin(spark):
    rng = np.random.default_rng(3)
    direction = rng.normal(size=20)
    direction /= np.linalg.norm(direction)
    t = rng.normal(size=200)
    pts = 1e6 + np.outer(t, direction)  # far from the origin, all on one line
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(pts)], "point_id long, vec array<double>")
    got = {r.point_id: (r.x, r.y) for r in project_2d(df, principal_axes(df), {0: [0.0] * 20}, 2).collect()}
    x = np.array([got[i][0] for i in range(200)])
    y = np.array([got[i][1] for i in range(200)])
    centred = t - t.mean()
    assert min(np.abs(x - centred).max(), np.abs(x + centred).max()) < 1e-6
    assert np.abs(y).max() < 1e-6


def test_csv_with_header_extra_column_and_short_row(spark, scratch_dir):
    path = os.path.join(scratch_dir, "cars.csv")
    with open(path, "w") as f:
        # made-up rows: one extra field, one short row, one empty field
        f.write("mpg,model-year\n18,70,extra\n15\n,71\n")
    schema = T.StructType([T.StructField("mpg", T.DoubleType()), T.StructField("model_year", T.IntegerType())])
    rows = [tuple(r) for r in read_csv_table(spark, path, schema).collect()]
    assert rows == [(18.0, 70), (15.0, None), (None, 71)]


@pytest.mark.parametrize("n,total,want", [(1, 3, 33.33), (1, 32, 3.13), (2, 3, 66.67), (1, 8, 12.5)])
def test_share_rounding(spark, n, total, want):
    from mintaka.functions.expressions import share_percent

    df = spark.createDataFrame([(n, total)], "n long, t long")
    assert df.select(share_percent("n", "t").alias("p")).first().p == want


def test_share_rounding_is_exact_for_large_counts(spark):
    from mintaka.functions.expressions import share_hundredths

    rng = np.random.default_rng(11)
    cases = []
    for _ in range(300):
        total = int(rng.integers(1, 10**13))
        cases.append((int(rng.integers(0, total + 1)), total))
    # counts whose exact quotient lies 1 / (2 * total) below a whole number,
    # where a rounded decimal division would step over to the next hundredth
    for total in (10**9 + 7, 10**11 + 3, 10**13 + 37, 123_456_789_011, 10**7 + 19):
        n = (-(total + 1) // 2 * pow(10000, -1, total)) % total
        cases.append((n, total))
    df = spark.createDataFrame(cases, "n long, t long")
    got = [r.q for r in df.select(share_hundredths("n", "t").alias("q")).collect()]
    assert got == [(20000 * n + t) // (2 * t) for n, t in cases]
