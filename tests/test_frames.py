"""Table-shaping operators on small hand-made frames."""

from __future__ import annotations

import datetime

from pyspark.sql import types as T

from mintaka.operators import frames as P
from mintaka.sources.csv import LATEST, read_csv_export, write_csv


def test_renames_casts_and_splits(spark):
    df = spark.createDataFrame([(1, "2.5"), (2, "x")], "a int, b string")
    assert P.rename_columns(df, ["x", "y"]).columns == ["x", "y"]
    schema = T.StructType([T.StructField("b", T.StringType()), T.StructField("src", T.StringType())])
    assert P.conform(df, schema, {"src": "poll"}).collect()[0].src == "poll"
    d = spark.createDataFrame(
        [(datetime.date(2023, 10, day),) for day in (8, 9, 10)], "d date"
    )
    train, rest = P.split_by_date(d, "d", datetime.date(2023, 10, 9))
    assert (train.count(), rest.count()) == (2, 1)
    assert P.rows_at(d, "d", [datetime.date(2023, 10, 10), datetime.date(2023, 1, 1)]).count() == 1


def test_fill_and_domain(spark):
    df = spark.createDataFrame([(None,), (1.0,), (float("nan"),), (11.0,)], "x double")
    assert sorted(r.x for r in P.fill_missing(df, ["x"]).collect()) == [-99999.0, -99999.0, 1.0, 11.0]
    assert [r.x for r in P.in_domain(df, "x", 0, 10).collect()] == [1.0]


def test_keyed_split_is_partition_independent(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    a, b = P.random_split(df, (0.7, 0.3), 100, key="k")
    assert a.count() + b.count() == 20000
    assert abs(a.count() / 20000 - 0.7) < 0.01
    a2, _ = P.random_split(df.repartition(13), (0.7, 0.3), 100, key="k")
    assert a.exceptAll(a2).count() == 0


def test_keyed_append_is_idempotent(spark):
    hist = spark.createDataFrame([("A", 1, 1.0)], "s string, t int, v double")
    batch = spark.createDataFrame([("A", 1, 2.0), ("A", 2, 3.0), ("A", 2, 3.0)], "s string, t int, v double")
    once = P.append_rows(hist, batch, ["s", "t"])
    assert sorted((r.t, r.v) for r in once.collect()) == [(1, 1.0), (2, 3.0), (2, 3.0)]
    twice = P.append_rows(once, batch, ["s", "t"])
    assert twice.count() == once.count()
    assert P.distinct_rows(batch).count() == 2


def test_joins_and_previews(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "d int, a string")
    b = spark.createDataFrame([(2, "q")], "d int, b string")
    joined = P.join_on([a, b], "d").orderBy("d").collect()
    assert [(r.d, r.b) for r in joined] == [(1, None), (2, "q")]
    ts = spark.createDataFrame([(i, float(i)) for i in range(30)], "t int, v double")
    assert [r.t for r in P.first_rows(ts, ["t"], 3).collect()] == [0, 1, 2]
    assert [r.t for r in P.last_rows(ts, ["t"], 3).collect()] == [27, 28, 29]
    assert [r.t for r in P.time_series(ts, "t", ["v"]).collect()][:2] == [0, 1]


def test_versioned_export_replaces_the_previous_one(spark, scratch_dir):
    first = spark.createDataFrame([("A", 1.0)], "k string, v double")
    second = spark.createDataFrame([("A", 2.0), ("B", 3.0)], "k string, v double")
    write_csv(first, scratch_dir, partition_by="k")
    write_csv(second, scratch_dir, partition_by="k")
    back = read_csv_export(spark, scratch_dir, "k", T.StructType([T.StructField("v", T.DoubleType())]))
    assert sorted((r.k, r.v) for r in back.collect()) == [("A", 2.0), ("B", 3.0)]
    with open(f"{scratch_dir}/{LATEST}") as f:
        assert f.read().strip().startswith(scratch_dir)


def test_bucketed_shift_crosses_bucket_edges(spark):
    rows = [("A", d, float(d)) for d in (1, 2, 5, 9, 10, 11, 30)] + [("B", 3, 100.0)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    from pyspark.sql import functions as F

    for width in (1, 2, 4, 100):
        prev = P.shift_by_bucket(df, "v", ["k"], "t", F.floor(F.col("t") / width), 1, "p")
        nxt = P.shift_by_bucket(df, "v", ["k"], "t", F.floor(F.col("t") / width), -1, "n")
        got_p = {(r.k, r.t): r.p for r in prev.collect()}
        got_n = {(r.k, r.t): r.n for r in nxt.collect()}
        a = [d for k, d, _ in rows if k == "A"]
        for i, d in enumerate(a):
            assert got_p[("A", d)] == (float(a[i - 1]) if i else None)
            assert got_n[("A", d)] == (float(a[i + 1]) if i + 1 < len(a) else None)
        assert got_p[("B", 3)] is None and got_n[("B", 3)] is None


def test_a_null_neighbour_stays_null(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("A", 1, 5.0), ("A", 2, None), ("A", 3, 7.0), ("A", 4, 8.0)], "k string, t int, v double")
    for width in (1, 2, 4, 100):
        for periods, want in ((1, [None, 5.0, None, 7.0]), (-1, [None, 7.0, 8.0, None])):
            got = P.shift_by_bucket(df, "v", ["k"], "t", F.floor(F.col("t") / width), periods, "p").orderBy("t").collect()
            assert [r.p for r in got] == want
            plain = df.withColumn("p", P.shift_column("v", ["k"], "t", periods)).orderBy("t").collect()
            assert [r.p for r in plain] == want
