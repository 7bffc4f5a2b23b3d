"""Candle operators on small hand-made payloads (all values made up for the tests)."""

from __future__ import annotations

import datetime

from conftest import table_dirs
from mintaka.functions.expressions import utc_date, utc_text
from mintaka.operators import candles as ops
from mintaka.plans import candles as jobs
from mintaka.sources.candles import PAYLOAD_SCHEMA, explode_candles, poll_headers, quarantine

T0 = 1_700_000_040  # a minute boundary


def at(seconds: float) -> datetime.datetime:
    return datetime.datetime.fromtimestamp(seconds, datetime.timezone.utc)


def sec(ts: datetime.datetime) -> float:
    """Epoch seconds of a collected timestamp (naive values are local time)."""
    return ts.timestamp()


def payload(poll_id, symbol, to, received, status="ok", t=None, c=None, v=None):
    t = t if t is not None else ([T0, T0 + 60] if status == "ok" else None)
    arr = (lambda base: [base + i for i in range(len(t))]) if t is not None else (lambda base: None)
    return (
        poll_id,
        symbol,
        to - 3600,
        to,
        at(received),
        status,
        t,
        c if c is not None else arr(10.0),
        arr(9.0),
        arr(11.0),
        arr(10.0),
        v if v is not None else arr(100.0),
    )


def frame(spark, rows):
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def test_first_version_wins_and_revisions_are_reported(spark):
    rows = [
        payload(1, "AAA", T0 + 60, T0 + 70, v=[100.0, 50.0]),
        payload(2, "AAA", T0 + 120, T0 + 130, v=[100.0, 80.0]),  # revises the newest candle
        payload(2, "AAA", T0 + 120, T0 + 130, v=[100.0, 80.0]),  # repeated delivery
        payload(3, "BBB", T0 + 60, T0 + 65),  # another symbol at the same times
        payload(4, "AAA", T0 + 180, T0 + 185, status="no_data"),
    ]
    df = frame(spark, rows)
    hist = {(r.symbol, sec(r.ts)): r for r in ops.candle_history(df).collect()}
    assert len(hist) == 4
    assert hist[("AAA", T0 + 60)].v == 50.0 and hist[("AAA", T0 + 60)].poll_id == 1
    once = df.dropDuplicates(["poll_id"])
    rev = ops.revisions(explode_candles(once)).collect()
    assert [(r.symbol, r.n_polls, r.n_versions, r.first_v, r.last_v) for r in rev] == [("AAA", 2, 2, 50.0, 80.0)]
    polls = poll_headers(df)
    novelty = {r.poll_id: (r.n_candles, r.n_new, r.n_revised) for r in ops.poll_novelty(polls, explode_candles(once), ops.candle_history(df)).collect()}
    assert novelty == {1: (2, 2, 0), 2: (2, 0, 1), 3: (2, 2, 0), 4: (0, 0, 0)}
    running = {r.poll_id: r for r in ops.poll_running_means(polls, ops.candle_history(df)).collect()}
    assert running[2].n_candles == 2 and running[2].v_ma == 75.0  # first versions only
    assert running[4].n_candles == 2  # a poll with nothing new still gives a row


def test_short_and_missing_arrays(spark):
    rows = [
        payload(1, "AAA", T0 + 60, T0 + 70, v=[1.0]),  # one element short
        payload(2, "BBB", T0 + 60, T0 + 70, c=None),
        payload(3, "CCC", T0 + 60, T0 + 70, t=[]),  # empty payload
    ]
    df = frame(spark, rows)
    cand = {(r.symbol, sec(r.ts)): r for r in explode_candles(df).collect()}
    assert cand[("AAA", T0 + 60)].v is None
    assert ("CCC", T0) not in cand
    reasons = {r.poll_id: r.reason for r in quarantine(df).collect()}
    assert reasons == {1: "unequal_length"}


def test_utc_text_ignores_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(T0 + 86399,)], "s long").selectExpr("timestamp_seconds(s) AS ts")
        row = df.select(utc_text("ts").alias("txt"), utc_date("ts").alias("d")).first()
        want = datetime.datetime.fromtimestamp(T0 + 86399, datetime.timezone.utc)
        assert row.txt == want.strftime("%Y-%m-%d %H:%M:%S")
        assert row.d == want.date()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_sliding_windows_cover_each_candle_twelve_times(spark):
    df = frame(spark, [payload(1, "AAA", T0 + 60, T0 + 70, t=[T0])])
    wins = ops.sliding_means(ops.candle_history(df)).collect()
    assert len(wins) == 12
    assert all(sec(w.window_start) <= T0 < sec(w.window_end) for w in wins)


def test_edge_candles_rank_by_time(spark):
    t = [T0 + 60 * i for i in range(15)]
    df = frame(spark, [payload(1, "AAA", T0 + 900, T0 + 905, t=t)])
    first = ops.edge_candles(explode_candles(df), 10, latest=False).collect()
    last = ops.edge_candles(explode_candles(df), 10, latest=True).collect()
    assert sorted(r.rank for r in first) == list(range(1, 11))
    assert min(sec(r.ts) for r in first) == T0
    assert {r.rank for r in last if sec(r.ts) == t[-1]} == {1}


def test_previews_come_in_order_of_time(spark):
    root = table_dirs()[0]
    for job in (jobs.first_candles, jobs.last_candles):
        rows = [(r["symbol"], r["ts"]) for r in job(spark, root).collect()]
        assert rows == sorted(rows) and len(rows) > 10
