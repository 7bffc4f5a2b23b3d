"""Streams equal their batch twins, also across a restart and a replay."""

from __future__ import annotations

import datetime
import glob
import math
import os
import tempfile
import time

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from conftest import table_dirs
from mintaka.operators.scan import running_totals
from mintaka.plans import candles as batch
from mintaka.sources.candles import PAYLOAD_SCHEMA, explode_candles
from mintaka.streaming import candles as S
from oracle import compare_frames


def land_files(root: str, folder: str, parts: int) -> list[str]:
    """Split the payload table into files in landing order, oldest first."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    table = con.sql(
        f"SELECT * FROM read_parquet('{root}/candle_payloads.parquet') ORDER BY received_at, poll_id"
    ).to_arrow_table()

    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"landed-{i:03d}.parquet")
        pq.write_table(chunk, path)
        t = time.time() - 1000 + i
        os.utime(path, (t, t))
        paths.append(path)
    return paths


def land_rows(spark, folder: str, *batches: list[dict]) -> None:
    """Land made-up payloads, one file per batch, oldest first; fields left out are null."""
    for i, rows in enumerate(batches):
        staged = tempfile.mkdtemp(prefix="mintaka-test-landing-")
        values = [tuple(r.get(name) for name in PAYLOAD_SCHEMA.names) for r in rows]
        spark.createDataFrame(values, PAYLOAD_SCHEMA).coalesce(1).write.mode("append").parquet(staged)
        path = os.path.join(folder, f"landed-{i:03d}.parquet")
        os.link(glob.glob(f"{staged}/*.parquet")[0], path)
        t = time.time() - 1000 + i
        os.utime(path, (t, t))


def poll(poll_id: int, minute: int, t: list | None = None, c: list | None = None, **fields) -> dict:
    """A made-up payload of symbol A that ends and lands at a minute of 1970-01-01."""
    row = {"poll_id": poll_id, "symbol": "A", "status": "ok", "requested_from": 60 * minute - 3600}
    row |= {"requested_to": 60 * minute, "received_at": datetime.datetime.fromtimestamp(60 * minute, datetime.UTC)}
    return row | {"t": t, **{f: c for f in "clhov"}} | fields


def test_snapshots_of_repeated_empty_and_null_polls(spark, scratch_dir):
    first = poll(1, 60, [60, 120], [1.0, None])
    land_rows(
        spark,
        scratch_dir,
        [first, first, poll(2, 65, status="no_data"), poll(3, 65, [60], [float("nan")], symbol="B")],
        [first, poll(4, 70, [120, 180], [5.0, 4.0]), poll(5, 70, [], [], symbol="C"), poll(6, 75, [120], symbol="B")],
    )
    log = S.run_ingest(spark, scratch_dir, f"{scratch_dir}/out", validate=False, files_per_batch=1)
    got = {r["poll_id"]: (r["symbol"], r["n_candles"], r["c_ma"]) for r in S.snapshots(log).collect()}
    assert S.snapshots(log).count() == 6
    assert {k: v for k, v in got.items() if v[0] == "A"} == {1: ("A", 2, 1.0), 2: ("A", 2, 1.0), 4: ("A", 3, 2.5)}
    assert got[3] == ("B", 1, 0.0) and got[5] == ("C", 0, None)
    assert got[6][:2] == ("B", 2) and math.isnan(got[6][2])
    means = {r["symbol"]: (r["n_candles"], r["c_ma"]) for r in S.symbol_means(log).collect()}
    assert means["A"] == (3, 2.5) and means["B"][0] == 2 and math.isnan(means["B"][1]) and "C" not in means


def test_snapshots_take_their_running_totals_from_one_stored_table(spark, scratch_dir, monkeypatch):
    """The totals read their rows twice, so the join of polls and sums must not be left to each reading."""
    sources = []

    def noting(df, **how):
        sources.append(df._jdf.queryExecution().withCachedData().collectLeaves().size())
        return running_totals(df, **how)

    monkeypatch.setattr(S, "running_totals", noting)
    land_rows(spark, scratch_dir, [poll(1, 60, [60, 120], [1.0, 2.0])])
    S.run_ingest(spark, scratch_dir, f"{scratch_dir}/out", aggregates=frozenset({"snapshots"}))
    assert sources == [1]


def land_odd_rows(spark, root: str) -> str:
    """Made-up payloads, repeated, late, revised, empty, incomplete and without a symbol, landed in
    three batches below ``root``, where the table ``candle_payloads`` holds them all; gives the folder."""
    first, late = poll(1, 60, [0, 60, 3540], [1.0, None, 2.0]), poll(4, 70, [120], [9.0])
    late["received_at"] += datetime.timedelta(minutes=66)
    batches = [
        [first, first, poll(2, 65, status="no_data"), poll(3, 65, [60, 120], [3.0, 4.0], symbol=None)],
        [first, poll(5, 200, [60, 8400, None], [7.0, 8.0, 9.0]), poll(6, 201, [8460, 8520], [1.0]), late, late],
        [poll(7, 400, [], []), poll(8, 400, [20400], [5.0], v=None), poll(9, 401, [20400, 20460], [6.0, 7.0])],
    ]
    folder = os.path.join(root, "landing")
    os.makedirs(folder)
    land_rows(spark, folder, *batches)
    land_rows(spark, root, [row for rows in batches for row in rows])
    os.rename(os.path.join(root, "landed-000.parquet"), os.path.join(root, "candle_payloads.parquet"))
    return folder


def test_candles_and_windows_of_odd_payloads_in_several_batches(spark, scratch_dir):
    from mintaka.plans.streams import CANDLE_INGEST_STREAM_SQL, CANDLE_STREAM_SLIDING_MEANS_SQL
    from oracle import compare

    folder = land_odd_rows(spark, scratch_dir)
    # An element without a start time is no candle.
    candles = f"SELECT * FROM ({CANDLE_INGEST_STREAM_SQL}) WHERE ts IS NOT NULL"
    windows = f"SELECT * FROM ({CANDLE_STREAM_SLIDING_MEANS_SQL}) WHERE window_start IS NOT NULL"

    log = S.run_ingest(spark, folder, f"{scratch_dir}/valid", files_per_batch=1, aggregates=frozenset())
    problems = compare(S.stored_candles(log).drop("received_at"), candles, scratch_dir)
    assert not problems, "\n".join(problems)
    reasons = sorted((r["poll_id"], r["reason"], r["n_candles"]) for r in S.set_aside(log, "quarantine").collect())
    assert reasons == [(2, "no_data", None), (6, "unequal_length", 2), (8, "missing_array", 1)]

    how = {"validate": False, "lateness_s": S.LATENESS_LIMIT_S, "aggregates": frozenset({"slots"})}
    log = S.run_ingest(spark, folder, f"{scratch_dir}/on_time", files_per_batch=1, **how)
    problems = compare(S.sliding_means_from_slots(log), windows, scratch_dir)
    assert not problems, "\n".join(problems)
    assert [(r["poll_id"], r["reason"], r["n_candles"]) for r in S.set_aside(log, "late").collect()] == [(4, "late", 1)]


def test_overlapping_polls_are_exploded_in_one_task(spark, scratch_dir, monkeypatch):
    places = []

    def noting(payloads):
        places.extend(payloads.select("poll_id", F.spark_partition_id().alias("place")).collect())
        return explode_candles(payloads)

    monkeypatch.setattr(S, "explode_candles", noting)
    polls = [poll(i, 60 + 5 * i, [60 * i, 60 * i + 60], [1.0, 2.0]) for i in range(12)]
    land_rows(spark, scratch_dir, polls + polls[:3])
    log = S.run_ingest(spark, scratch_dir, f"{scratch_dir}/out")
    assert {r["poll_id"] for r in places} == set(range(12)) and len({r["place"] for r in places}) == 1
    assert S.stored_candles(log).count() == 13 and log.read("polls", S.POLL_SCHEMA).count() == 12


def test_candles_are_written_without_storing_them_in_between(spark, scratch_dir, monkeypatch):
    """Only a stream that also sums its candles up reads them again."""
    stored, persist = [], DataFrame.persist

    def noting(df, *level):
        stored.append(df.columns)
        return persist(df, *level)

    monkeypatch.setattr(DataFrame, "persist", noting)
    land_rows(spark, scratch_dir, [poll(1, 60, [60, 120], [1.0, 2.0])])
    for aggregates, times in ((set(), 0), ({"totals"}, 1)):
        stored.clear()
        log = S.run_ingest(spark, scratch_dir, f"{scratch_dir}/{times}", aggregates=frozenset(aggregates))
        assert sum("ts" in columns for columns in stored) == times
        assert S.stored_candles(log).count() == 2
        assert log.markers()[0]["ranges"]["ts_micros"] == [60_000_000, 120_000_000]


def test_ingest_survives_restart_and_replay(spark, scratch_dir):
    root = table_dirs()[0]
    landing = os.path.join(scratch_dir, "landing")
    staging = os.path.join(scratch_dir, "staging")
    os.makedirs(landing)
    os.makedirs(staging)
    files = land_files(root, staging, 6)
    out = os.path.join(scratch_dir, "out")
    for f in files[:3]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    S.run_ingest(spark, landing, out, validate=True, files_per_batch=2)
    for f in files[3:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    log = S.run_ingest(spark, landing, out, validate=True, files_per_batch=2)
    committed = log.attempts()
    assert len(committed) == 4  # two batches per run of three files
    # a third run finds nothing new and changes nothing
    log = S.run_ingest(spark, landing, out, validate=True, files_per_batch=2)
    assert log.attempts() == committed

    from mintaka.operators.candles import first_versions
    from mintaka.sources.candles import explode_candles, valid_payloads

    payloads = spark.read.parquet(f"{root}/candle_payloads.parquet")
    want = first_versions(explode_candles(valid_payloads(payloads))).select(
        "symbol", "ts", "c", "l", "h", "o", "v", "poll_id"
    )
    got = S.stored_candles(log).select("symbol", "ts", "c", "l", "h", "o", "v", "poll_id")
    assert not compare_frames(got, want)

    snaps = S.snapshots(S.run_ingest(spark, landing, os.path.join(scratch_dir, "snap"), validate=False, files_per_batch=2))
    assert not compare_frames(snaps, batch.poll_running_means(spark, root))
    means = S.symbol_means(S.CommitLog(spark, os.path.join(scratch_dir, "snap", "tables")))
    assert not compare_frames(means, batch.candle_stream_means_batch(spark, root))


def test_state_store_dedup_in_several_batches(spark, scratch_dir):
    root = table_dirs()[0]
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    land_files(root, landing, 4)
    log, late_path = S.run_stateful_dedup(spark, landing, os.path.join(scratch_dir, "dedup"), files_per_batch=1)
    got = S.latest_updates(log)
    payloads = spark.read.parquet(f"{root}/candle_payloads.parquet")
    from mintaka.operators.candles import first_versions
    from mintaka.sources.candles import explode_candles

    on_time = payloads.filter(
        F.unix_micros("received_at") <= (F.col("requested_to") + S.LATENESS_LIMIT_S) * 1_000_000
    )
    want = first_versions(explode_candles(on_time), extra=()).select("symbol", "ts", "c", "l", "h", "o", "v")
    assert not compare_frames(got, want)
    late = S.read_late(spark, late_path)
    assert late.count() == batch.candle_late_payloads(spark, root).count()


def test_sliding_windows_are_emitted_once_final(spark, scratch_dir):
    from mintaka.plans.streams import CANDLE_STREAM_SLIDING_MEANS_SQL
    from oracle import compare

    root = table_dirs()[0]
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    land_files(root, landing, 5)
    log = S.run_ingest(
        spark,
        landing,
        os.path.join(scratch_dir, "sliding"),
        validate=False,
        lateness_s=S.LATENESS_LIMIT_S,
        files_per_batch=1,
        aggregates=frozenset({"slots"}),
    )
    final = log.read("final_windows", S.WINDOW_SCHEMA)
    assert final.count() > 0
    assert final.count() == final.select("symbol", "window_start").distinct().count()
    problems = compare(S.sliding_means_from_slots(log), CANDLE_STREAM_SLIDING_MEANS_SQL, root)
    assert not problems, "\n".join(problems)


def test_payload_table_as_a_folder_of_part_files(spark, scratch_dir):
    from mintaka.plans import streams

    root = table_dirs()[0]
    tables = os.path.join(scratch_dir, "tables")
    table = os.path.join(tables, "candle_payloads.parquet")
    os.makedirs(table)
    land_files(root, table, 3)
    assert streams.landing(spark, tables) == (table, "*.parquet")
    got = streams.candle_stream_means(spark, tables)
    assert not compare_frames(got, batch.candle_stream_means_batch(spark, root))


def test_commit_log_folders_and_manifests(spark, scratch_dir):
    from mintaka.streaming.commits import CommitLog

    root = os.path.join(scratch_dir, "log")
    log = CommitLog(spark, root, folder_size=3)
    for b in range(8):
        assert not log.is_committed(b)
        log.commit(b, f"attempt-{b}", {"x": (b, b)})
        assert log.is_committed(b)
    assert os.path.exists(os.path.join(root, "_commits", "000000.json"))
    assert os.path.exists(os.path.join(root, "_commits", "000001.json"))
    assert not os.path.exists(os.path.join(root, "_commits", "000002.json"))
    fresh = CommitLog(spark, root, folder_size=3)
    assert [m["attempt"] for m in fresh.markers()] == [f"attempt-{b}" for b in range(8)]
    assert [m["attempt"] for m in fresh.markers(before=4)] == [f"attempt-{b}" for b in range(4)]
    assert fresh.attempts(overlapping=("x", 5, 6)) == ["attempt-5", "attempt-6"]


def test_restart_with_small_marker_folders(spark, scratch_dir, monkeypatch):
    from mintaka.streaming.commits import CommitLog

    monkeypatch.setattr(CommitLog, "FOLDER_SIZE", 2)
    test_ingest_survives_restart_and_replay(spark, scratch_dir)


def test_a_torn_marker_neither_loses_nor_repeats_a_batch(spark, scratch_dir):
    """A crash while the marker is written leaves the batch open; the replay commits it once."""
    from mintaka import session
    from mintaka.streaming.commits import CommitLog

    root = os.path.join(scratch_dir, "log")
    log = CommitLog(spark, root)
    log.commit(0, "first", {})
    folder = os.path.join(root, "_commits", "000000")
    with open(os.path.join(folder, ".000000000001.torn"), "w") as f:
        f.write('{"att')  # made-up remains of an interrupted write
    fresh = CommitLog(spark, root)
    assert not fresh.is_committed(1) and [m["attempt"] for m in fresh.markers()] == ["first"]
    fresh.commit(1, "second", {})
    assert [m["attempt"] for m in CommitLog(spark, root).markers()] == ["first", "second"]
    path = os.path.join(scratch_dir, "pointer")
    for text in ("one", "two"):
        session.write_text_file(spark, path, text)
        assert session.read_text_file(spark, path) == text


def test_lateness_notes_survive_a_restart(spark, scratch_dir):
    from mintaka.plans.streams import CANDLE_STREAM_LATE_REPORT_SQL
    from mintaka.streaming import lateness
    from oracle import compare

    root = table_dirs()[0]
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    land_files(root, landing, 4)
    for _ in range(2):
        notes = lateness.note_landings(spark, landing, os.path.join(scratch_dir, "late"), files_per_batch=1)
    assert not compare(lateness.late_report(spark, notes), CANDLE_STREAM_LATE_REPORT_SQL, root)
