"""The merged candle table doesn't depend on how payloads land."""

from __future__ import annotations

import os
import random
import shutil

import pytest

from conftest import table_dirs
from mintaka.streaming.commits import CommitLog
from mintaka.streaming.revisions import CandleTable, current_candles, run_merge
from oracle import compare_frames
from test_streaming import land_files


@pytest.mark.parametrize("seed, parts, per_batch", [(1, 5, 1), (2, 7, 3)])
def test_landing_order_batches_and_restarts_do_not_matter(spark, scratch_dir, seed, parts, per_batch):
    root = table_dirs()[0]
    staging, landing = (os.path.join(scratch_dir, x) for x in ("staging", "landing"))
    os.makedirs(staging), os.makedirs(landing)
    files = land_files(root, staging, parts)
    random.Random(seed).shuffle(files)
    for some in (files[:2], files[2:], files[:1]):
        for i, path in enumerate(some):  # the last round lands a file again under a new name
            to = os.path.join(landing, f"{len(os.listdir(landing))}-{os.path.basename(path)}")
            shutil.copy(path, to)
            os.utime(to, (10**9 + i, 10**9 + i))
        table = run_merge(spark, landing, os.path.join(scratch_dir, "out"), files_per_batch=per_batch)
    want = current_candles(spark.read.parquet(f"{root}/candle_payloads.parquet"))
    assert not compare_frames(table.current(), want)


def test_a_batch_cut_off_before_its_commit_is_done_again(spark, scratch_dir, monkeypatch):
    payloads = spark.read.parquet(f"{table_dirs()[0]}/candle_payloads.parquet")
    old, new = payloads.where("poll_id % 2 = 0"), payloads.where("poll_id % 2 = 1")
    table = CandleTable(CommitLog(spark, os.path.join(scratch_dir, "table")))
    table(old, 0)
    with monkeypatch.context() as broken:
        broken.setattr(CommitLog, "commit", lambda *_: (_ for _ in ()).throw(RuntimeError("executor lost")))
        with pytest.raises(RuntimeError):
            table(new, 1)
    assert not compare_frames(table.current(), current_candles(old))
    for _ in range(2):
        table(new, 1)
    table(new.limit(0), 2)
    assert not compare_frames(CandleTable(CommitLog(spark, os.path.join(scratch_dir, "table"))).current(), current_candles(payloads))


def test_a_stale_poll_never_wins(spark, scratch_dir):
    """Made-up polls: the fresher one lands first, and its nulls stay."""
    schema = "poll_id long, symbol string, requested_from long, requested_to long, received_at timestamp, status string, t array<long>, c array<double>, l array<double>, h array<double>, o array<double>, v array<double>"

    def poll(number, to, landed, minutes, value):
        values = [value] * len(minutes)
        return spark.sql(f"select timestamp_seconds({landed}) at").first()["at"], number, to, minutes, values

    rows = [(n, "ABC", to - 3600, to, at, "ok", m, *[v] * 5) for at, n, to, m, v in (poll(1, 7200, 7201, [3600, 3660], None), poll(2, 3700, 9000, [3540, 3600], 5.0))]
    table = CandleTable(CommitLog(spark, os.path.join(scratch_dir, "table")))
    for i, row in enumerate(rows):
        table(spark.createDataFrame([row], schema), i)
    found = {r["ts"].timestamp(): (r["poll_id"], r["c"]) for r in table.current().collect()}
    assert found == {3540.0: (2, 5.0), 3600.0: (1, None), 3660.0: (1, None)}
