"""Outage alerts come once, during the outage, and don't depend on batches."""

from __future__ import annotations

import os

import pytest

from conftest import table_dirs
from mintaka.plans.streams import POLL_OUTAGE_ALERTS_SQL
from mintaka.streaming.commits import CommitLog
from mintaka.streaming.outages import OutageWatch, outages, run_watch
from oracle import compare
from test_streaming import land_files


@pytest.mark.parametrize("backwards", [False, True])
def test_batches_and_restarts(spark, scratch_dir, backwards):
    root = table_dirs()[0]
    landing, staging = (os.path.join(scratch_dir, x) for x in ("landing", "staging"))
    os.makedirs(landing), os.makedirs(staging)
    files = land_files(root, staging, 4)[:: -1 if backwards else 1]
    for some in (files[:2], files[2:], []):
        for path in some:
            os.link(path, os.path.join(landing, os.path.basename(path)))
        watch = run_watch(spark, landing, os.path.join(scratch_dir, "out"), files_per_batch=1)
    assert not compare(outages(watch.spans()), POLL_OUTAGE_ALERTS_SQL, root)
    raised = watch.alerts()
    assert raised.count() == raised.select("symbol", "last_received_at").distinct().count()
    assert outages(watch.spans()).join(raised, ["symbol", "last_received_at"], "left_anti").count() == 0


def test_the_alert_comes_while_the_symbol_is_out(spark, scratch_dir):
    """Made-up landings, in minutes: B goes on while A is out from 5 to 40."""
    watch = OutageWatch(CommitLog(spark, scratch_dir))
    for i, batch in enumerate([[("A", 0), ("A", 5), ("B", 5)], [("B", 20)], [("B", 21)], [("B", 36)], [("A", 40), ("A", 40)]]):
        watch(spark.createDataFrame(batch, "symbol string, m long").selectExpr("symbol", "timestamp_seconds(60 * m) received_at"), i)
        found = [(r["symbol"], r["last_received_at"].timestamp() / 60, r["raised_at"].timestamp() / 60) for r in watch.alerts().collect()]
        assert found == ([] if i < 2 else [("A", 5, 21)])
    (row,) = outages(watch.spans()).collect()
    assert row["resumed_at"].timestamp() == 40 * 60
