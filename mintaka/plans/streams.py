"""Streaming candle jobs, each run until it has caught up with the landed payloads.

The payload table's folder is the landing zone.  Checkpoints and sink tables
go to a new folder under the session's shared checkpoint folder; calling the
lower-level runners in :mod:`mintaka.streaming.candles` again with the same
folder resumes where the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mintaka.plans.candles import CANDLE_STREAM_MEANS_SQL as _MEANS_SQL
from mintaka.plans.candles import POLL_RUNNING_MEANS_SQL as _SNAPSHOT_SQL
from mintaka.session import is_directory, new_run_dir, tune
from mintaka.sources.candles import CANDLE_FIELDS
from mintaka.streaming import candles as S
from mintaka.streaming import lateness, outages, revisions

PAYLOAD_FILE = "candle_payloads.parquet"


def landing(spark: SparkSession, root: str) -> tuple[str, str]:
    """Folder and file pattern the stream watches for the payload table.

    The table is either one file in ``root`` or a folder of part files.
    """
    table = f"{root.rstrip('/')}/{PAYLOAD_FILE}"
    if is_directory(spark, table):
        return table, "*.parquet"
    return root, PAYLOAD_FILE


def candle_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Validated, first-version candle table built by the ingest stream."""
    tune(spark)
    folder, glob = landing(spark, root)
    log = S.run_ingest(
        spark, folder, new_run_dir(spark, "candle_ingest"), glob=glob, validate=True, aggregates=frozenset()
    )
    return S.stored_candles(log).select("symbol", "ts", *CANDLE_FIELDS, "poll_id")


def candle_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """First versions kept in Spark's state store, late payloads set aside."""
    tune(spark)
    folder, glob = landing(spark, root)
    log, _ = S.run_stateful_dedup(spark, folder, new_run_dir(spark, "candle_dedup"), glob=glob)
    return S.latest_updates(log)


def candle_stream_means(spark: SparkSession, root: str) -> DataFrame:
    """Final running means per symbol after all payloads."""
    tune(spark)
    folder, glob = landing(spark, root)
    log = S.run_ingest(
        spark,
        folder,
        new_run_dir(spark, "candle_means"),
        glob=glob,
        validate=False,
        aggregates=frozenset({"totals"}),
    )
    return S.symbol_means(log)


def candle_snapshot_stream(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot history: each poll's cumulative candle means."""
    tune(spark)
    folder, glob = landing(spark, root)
    log = S.run_ingest(
        spark,
        folder,
        new_run_dir(spark, "candle_snapshots"),
        glob=glob,
        validate=False,
        aggregates=frozenset({"snapshots"}),
    )
    return S.snapshots(log)


def candle_stream_sliding_means(spark: SparkSession, root: str) -> DataFrame:
    """One-hour moving averages every five minutes from payloads that were not late."""
    tune(spark)
    folder, glob = landing(spark, root)
    log = S.run_ingest(
        spark,
        folder,
        new_run_dir(spark, "candle_sliding"),
        glob=glob,
        validate=False,
        lateness_s=S.LATENESS_LIMIT_S,
        aggregates=frozenset({"slots"}),
    )
    return S.sliding_means_from_slots(log)


def candle_stream_late_report(spark: SparkSession, root: str) -> DataFrame:
    """Payloads per five minutes of landing time, and how many of them were too late."""
    tune(spark)
    folder, glob = landing(spark, root)
    return lateness.late_report(spark, lateness.note_landings(spark, folder, new_run_dir(spark, "candle_lateness"), glob))


def candle_revision_merge(spark: SparkSession, root: str) -> DataFrame:
    """The candle table kept current: every candle as the freshest poll returned it."""
    tune(spark)
    folder, glob = landing(spark, root)
    table = revisions.run_merge(spark, folder, new_run_dir(spark, "candle_revisions"), glob=glob)
    return table.current().select("symbol", "ts", *CANDLE_FIELDS, "poll_id")


def poll_outage_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every time a symbol's polls stopped for over 15 minutes, and when they resumed."""
    tune(spark)
    folder, glob = landing(spark, root)
    return outages.outages(outages.run_watch(spark, folder, new_run_dir(spark, "poll_outages"), glob=glob).spans())


# Equivalent SQL (DuckDB dialect): each stream's final table equals a batch
# statement over the whole payload table.

_STREAM_CTE = """
WITH polls AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY received_at) AS copy_no
        FROM candle_payloads
    ) WHERE copy_no = 1
),
valid AS (
    SELECT * FROM polls
    WHERE status = 'ok' AND t IS NOT NULL AND c IS NOT NULL AND l IS NOT NULL AND h IS NOT NULL
      AND o IS NOT NULL AND v IS NOT NULL AND len(c) = len(t) AND len(l) = len(t) AND len(h) = len(t)
      AND len(o) = len(t) AND len(v) = len(t)
),
on_time AS (
    SELECT * FROM polls WHERE epoch_us(received_at) <= (requested_to + 3900) * 1000000::BIGINT
),
explode_valid AS (
    SELECT poll_id, symbol, received_at AT TIME ZONE 'UTC' AS received_at,
           to_timestamp(t[i]) AT TIME ZONE 'UTC' AS ts,
           c[i] AS c, l[i] AS l, h[i] AS h, o[i] AS o, v[i] AS v
    FROM (SELECT *, unnest(range(1, len(t) + 1)) AS i FROM valid)
),
explode_on_time AS (
    SELECT poll_id, symbol, received_at AT TIME ZONE 'UTC' AS received_at,
           to_timestamp(t[i]) AT TIME ZONE 'UTC' AS ts,
           c[i] AS c, l[i] AS l, h[i] AS h, o[i] AS o, v[i] AS v
    FROM (SELECT *, unnest(range(1, len(t) + 1)) AS i FROM on_time WHERE status = 'ok' AND t IS NOT NULL)
),
first_valid AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY received_at, poll_id) AS rn
        FROM explode_valid) WHERE rn = 1
),
first_on_time AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY received_at, poll_id) AS rn
        FROM explode_on_time) WHERE rn = 1
)
"""

CANDLE_INGEST_STREAM_SQL = _STREAM_CTE + """
SELECT symbol, ts, c, l, h, o, v, poll_id FROM first_valid
"""

CANDLE_STREAM_DEDUP_SQL = _STREAM_CTE + """
SELECT symbol, ts, c, l, h, o, v FROM first_on_time
"""

CANDLE_STREAM_SLIDING_MEANS_SQL = _STREAM_CTE + """
, starts AS (
    SELECT f.*, to_timestamp(floor(epoch(f.ts) / 300) * 300 - ks.k * 300) AT TIME ZONE 'UTC' AS window_start
    FROM first_on_time f, (SELECT unnest(range(0, 12)) AS k) ks
)
SELECT symbol, window_start, count(*) AS n_candles,
       avg(c) AS c_ma, avg(l) AS l_ma, avg(h) AS h_ma, avg(o) AS o_ma, avg(v) AS v_ma
FROM starts GROUP BY symbol, window_start
"""

CANDLE_STREAM_LATE_REPORT_SQL = """
SELECT to_timestamp(epoch_us(received_at) // 300000000 * 300) AT TIME ZONE 'UTC' AS batch_start,
       count(DISTINCT poll_id) AS n_payloads,
       count(DISTINCT CASE WHEN epoch_us(received_at) > (requested_to + 3900) * 1000000::BIGINT THEN poll_id END) AS n_late
FROM candle_payloads GROUP BY 1
"""

CANDLE_REVISION_MERGE_SQL = _STREAM_CTE + """
SELECT symbol, ts, c, l, h, o, v, poll_id FROM (
    SELECT e.*, row_number() OVER (
        PARTITION BY e.symbol, e.ts ORDER BY p.requested_to DESC, p.received_at DESC, e.poll_id DESC) AS rn
    FROM explode_valid e JOIN polls p USING (poll_id)
) WHERE rn = 1
"""

POLL_OUTAGE_ALERTS_SQL = """
WITH landings AS (SELECT DISTINCT symbol, received_at AT TIME ZONE 'UTC' AS landed FROM candle_payloads),
following AS (SELECT *, lead(landed) OVER (PARTITION BY symbol ORDER BY landed) AS next, max(landed) OVER () AS now FROM landings)
SELECT symbol, landed AS last_received_at, next AS resumed_at FROM following
WHERE coalesce(next, now) - landed > INTERVAL 15 MINUTE
"""

# The running-mean stream and the snapshot stream end in the same state as the
# batch statements of all first-version candles.
CANDLE_STREAM_MEANS_SQL = _MEANS_SQL
CANDLE_SNAPSHOT_STREAM_SQL = _SNAPSHOT_SQL
