"""Batch jobs over landed candle payloads.

Each function takes a session and the folder holding ``candle_payloads`` and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintaka.functions.expressions import utc_text
from mintaka.operators import candles as ops
from mintaka.operators import volumes
from mintaka.session import stored, tune
from mintaka.sources.candles import CANDLE_FIELDS, explode_candles, has_candles, poll_headers, quarantine
from mintaka.sources.tables import read_table
from mintaka.streaming.revisions import current_candles

LATENESS_LIMIT_S = 65 * 60


def payloads(spark: SparkSession, root: str) -> DataFrame:
    tune(spark)
    return read_table(spark, root, "candle_payloads")


def distinct_polls(spark: SparkSession, root: str) -> DataFrame:
    """Payloads that carry candles, each poll once.

    A repeated delivery is an identical payload row, so it is dropped before
    any explode: the shuffle moves one row per payload, not one per candle.
    """
    return payloads(spark, root).filter(has_candles()).dropDuplicates(["poll_id"])


def candles_explode(spark: SparkSession, root: str) -> DataFrame:
    """Every candle of every distinct poll, without de-duplication across polls."""
    return explode_candles(distinct_polls(spark, root)).select(
        "poll_id", "symbol", "ts", *CANDLE_FIELDS, "received_at"
    )


def payload_validation(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine report: payloads that cannot yield complete candles."""
    return quarantine(payloads(spark, root))


def candles_distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Whole-row distinct candles; every revised version stays."""
    return ops.distinct_versions(explode_candles(payloads(spark, root), keep=()))


def candle_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Candles that were revised between polls, with first and last versions."""
    return ops.revisions(explode_candles(distinct_polls(spark, root)))


def candle_time_text(spark: SparkSession, root: str) -> DataFrame:
    """First-version candles with their start time as UTC text."""
    hist = ops.candle_history(payloads(spark, root), extra=())
    return hist.select("symbol", "ts", utc_text("ts").alias("ts_text"), "c")


def first_candles(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Each symbol's ten earliest distinct candles, as the poller previews them."""
    cand = explode_candles(payloads(spark, root))
    return ops.edge_candles(cand, n, latest=False).orderBy("symbol", "ts")


def last_candles(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Each symbol's ten latest distinct candles, in ascending time order."""
    cand = explode_candles(payloads(spark, root))
    return ops.edge_candles(cand, n, latest=True).orderBy("symbol", "ts")


def candle_means_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Means of each value per symbol and UTC day over first-version candles."""
    return ops.means_by_symbol_day(ops.candle_history(payloads(spark, root), extra=()))


def candle_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily OHLCV bar per symbol and UTC day, rolled up from minute candles."""
    bars = ops.daily_bars(ops.candle_history(payloads(spark, root), extra=()))
    return bars.select("symbol", "day", "open", "high", "low", "close", "volume", "n_candles")


def candle_sliding_means(spark: SparkSession, root: str) -> DataFrame:
    """One-hour moving averages sliding every five minutes."""
    return ops.sliding_means(ops.candle_history(payloads(spark, root), extra=()))


def candle_stream_means_batch(spark: SparkSession, root: str) -> DataFrame:
    """Final running means per symbol over all first-version candles."""
    return ops.means_by_symbol(ops.candle_history(payloads(spark, root), extra=()))


def poll_running_means(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative means per poll of every candle its symbol has seen so far."""
    p = payloads(spark, root)
    return ops.poll_running_means(poll_headers(p), ops.candle_history(p))


def poll_new_candles(spark: SparkSession, root: str) -> DataFrame:
    """How many of each poll's candles were new, unchanged repeats or revisions."""
    cand = explode_candles(distinct_polls(spark, root))
    return ops.poll_novelty(poll_headers(payloads(spark, root)), cand, ops.first_versions(cand))


def candle_late_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payloads that landed more than 65 minutes after their window ended."""
    lateness = (F.unix_micros("received_at") - F.col("requested_to") * 1_000_000) / F.lit(1e6)
    # copies of a payload are identical, so the few late ones are picked before copies are dropped
    polls = poll_headers(payloads(spark, root).filter(lateness > LATENESS_LIMIT_S))
    return polls.select(
        "poll_id",
        "symbol",
        F.timestamp_seconds("requested_to").alias("requested_to"),
        "received_at",
        lateness.alias("lateness_s"),
    )


def candle_volume_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Closed candles whose volume a later poll corrected (not the forming candle's revisions)."""
    polls = distinct_polls(spark, root).withColumn("newest", F.timestamp_seconds(F.array_max("t")))
    return ops.volume_corrections(explode_candles(polls, keep=("poll_id", "received_at", "newest")))


def poll_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Polling sessions per symbol (a gap of more than ten minutes starts a new one)."""
    return ops.poll_sessions(poll_headers(payloads(spark, root)))


def volume_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Usual minute volume per symbol and day: median and 95th percentile of the last seven days."""
    current = current_candles(payloads(spark, root))
    sketches = stored(volumes.daily_sketches(current), "volume_sketches")
    return volumes.trailing_quantiles(sketches, days=7)


# Equivalent SQL (DuckDB dialect) over the same tables, used by the tests as an
# independent, brute-force statement of each result.

_CANDLES_CTE = """
WITH polls AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY received_at) AS copy_no
        FROM candle_payloads
    ) WHERE copy_no = 1
),
cand AS (
    SELECT poll_id, symbol, received_at AT TIME ZONE 'UTC' AS received_at,
           to_timestamp(t[i]) AT TIME ZONE 'UTC' AS ts,
           c[i] AS c, l[i] AS l, h[i] AS h, o[i] AS o, v[i] AS v
    FROM (SELECT *, unnest(range(1, len(t) + 1)) AS i FROM polls
          WHERE status = 'ok' AND t IS NOT NULL)
    WHERE t[i] IS NOT NULL
),
firsts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY received_at, poll_id) AS rn
        FROM cand
    ) WHERE rn = 1
)
"""

CANDLES_EXPLODE_SQL = _CANDLES_CTE + """
SELECT poll_id, symbol, ts, c, l, h, o, v, received_at FROM cand
"""

PAYLOAD_VALIDATION_SQL = """
SELECT DISTINCT poll_id, symbol,
    CASE WHEN status <> 'ok' THEN 'no_data'
         WHEN t IS NULL OR c IS NULL OR l IS NULL OR h IS NULL OR o IS NULL OR v IS NULL
              THEN 'missing_array'
         WHEN len(c) <> len(t) OR len(l) <> len(t) OR len(h) <> len(t)
              OR len(o) <> len(t) OR len(v) <> len(t) THEN 'unequal_length'
    END AS reason,
    CAST(len(t) AS INTEGER) AS n_candles
FROM candle_payloads
WHERE status <> 'ok'
   OR t IS NULL OR c IS NULL OR l IS NULL OR h IS NULL OR o IS NULL OR v IS NULL
   OR len(c) <> len(t) OR len(l) <> len(t) OR len(h) <> len(t) OR len(o) <> len(t) OR len(v) <> len(t)
"""

CANDLES_DISTINCT_ROWS_SQL = _CANDLES_CTE + """
SELECT DISTINCT symbol, ts, c, l, h, o, v FROM cand
"""

CANDLE_REVISIONS_SQL = _CANDLES_CTE + """
, versions AS (
    SELECT symbol, ts, count(*) AS n_versions FROM (SELECT DISTINCT symbol, ts, c, l, h, o, v FROM cand)
    GROUP BY symbol, ts
),
ordered AS (
    SELECT *,
        row_number() OVER (PARTITION BY symbol, ts ORDER BY received_at, poll_id) AS first_rn,
        row_number() OVER (PARTITION BY symbol, ts ORDER BY received_at DESC, poll_id DESC) AS last_rn,
        count(*) OVER (PARTITION BY symbol, ts) AS n_polls
    FROM cand
)
SELECT f.symbol, f.ts, f.n_polls, vv.n_versions,
       f.c AS first_c, f.v AS first_v, la.c AS last_c, la.v AS last_v
FROM ordered f
JOIN ordered la ON la.symbol = f.symbol AND la.ts = f.ts AND la.last_rn = 1
JOIN versions vv ON vv.symbol = f.symbol AND vv.ts = f.ts
WHERE f.first_rn = 1 AND vv.n_versions >= 2
"""

CANDLE_TIME_TEXT_SQL = _CANDLES_CTE + """
SELECT symbol, ts, strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_text, c FROM firsts
"""

FIRST_CANDLES_SQL = _CANDLES_CTE + """
SELECT symbol, CAST(rank AS INTEGER) AS rank, ts, c, l, h, o, v FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS rank FROM firsts
) WHERE rank <= 10
"""

LAST_CANDLES_SQL = _CANDLES_CTE + """
SELECT symbol, CAST(rank AS INTEGER) AS rank, ts, c, l, h, o, v FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS rank FROM firsts
) WHERE rank <= 10
"""

CANDLE_MEANS_BY_SYMBOL_SQL = _CANDLES_CTE + """
SELECT symbol, CAST(ts AS DATE) AS day, count(*) AS n_candles,
       avg(c) AS c_mean, avg(l) AS l_mean, avg(h) AS h_mean, avg(o) AS o_mean, avg(v) AS v_mean
FROM firsts GROUP BY ALL
"""

CANDLE_DAILY_BARS_SQL = _CANDLES_CTE + """
, dayed AS (SELECT *, CAST(ts AS DATE) AS day FROM firsts),
ends AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, day ORDER BY ts) AS a,
              row_number() OVER (PARTITION BY symbol, day ORDER BY ts DESC) AS z
    FROM dayed
)
SELECT symbol, day,
       max(CASE WHEN a = 1 THEN o END) AS open, max(h) AS high, min(l) AS low,
       max(CASE WHEN z = 1 THEN c END) AS close, sum(v) AS volume, count(*) AS n_candles
FROM ends GROUP BY symbol, day
"""

CANDLE_SLIDING_MEANS_SQL = _CANDLES_CTE + """
, starts AS (
    SELECT f.*, to_timestamp(s) AT TIME ZONE 'UTC' AS window_start
    FROM firsts f,
         (SELECT unnest(range(0, 12)) AS k) ks,
         LATERAL (SELECT (floor(epoch(f.ts) / 300) * 300 - ks.k * 300) AS s)
)
SELECT symbol, window_start, window_start + INTERVAL 60 MINUTE AS window_end, count(*) AS n_candles,
       avg(c) AS c_ma, avg(l) AS l_ma, avg(h) AS h_ma, avg(o) AS o_ma, avg(v) AS v_ma
FROM starts GROUP BY symbol, window_start
"""

CANDLE_STREAM_MEANS_SQL = _CANDLES_CTE + """
SELECT symbol, count(*) AS n_candles,
       avg(c) AS c_ma, avg(l) AS l_ma, avg(h) AS h_ma, avg(o) AS o_ma, avg(v) AS v_ma
FROM firsts GROUP BY symbol
"""

POLL_RUNNING_MEANS_SQL = _CANDLES_CTE + """
SELECT p.symbol, p.poll_id, to_timestamp(p.requested_to) AT TIME ZONE 'UTC' AS snapshot_at,
       count(f.ts) AS n_candles,
       avg(f.c) AS c_ma, avg(f.l) AS l_ma, avg(f.h) AS h_ma, avg(f.o) AS o_ma, avg(f.v) AS v_ma
FROM polls p
LEFT JOIN firsts f
  ON f.symbol = p.symbol
 AND (f.received_at < (p.received_at AT TIME ZONE 'UTC')
      OR (f.received_at = (p.received_at AT TIME ZONE 'UTC') AND f.poll_id <= p.poll_id))
GROUP BY p.poll_id, p.symbol, p.requested_to
"""

POLL_NEW_CANDLES_SQL = _CANDLES_CTE + """
SELECT p.poll_id, p.symbol, CAST(coalesce(len(p.t), 0) AS BIGINT) AS n_candles,
       CAST(count(*) FILTER (WHERE x.poll_id = f.poll_id) AS BIGINT) AS n_new,
       CAST(count(*) FILTER (WHERE x.poll_id <> f.poll_id AND (
            x.c IS DISTINCT FROM f.c OR x.l IS DISTINCT FROM f.l OR x.h IS DISTINCT FROM f.h
            OR x.o IS DISTINCT FROM f.o OR x.v IS DISTINCT FROM f.v)) AS BIGINT) AS n_revised
FROM polls p
LEFT JOIN cand x ON x.poll_id = p.poll_id
LEFT JOIN firsts f ON f.symbol = x.symbol AND f.ts = x.ts
GROUP BY p.poll_id, p.symbol, p.t
"""

CANDLE_LATE_PAYLOADS_SQL = """
SELECT DISTINCT poll_id, symbol, to_timestamp(requested_to) AT TIME ZONE 'UTC' AS requested_to,
       received_at AT TIME ZONE 'UTC' AS received_at,
       (epoch_us(received_at) - requested_to * 1000000::BIGINT) / 1e6 AS lateness_s
FROM candle_payloads
WHERE epoch_us(received_at) - requested_to * 1000000::BIGINT > 3900000000::BIGINT
"""

CANDLE_VOLUME_CORRECTIONS_SQL = _CANDLES_CTE + """
, newest AS (SELECT poll_id, to_timestamp(list_max(t)) AT TIME ZONE 'UTC' AS newest FROM polls),
ranked AS (
    SELECT c.*, row_number() OVER (PARTITION BY symbol, ts ORDER BY received_at, poll_id) AS a,
                row_number() OVER (PARTITION BY symbol, ts ORDER BY received_at DESC, poll_id DESC) AS z
    FROM cand c
),
closed AS (
    SELECT f.symbol, f.ts, f.poll_id AS first_poll_id, f.v AS first_v, l.v AS last_v
    FROM ranked f JOIN ranked l ON l.symbol = f.symbol AND l.ts = f.ts AND l.z = 1
    JOIN newest n ON n.poll_id = f.poll_id
    WHERE f.a = 1 AND f.ts < n.newest
)
SELECT k.symbol, k.ts, k.first_poll_id, k.first_v, k.last_v, count(*) AS n_corrections,
       k.last_v - k.first_v AS volume_change
FROM closed k JOIN cand c ON c.symbol = k.symbol AND c.ts = k.ts
WHERE c.poll_id <> k.first_poll_id AND c.v IS DISTINCT FROM k.first_v
GROUP BY ALL
"""

POLL_SESSIONS_SQL = """
WITH polls AS (
    SELECT DISTINCT poll_id, symbol, requested_to, status, coalesce(len(t), 0) AS n_candles FROM candle_payloads
),
gaps AS (
    SELECT *, requested_to - lag(requested_to) OVER (PARTITION BY symbol ORDER BY requested_to, poll_id) AS gap
    FROM polls
),
numbered AS (
    SELECT *, sum(CASE WHEN gap IS NULL OR gap > 600 THEN 1 ELSE 0 END)
              OVER (PARTITION BY symbol ORDER BY requested_to, poll_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM gaps
)
SELECT symbol, CAST(session_no AS INTEGER) AS session_no,
       to_timestamp(min(requested_to)) AT TIME ZONE 'UTC' AS first_window_end,
       to_timestamp(max(requested_to)) AT TIME ZONE 'UTC' AS last_window_end,
       count(*) AS n_polls, count(*) FILTER (WHERE status = 'ok') AS n_ok,
       CAST(sum(n_candles) AS BIGINT) AS n_candles
FROM numbered GROUP BY symbol, session_no
"""
