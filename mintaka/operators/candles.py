"""Candle history: first versions, revisions, rollups and running means.

Polls overlap by most of an hour, so the same (symbol, minute) arrives many
times and the newest candle of a poll is revised later.  The *first version*
of a candle is the one from the poll that landed earliest (ties: smaller
poll_id).  Every operator keys its shuffle on (symbol, ts) or finer before it
aggregates per symbol, so a symbol with a large share of the rows never lands
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintaka.functions.expressions import utc_date
from mintaka.operators.frames import shift_by_bucket
from mintaka.operators.scan import running_totals
from mintaka.sources.candles import CANDLE_FIELDS, explode_candles

LANDING_ORDER = ("received_at", "poll_id")
FIVE_MINUTES = 300
ONE_HOUR = 3600


def _landing_key() -> Column:
    return F.struct(*[F.col(c) for c in LANDING_ORDER])


def first_versions(candles: DataFrame, extra: tuple[str, ...] = ("poll_id", "received_at")) -> DataFrame:
    """One row per (symbol, ts) holding the earliest-landed version.

    ``min_by`` is a declarative aggregate, so each task pre-reduces its rows
    before the shuffle on (symbol, ts).
    """
    payload = F.struct(*CANDLE_FIELDS, *extra)
    return (
        candles.groupBy("symbol", "ts")
        .agg(F.min_by(payload, _landing_key()).alias("fv"))
        .select("symbol", "ts", *[F.col(f"fv.{c}").alias(c) for c in CANDLE_FIELDS + tuple(extra)])
    )


def candle_history(payloads: DataFrame, extra: tuple[str, ...] = ("poll_id", "received_at")) -> DataFrame:
    """First version of every (symbol, ts) across all payloads.

    ``extra`` lists payload columns kept with each version; rollups that do
    not need the poll pass ``()`` so the shuffle carries only the values.
    """
    keep = tuple(dict.fromkeys(("poll_id", "received_at") + tuple(extra)))
    return first_versions(explode_candles(payloads, keep=keep), extra=tuple(extra))


def distinct_versions(candles: DataFrame) -> DataFrame:
    """Whole-row distinct candles: identical repeats collapse, revisions stay."""
    return candles.select("symbol", "ts", *CANDLE_FIELDS).distinct()


def revisions(candles: DataFrame) -> DataFrame:
    """Candles with two or more distinct versions, with first and last values.

    ``candles`` must come from distinct polls (repeated deliveries dropped),
    so the polls holding a candle are simply its rows; the only distinct
    count left is the versions', which Spark plans without expanding rows.
    """
    version = F.struct(*CANDLE_FIELDS)
    fl = F.struct("c", "v")
    return (
        candles.groupBy("symbol", "ts")
        .agg(
            F.count("*").alias("n_polls"),
            F.count_distinct(version).alias("n_versions"),
            F.min_by(fl, _landing_key()).alias("first"),
            F.max_by(fl, _landing_key()).alias("last"),
        )
        .filter(F.col("n_versions") >= 2)
        .select(
            "symbol",
            "ts",
            "n_polls",
            "n_versions",
            F.col("first.c").alias("first_c"),
            F.col("first.v").alias("first_v"),
            F.col("last.c").alias("last_c"),
            F.col("last.v").alias("last_v"),
        )
    )


def _means(prefix_sum: str, prefix_cnt: str, suffix: str) -> list[Column]:
    return [
        F.try_divide(F.col(f"{prefix_sum}{f}"), F.col(f"{prefix_cnt}{f}")).alias(f"{f}{suffix}")
        for f in CANDLE_FIELDS
    ]


def _sums_and_counts() -> list[Column]:
    return [F.sum(f).alias(f"s_{f}") for f in CANDLE_FIELDS] + [
        F.count(f).alias(f"n_{f}") for f in CANDLE_FIELDS
    ]


def means_by_symbol_day(history: DataFrame) -> DataFrame:
    """Means of close, low, high, open and volume per symbol and UTC day."""
    return history.groupBy("symbol", utc_date("ts").alias("day")).agg(
        F.count("*").alias("n_candles"), *[F.avg(f).alias(f"{f}_mean") for f in CANDLE_FIELDS]
    )


def means_by_symbol(history: DataFrame) -> DataFrame:
    """Means of every candle of each symbol (the final running-mean state)."""
    return history.groupBy("symbol").agg(
        F.count("*").alias("n_candles"), *[F.avg(f).alias(f"{f}_ma") for f in CANDLE_FIELDS]
    )


def daily_bars(history: DataFrame) -> DataFrame:
    """Daily open-high-low-close-volume bar per symbol and UTC day."""
    return history.groupBy("symbol", utc_date("ts").alias("day")).agg(
        F.min_by("o", "ts").alias("open"),
        F.max("h").alias("high"),
        F.min("l").alias("low"),
        F.max_by("c", "ts").alias("close"),
        F.sum("v").alias("volume"),
        F.count("*").alias("n_candles"),
    )


def sliding_means(history: DataFrame, length_s: int = ONE_HOUR, slide_s: int = FIVE_MINUTES) -> DataFrame:
    """Moving averages over windows ``[start, start + length)``, start every ``slide``.

    Candles are first summed per (symbol, slide slot); each slot then feeds
    the ``length / slide`` windows that cover it, so the fan-out is applied to
    partial sums rather than to raw candles.
    """
    if length_s % slide_s:
        raise ValueError("window length must be a multiple of the slide")
    per_window = length_s // slide_s
    slot = (F.floor(F.unix_seconds("ts") / slide_s) * slide_s).alias("slot")
    slots = history.groupBy("symbol", slot).agg(F.count("*").alias("n"), *_sums_and_counts())
    fanned = slots.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(per_window - 1))).alias("k")
    ).withColumn("start", F.col("slot") - F.col("k") * slide_s)
    sums = fanned.groupBy("symbol", "start").agg(
        F.sum("n").alias("n_candles"),
        *[F.sum(f"s_{f}").alias(f"s_{f}") for f in CANDLE_FIELDS],
        *[F.sum(f"n_{f}").alias(f"n_{f}") for f in CANDLE_FIELDS],
    )
    return sums.select(
        "symbol",
        F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + length_s).alias("window_end"),
        "n_candles",
        *_means("s_", "n_", "_ma"),
    )


def poll_running_means(polls: DataFrame, history: DataFrame) -> DataFrame:
    """Cumulative means of every candle a symbol's polls have returned so far.

    A candle enters the seen set at the poll holding its first version, which
    is the earliest poll (by landing order) that returned it.  So each poll's
    new candles are summed, and the sums are accumulated along the symbol's
    polls with :func:`running_totals`, bucketed by landing hour.
    """
    new = history.groupBy("poll_id").agg(F.count("*").alias("n_new"), *_sums_and_counts())
    value_cols = ["n_new"] + [f"s_{f}" for f in CANDLE_FIELDS] + [f"n_{f}" for f in CANDLE_FIELDS]
    per_poll = (
        polls.select("poll_id", "symbol", "requested_to", "received_at")
        .join(new, "poll_id", "left")
        .na.fill(0, subset=value_cols)
        .withColumn("hour", F.floor(F.unix_micros("received_at") / (ONE_HOUR * 1_000_000)))
    )
    cum = running_totals(
        per_poll, keys=["symbol"], order=list(LANDING_ORDER), bucket="hour", values=value_cols
    )
    return cum.select(
        "symbol",
        "poll_id",
        F.timestamp_seconds("requested_to").alias("snapshot_at"),
        F.col("n_new_cum").alias("n_candles"),
        *[
            F.try_divide(F.col(f"s_{f}_cum"), F.col(f"n_{f}_cum")).alias(f"{f}_ma")
            for f in CANDLE_FIELDS
        ],
    )


def poll_novelty(polls: DataFrame, candles: DataFrame, history: DataFrame) -> DataFrame:
    """Per poll: candles returned, new ones, and revisions of a stored candle.

    ``candles`` must come from distinct polls (repeated deliveries dropped).
    """
    first = history.select(
        "symbol", "ts", F.col("poll_id").alias("first_poll"), *[F.col(f).alias(f"f_{f}") for f in CANDLE_FIELDS]
    )
    same = F.lit(True)
    for f in CANDLE_FIELDS:
        same = same & F.col(f).eqNullSafe(F.col(f"f_{f}"))
    flagged = (
        candles.select("poll_id", "symbol", "ts", *CANDLE_FIELDS)
        .join(first, ["symbol", "ts"])
        .groupBy("poll_id")
        .agg(
            F.count_if(F.col("poll_id") == F.col("first_poll")).alias("n_new"),
            F.count_if((F.col("poll_id") != F.col("first_poll")) & ~same).alias("n_revised"),
        )
    )
    return (
        polls.select("poll_id", "symbol", "n_candles")
        .join(flagged, "poll_id", "left")
        .select(
            "poll_id",
            "symbol",
            "n_candles",
            F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"),
            F.coalesce("n_revised", F.lit(0)).cast("bigint").alias("n_revised"),
        )
    )


def edge_candles(history_or_candles: DataFrame, n: int, latest: bool) -> DataFrame:
    """The ``n`` earliest (or latest) distinct candles of each symbol.

    Copies of a candle are reduced to its first version first, spread over
    (symbol, ts).  The rank filter is then planned as a group limit, so every
    task hands on at most ``n`` candles per symbol.
    """
    order = F.col("ts").desc() if latest else F.col("ts").asc()
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(order))
    firsts = first_versions(history_or_candles, extra=())
    ranked = firsts.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= n)
    return ranked.select("symbol", "rank", "ts", *CANDLE_FIELDS)


def volume_corrections(candles: DataFrame) -> DataFrame:
    """Closed candles whose volume a later poll reported differently.

    ``candles`` must come from distinct polls and carry ``newest``, the
    latest start time of the candle's poll.  A candle is closed in its first
    poll when it is not that poll's newest (still forming) candle; a
    correction is any later poll whose volume differs from the first one.
    """
    key = _landing_key()
    first = candles.groupBy("symbol", "ts").agg(
        F.min_by(F.struct("poll_id", "v", "newest"), key).alias("f"),
        F.max_by(F.col("v"), key).alias("last_v"),
    )
    closed = first.filter(F.col("ts") < F.col("f.newest")).select(
        "symbol",
        "ts",
        F.col("f.poll_id").alias("first_poll_id"),
        F.col("f.v").alias("first_v"),
        "last_v",
    )
    changed = (
        candles.join(closed, ["symbol", "ts"])
        .filter((F.col("poll_id") != F.col("first_poll_id")) & ~F.col("v").eqNullSafe(F.col("first_v")))
        .groupBy("symbol", "ts")
        .agg(F.count("*").alias("n_corrections"))
    )
    return closed.join(changed, ["symbol", "ts"]).select(
        "symbol",
        "ts",
        "first_poll_id",
        "first_v",
        "last_v",
        "n_corrections",
        (F.col("last_v") - F.col("first_v")).alias("volume_change"),
    )


def poll_sessions(polls: DataFrame, max_gap_s: int = 600) -> DataFrame:
    """Polling sessions per symbol: runs of polls whose windows follow each other closely.

    Polls of a symbol are ordered by window end (then poll_id); a session
    starts at a symbol's first poll and wherever the window end moved on by
    more than ``max_gap_s``.  Both the previous-poll lookup and the session
    numbering are bucketed by day, so a busy symbol is spread over many tasks.
    """
    day = F.floor(F.col("requested_to") / 86400)
    ordered = polls.withColumn("__ord", F.struct("requested_to", "poll_id"))
    prev = shift_by_bucket(ordered, "requested_to", ["symbol"], "__ord", day, 1, "__prev_to")
    flagged = prev.withColumn(
        "__start",
        F.when(
            F.col("__prev_to").isNull() | (F.col("requested_to") - F.col("__prev_to") > max_gap_s), F.lit(1)
        ).otherwise(F.lit(0)),
    ).withColumn("__day", day)
    numbered = running_totals(
        flagged, keys=["symbol"], order=["requested_to", "poll_id"], bucket="__day", values=["__start"]
    )
    return numbered.groupBy("symbol", F.col("__start_cum").cast("int").alias("session_no")).agg(
        F.timestamp_seconds(F.min("requested_to")).alias("first_window_end"),
        F.timestamp_seconds(F.max("requested_to")).alias("last_window_end"),
        F.count("*").alias("n_polls"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.sum("n_candles").cast("bigint").alias("n_candles"),
    )
