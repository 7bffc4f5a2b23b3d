"""Landed responses of a one-minute candle service.

A payload is one poll of one symbol: six parallel arrays (start time, close,
low, high, open, volume) for the last hour.  These helpers turn payloads into
typed candle rows and sort out the ones that cannot yield complete candles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mintaka.functions.expressions import epoch_to_timestamp

# Value arrays of a payload, in the order candles carry them.
CANDLE_FIELDS = ("c", "l", "h", "o", "v")

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("requested_from", T.LongType()),
        T.StructField("requested_to", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("t", T.ArrayType(T.LongType())),
    ]
    + [T.StructField(f, T.ArrayType(T.DoubleType())) for f in CANDLE_FIELDS]
)

CANDLE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
    + [T.StructField(f, T.DoubleType()) for f in CANDLE_FIELDS]
)


def has_candles() -> Column:
    """Payloads that carry candles: status ``ok`` and a start-time array."""
    return (F.col("status") == "ok") & F.col("t").isNotNull()


def explode_candles(payloads: DataFrame, keep: tuple[str, ...] = ("poll_id", "received_at")) -> DataFrame:
    """One row per element of ``t`` of every payload that has candles.

    Element ``i`` of each value array belongs to ``t[i]``; a missing array or
    element gives null.  ``keep`` lists payload columns carried along.  No
    de-duplication happens here.
    """
    exploded = payloads.filter(has_candles()).select(
        "symbol",
        *keep,
        *CANDLE_FIELDS,
        F.posexplode("t").alias("i", "t_sec"),
    )
    return exploded.filter(F.col("t_sec").isNotNull()).select(
        "symbol",
        epoch_to_timestamp("t_sec").alias("ts"),
        *[F.get(F.col(f), F.col("i")).alias(f) for f in CANDLE_FIELDS],
        *keep,
    )


def payload_problem() -> Column:
    """Why a payload cannot yield complete candles, or null when it can.

    The first that applies of ``no_data`` (status not ``ok``),
    ``missing_array`` (an array is null) and ``unequal_length``.  A null
    element inside an array is not a problem.
    """
    arrays = ("t",) + CANDLE_FIELDS
    any_missing = F.lit(False)
    for a in arrays:
        any_missing = any_missing | F.col(a).isNull()
    unequal = F.lit(False)
    for a in CANDLE_FIELDS:
        unequal = unequal | (F.size(a) != F.size("t"))
    return (
        F.when(F.col("status") != "ok", F.lit("no_data"))
        .when(any_missing, F.lit("missing_array"))
        .when(unequal, F.lit("unequal_length"))
    )


def quarantine(payloads: DataFrame) -> DataFrame:
    """Payloads that fail validation, one row per distinct poll, with the reason.

    The reason is computed per landed row first, so the de-duplication of
    repeated deliveries shuffles only four narrow columns, never the arrays.
    """
    return (
        payloads.select(
            "poll_id",
            "symbol",
            payload_problem().alias("reason"),
            F.when(F.col("t").isNotNull(), F.size("t")).cast("int").alias("n_candles"),
        )
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(["poll_id"])
    )


def valid_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads that pass validation (see :func:`payload_problem`)."""
    return payloads.filter(payload_problem().isNull())


def poll_headers(payloads: DataFrame) -> DataFrame:
    """One row per distinct poll with its window, landing time and size.

    Repeated deliveries carry the same poll_id and identical values, so the
    poll-level columns are projected before the de-duplication shuffle.
    """
    return payloads.select(
        "poll_id",
        "symbol",
        "requested_from",
        "requested_to",
        "received_at",
        "status",
        F.when(F.col("t").isNotNull(), F.size("t")).otherwise(0).cast("bigint").alias("n_candles"),
    ).dropDuplicates(["poll_id"])
