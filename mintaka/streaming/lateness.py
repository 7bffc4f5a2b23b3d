"""Watching a running candle stream: how many payloads land, and how many land late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintaka.streaming.candles import LATENESS_LIMIT_S, payload_stream

#: Length of the landing intervals that are counted, in seconds: the usual polling rate.
INTERVAL_S = 300
NOTES = "poll_id bigint, received_at timestamp, late boolean"


def note_landings(
    spark: SparkSession, folder: str, out_root: str, glob: str = "*.parquet", files_per_batch: int | None = None
) -> str:
    """Note every payload that landed since the last run; returns the folder of notes.

    Spark's file sink writes each micro-batch once, also after a restart, and
    readers see whole batches while the stream runs.
    """
    late = F.unix_micros("received_at") > (F.col("requested_to") + LATENESS_LIMIT_S) * 1_000_000
    notes = f"{out_root}/landings"
    query = (
        payload_stream(spark, folder, glob, files_per_batch)
        .select("poll_id", "received_at", late.alias("late"))
        .writeStream.format("parquet")
        .option("path", notes)
        .option("checkpointLocation", f"{out_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return notes


def late_report(spark: SparkSession, notes: str) -> DataFrame:
    """``batch_start, n_payloads, n_late`` per landing interval; repeated deliveries count once."""
    landed = spark.read.schema(NOTES).parquet(notes).dropDuplicates(["poll_id"])
    start = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / INTERVAL_S) * INTERVAL_S)
    return landed.groupBy(start.alias("batch_start")).agg(
        F.count(F.lit(1)).alias("n_payloads"), F.count_if("late").alias("n_late")
    )
