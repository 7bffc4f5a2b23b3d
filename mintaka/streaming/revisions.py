"""A candle table that stays current while polls revise candles.

The newest candle of a poll is still forming, and closed candles are corrected
now and then, so the version to keep of a (symbol, minute) is the one from the
poll whose window ends last.  The table is stored in hours of candle time.  A
micro-batch reads the hours it touches, lets each candle's freshest version
win, and writes those hours anew; its commit marker names them.  The current
table is every hour as last committed.  Versions are compared by their polls
alone, so neither landing order nor batch size, restarts or replays matter, and
a late payload only adds candles that no fresher poll returned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mintaka.sources.candles import CANDLE_FIELDS, explode_candles, valid_payloads
from mintaka.streaming.candles import payload_stream
from mintaka.streaming.commits import CommitLog

#: Seconds of candle time that are rewritten together.
RANGE_S = 3600
#: What makes a version fresher, the first difference deciding.
FRESHNESS = ("requested_to", "received_at", "poll_id")
VERSION_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("ts", T.TimestampType())]
    + [T.StructField(f, T.DoubleType()) for f in CANDLE_FIELDS]
    + [T.StructField("requested_to", T.LongType()), T.StructField("received_at", T.TimestampType()), T.StructField("poll_id", T.LongType())]
)


def freshest_versions(candles: DataFrame) -> DataFrame:
    """One row per (symbol, ts): the version of the freshest poll, taken whole with its nulls.

    The maximum is a partial aggregate, so tasks hand on one row per candle.
    """
    version = F.struct(*FRESHNESS, *CANDLE_FIELDS)
    newest = candles.groupBy("symbol", "ts").agg(F.max(version).alias("version"))
    return newest.select("symbol", "ts", "version.*").select(VERSION_SCHEMA.names)


def current_candles(payloads: DataFrame) -> DataFrame:
    """The same table computed at once from all payloads."""
    return freshest_versions(explode_candles(valid_payloads(payloads), keep=FRESHNESS))


@dataclass
class CandleTable:
    """The stored hours of candles and the batch handler that keeps them current."""

    log: CommitLog

    def _hours(self, before: int | None = None) -> dict[int, str]:
        """The folder of each hour's latest committed version."""
        latest = {}
        for marker in self.log.markers(before):
            latest |= {hour: f"{marker['attempt']}/candles/hour={hour}" for hour in marker["ranges"].get("hours", ())}
        return latest

    def _read(self, folders: list[str]) -> DataFrame:
        spark = self.log.spark
        return spark.read.schema(VERSION_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], VERSION_SCHEMA)

    def current(self) -> DataFrame:
        """The whole table, one row per (symbol, ts)."""
        return self._read(list(self._hours().values()))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        attempt = self.log.new_attempt(batch_id)
        hour = F.floor(F.unix_seconds("ts") / RANGE_S).alias("hour")
        fresh = current_candles(batch).persist()
        try:
            # one number per hour of candle time: 8,760 a year
            hours = sorted(r["hour"] for r in fresh.select(hour).distinct().collect())
            if hours:
                stored = self._hours(before=batch_id)
                merged = freshest_versions(fresh.unionByName(self._read([stored[h] for h in hours if h in stored])))
                # rebalancing splits a large hour over several files and keeps small ones whole
                merged.select("*", hour).hint("rebalance", "hour").write.partitionBy("hour").parquet(f"{attempt}/candles")
        finally:
            fresh.unpersist()
        self.log.commit(batch_id, attempt, {"hours": hours})


def run_merge(
    spark: SparkSession, folder: str, out_root: str, glob: str = "*.parquet", files_per_batch: int | None = None
) -> CandleTable:
    """Merge every payload landed since the last run with this ``out_root``, then stop."""
    table = CandleTable(CommitLog(spark, f"{out_root}/tables"))
    query = (
        payload_stream(spark, folder, glob, files_per_batch)
        .writeStream.foreachBatch(table)
        .option("checkpointLocation", f"{out_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table
