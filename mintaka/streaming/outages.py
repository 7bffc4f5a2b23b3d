"""Alerts for symbols whose polls stop arriving.

Landings of a symbol that follow each other within the limit form a span.  A
micro-batch adds its landings to the stored spans, which join where they come
close enough; what lies between two spans is an outage, and so is the time
since a symbol's last span once any other payload has landed late enough.
Spans join to the same result in any order, so batch size and replays don't
matter.  Each batch appends the outages that no earlier batch has raised.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mintaka.streaming.candles import payload_stream
from mintaka.streaming.commits import CommitLog

#: A symbol is out once its last payload landed longer ago than this.
LIMIT_US = 15 * 60 * 1_000_000
SPAN_SCHEMA = "symbol string, first long, last long"
ALERT_SCHEMA = "symbol string, last_received_at timestamp, raised_at timestamp"


def spans(landings: DataFrame) -> DataFrame:
    """``symbol, first, last`` (microseconds) of the payloads that landed within the limit of each other.

    Landings in the same quarter of an hour always belong together, so tasks
    hand on at most 96 rows a day for each symbol.
    """
    at = F.unix_micros("received_at")
    quarters = landings.groupBy("symbol", F.floor(at / LIMIT_US)).agg(F.min(at).alias("first"), F.max(at).alias("last"))
    return joined(quarters.select("symbol", "first", "last"))


def joined(parts: DataFrame) -> DataFrame:
    """Join spans of a symbol that overlap or lie within the limit of each other."""
    order = Window.partitionBy("symbol").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first") - F.col("reached") <= LIMIT_US, 0).otherwise(1)
    numbered = parts.withColumn("reached", reached).withColumn("opens", opens).withColumn("span", F.sum("opens").over(order))
    return numbered.groupBy("symbol", "span").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("span")


def outages(found: DataFrame) -> DataFrame:
    """``symbol, last_received_at, resumed_at`` of every outage; ``resumed_at`` is null while it lasts."""
    following = F.lead("first").over(Window.partitionBy("symbol").orderBy("first"))
    now = found.agg(F.max("last").alias("now"))
    return (
        found.withColumn("next", following)
        .crossJoin(F.broadcast(now))
        .where(F.col("next").isNotNull() | (F.col("now") - F.col("last") > LIMIT_US))
        .select("symbol", F.timestamp_micros("last").alias("last_received_at"), F.timestamp_micros("next").alias("resumed_at"))
    )


@dataclass
class OutageWatch:
    """The stored spans and alerts, and the batch handler that keeps them."""

    log: CommitLog

    def spans(self, before: int | None = None) -> DataFrame:
        return self.log.latest("spans", self.log.spark.createDataFrame([], SPAN_SCHEMA).schema, before)

    def alerts(self, before: int | None = None) -> DataFrame:
        """Every alert raised so far, with the latest landing known at that time."""
        return self.log.read("alerts", self.log.spark.createDataFrame([], ALERT_SCHEMA).schema, before)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        attempt = self.log.new_attempt(batch_id)
        joined(self.spans(batch_id).unionByName(spans(batch))).write.parquet(f"{attempt}/spans")
        known = batch.sparkSession.read.schema(SPAN_SCHEMA).parquet(f"{attempt}/spans")
        now = known.agg(F.timestamp_micros(F.max("last")).alias("raised_at"))
        new = outages(known).drop("resumed_at").join(self.alerts(batch_id), ["symbol", "last_received_at"], "left_anti")
        new.crossJoin(F.broadcast(now)).write.parquet(f"{attempt}/alerts")
        self.log.commit(batch_id, attempt)


def run_watch(
    spark: SparkSession, folder: str, out_root: str, glob: str = "*.parquet", files_per_batch: int | None = None
) -> OutageWatch:
    """Take in every payload landed since the last run with this ``out_root``, then stop."""
    watch = OutageWatch(CommitLog(spark, f"{out_root}/tables"))
    query = (
        payload_stream(spark, folder, glob, files_per_batch)
        .select("symbol", "received_at")
        .writeStream.foreachBatch(watch)
        .option("checkpointLocation", f"{out_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return watch
