"""Streaming ingestion of landed candle payloads.

Payloads land as Parquet files in a folder, in landing order.  The stream
reads them with a declared schema and each micro-batch, processed as an
ordinary DataFrame in ``foreachBatch``, does the following:

1. drops repeated deliveries (same poll_id, also across batches);
2. sets aside payloads that landed too late (optional) and payloads that
   cannot yield complete candles (optional quarantine);
3. explodes the rest into candles and keeps, per (symbol, ts), the version
   that landed first; versions already stored by earlier batches win;
4. appends the new candles and, as each job needs them, per-symbol running
   totals, per-slot sums and per-poll cumulative snapshots of this batch;
   with a lateness limit, the sliding windows that became final with this
   batch are appended too, each exactly once.

The stored candles are the de-duplication state.  Each lookup reads only the
time range the batch covers, which Parquet statistics prune.  Outputs are
committed per batch (:mod:`mintaka.streaming.commits`), and the stream's
checkpoint records which files each batch read, so a restart neither loses
nor repeats candles.

:func:`stateful_dedup` is the other form: Spark's state store keeps the
first version per (symbol, ts), bounded by an event-time watermark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mintaka.operators.candles import FIVE_MINUTES, ONE_HOUR, first_versions
from mintaka.operators.scan import running_totals
from mintaka.sources.candles import CANDLE_FIELDS, PAYLOAD_SCHEMA, explode_candles, has_candles, payload_problem
from mintaka.streaming.commits import CommitLog

LATENESS_LIMIT_S = 65 * 60
LOOK_BACK_S = ONE_HOUR

POLL_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("requested_to", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)
SET_ASIDE_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("n_candles", T.IntegerType()),
    ]
)
STORED_CANDLE_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("ts", T.TimestampType())]
    + [T.StructField(f, T.DoubleType()) for f in CANDLE_FIELDS]
    + [T.StructField("poll_id", T.LongType()), T.StructField("received_at", T.TimestampType())]
)
_SUM_FIELDS = [T.StructField("n", T.LongType())] + [
    T.StructField(f"{p}_{f}", T.DoubleType() if p == "s" else T.LongType()) for p in ("s", "n") for f in CANDLE_FIELDS
]
SYMBOL_SUMS_SCHEMA = T.StructType([T.StructField("symbol", T.StringType())] + _SUM_FIELDS)
SLOT_SUMS_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("slot", T.LongType())] + _SUM_FIELDS
)
WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("n_candles", T.LongType()),
    ]
    + [T.StructField(f"{f}_ma", T.DoubleType()) for f in CANDLE_FIELDS]
)
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("snapshot_at", T.TimestampType()),
        T.StructField("n_candles", T.LongType()),
    ]
    + [T.StructField(f"{f}_ma", T.DoubleType()) for f in CANDLE_FIELDS]
)


def payload_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Landed payload files of a folder as a stream, with the declared schema."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _sums(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        *[F.sum(f).alias(f"s_{f}") for f in CANDLE_FIELDS],
        *[F.count(f).alias(f"n_{f}") for f in CANDLE_FIELDS],
    )


@dataclass
class CandleIngest:
    """The per-batch work of a candle stream (see the module description)."""

    log: CommitLog
    validate: bool = True
    lateness_s: int | None = None
    # Incremental aggregates to maintain besides the candle table itself:
    # any of "totals" (per-symbol running totals), "slots" (per five-minute
    # slot sums) and "snapshots" (per-poll cumulative means, needs totals).
    aggregates: frozenset[str] = frozenset({"totals", "slots", "snapshots"})

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        spark = batch.sparkSession
        attempt = self.log.new_attempt(batch_id)
        # Payloads move once.  Polls of a symbol that end in the same hour share
        # most of their candles, so they meet in one task, which then passes on
        # each candle once.
        batch = batch.repartition("symbol", F.floor(F.col("requested_to") / ONE_HOUR)).persist()
        try:
            ranges = self._process(spark, batch, batch_id, attempt)
        finally:
            batch.unpersist()
        self.log.commit(batch_id, attempt, ranges)

    def _process(self, spark: SparkSession, batch: DataFrame, batch_id: int, attempt: str) -> dict:
        late, problem = F.lit(False), F.lit(None).cast("string")
        if self.lateness_s is not None:
            late = F.unix_micros("received_at") > (F.col("requested_to") + self.lateness_s) * 1_000_000
        if self.validate:
            problem = payload_problem()
        usable = ~late & problem.isNull()
        # The time ranges of the polls and of their candles, in one pass.
        times = F.when(usable & has_candles(), F.col("t"))
        bounds = batch.agg(
            F.min("requested_to").alias("lo"),
            F.max("requested_to").alias("hi"),
            F.min(F.array_min(times)).alias("first_s"),
            F.max(F.array_max(times)).alias("last_s"),
        ).first()
        if bounds["lo"] is None:
            return {}
        ranges: dict[str, tuple] = {"requested_to": (bounds["lo"], bounds["hi"])}
        # 1. Repeated deliveries: within the batch, and polls committed earlier.
        #    A repeat is an identical row, so it has the same requested_to, and
        #    only batches whose polls cover that range need to be read.
        seen = self.log.read(
            "polls", POLL_SCHEMA, before=batch_id, overlapping=("requested_to", bounds["lo"], bounds["hi"])
        ).filter(F.col("requested_to").between(bounds["lo"], bounds["hi"]))
        fresh = batch.join(seen.select("poll_id"), "poll_id", "left_anti")
        #    Repeats within the batch need no de-duplication of whole payloads:
        #    their equal candles fall together in the first versions below.
        polls = (
            fresh.select(
                *[f.name for f in POLL_SCHEMA.fields],
                F.when(late, F.lit("late")).when(~late, problem).alias("reason"),
                F.when(F.col("t").isNotNull(), F.size("t")).cast("int").alias("n_candles"),
            )
            .dropDuplicates(["poll_id"])
            .persist()
        )
        polls.select(*[f.name for f in POLL_SCHEMA.fields]).write.parquet(f"{attempt}/polls")

        # 2. Set aside late and invalid payloads.
        unused = polls.select(*[f.name for f in SET_ASIDE_SCHEMA.fields])
        if self.lateness_s is not None:
            unused.filter(F.col("reason") == "late").write.parquet(f"{attempt}/late")
        if self.validate:
            unused.filter(F.col("reason") != "late").write.parquet(f"{attempt}/quarantine")

        # 3. First versions of this batch, minus candles stored earlier.
        new = first_versions(explode_candles(fresh.filter(usable)))
        if bounds["first_s"] is not None:
            lo, hi = bounds["first_s"] * 1_000_000, bounds["last_s"] * 1_000_000
            ranges["ts_micros"] = (lo, hi)
            stored = self.log.read(
                "candles", STORED_CANDLE_SCHEMA, before=batch_id, overlapping=("ts_micros", lo, hi)
            ).filter(F.unix_micros("ts").between(lo, hi))
            new = new.join(stored.select("symbol", "ts"), ["symbol", "ts"], "left_anti")
        if self.aggregates:
            new = new.persist()
        new.select(*[f.name for f in STORED_CANDLE_SCHEMA.fields]).write.parquet(f"{attempt}/candles")

        # 4. Incremental aggregates of the new candles.  Running totals per
        #    symbol are carried forward: each batch reads only the previous
        #    batch's totals (one row per symbol), never the whole history.
        if "snapshots" in self.aggregates:
            # One narrow row per poll serves the snapshots and the symbols' totals.
            per_poll = (
                polls.select("poll_id", "symbol", "requested_to", "received_at")
                .join(_sums(new, "poll_id"), "poll_id", "left")
                .persist()
            )
            self._snapshots(per_poll, batch_id).write.parquet(f"{attempt}/snapshots")
            with_candles = per_poll.filter(F.col("n").isNotNull())
            self._symbol_totals(with_candles, batch_id).write.parquet(f"{attempt}/symbol_totals")
            per_poll.unpersist()
        elif "totals" in self.aggregates:
            self._symbol_totals(_sums(new, "symbol"), batch_id).write.parquet(f"{attempt}/symbol_totals")
        if "slots" in self.aggregates:
            slot = (F.floor(F.unix_seconds("ts") / FIVE_MINUTES) * FIVE_MINUTES).cast("bigint").alias("slot")
            slot_sums = _sums(new, "symbol", slot).persist()
            slot_sums.write.parquet(f"{attempt}/slot_sums")
            slot_span = slot_sums.agg(F.min("slot").alias("lo"), F.max("slot").alias("hi")).first()
            if slot_span["lo"] is not None:
                ranges["slot"] = (slot_span["lo"], slot_span["hi"])
            if self.lateness_s is not None:
                ranges.update(self._emit_final_windows(polls, batch_id, attempt))
            slot_sums.unpersist()
        for df in (polls, new):
            df.unpersist()
        return ranges

    def _emit_final_windows(self, polls: DataFrame, batch_id: int, attempt: str) -> dict:
        """Append the windows that became final with this batch, each exactly once.

        Payloads land in order, and one that is not late holds no candle older
        than its landing time minus look-back and lateness.  So once anything
        has landed at time R, a window ending at or before
        ``R - look-back - lateness`` can gain no more candles: it is final.
        """
        landed = polls.agg(F.max(F.unix_seconds("received_at")).alias("r")).first()["r"]
        previous = [
            m["ranges"]["watermark_s"][0] for m in self.log.markers(before=batch_id) if m["ranges"].get("watermark_s")
        ]
        before = max(previous) if previous else None
        now = landed - LOOK_BACK_S - self.lateness_s if landed is not None else None
        if now is None or (before is not None and now <= before):
            return {"watermark_s": (before, before)} if before is not None else {}
        lo = (before if before is not None else -(2**62)) - ONE_HOUR
        slots = self.log.read("slot_sums", SLOT_SUMS_SCHEMA, overlapping=("slot", lo, now)).filter(
            F.col("slot").between(lo, now)
        )
        slots = slots.unionByName(self.log.spark.read.schema(SLOT_SUMS_SCHEMA).parquet(f"{attempt}/slot_sums"))
        end = F.unix_seconds("window_start") + ONE_HOUR
        closing = end <= F.lit(now)
        if before is not None:
            closing = closing & (end > F.lit(before))
        windows_from_slots(slots.filter(F.col("slot").between(lo, now))).filter(closing).write.parquet(
            f"{attempt}/final_windows"
        )
        return {"watermark_s": (now, now)}

    def _symbol_totals(self, sums: DataFrame, batch_id: int) -> DataFrame:
        """Earlier batches' totals per symbol plus this batch's sums."""
        sum_cols = [f.name for f in _SUM_FIELDS]
        previous = self.log.latest("symbol_totals", SYMBOL_SUMS_SCHEMA, before=batch_id)
        totals = previous.unionByName(sums.select("symbol", *sum_cols)).groupBy("symbol")
        return totals.agg(*[F.sum(c).alias(c) for c in sum_cols])

    def _snapshots(self, per_poll: DataFrame, batch_id: int) -> DataFrame:
        """Cumulative means per poll of this batch, continuing earlier batches' totals.

        ``per_poll`` has every poll with the sums of its new candles (null if
        it brought none).  Within a batch the polls of a symbol follow landing
        order; running totals are bucketed by landing hour so a busy symbol is
        spread over many tasks, and the totals of earlier batches come from the
        small per-symbol sums table.
        """
        value_cols = [f.name for f in _SUM_FIELDS]
        earlier = self.log.latest("symbol_totals", SYMBOL_SUMS_SCHEMA, before=batch_id).select(
            "symbol", *[F.col(c).alias(f"prev_{c}") for c in value_cols]
        )
        hour = F.floor(F.unix_micros("received_at") / (ONE_HOUR * 1_000_000)).alias("hour")
        cum = running_totals(
            per_poll.na.fill(0, subset=value_cols).withColumn("hour", hour),
            keys=["symbol"],
            order=["received_at", "poll_id"],
            bucket="hour",
            values=value_cols,
        )
        cum = cum.select(
            "poll_id", "symbol", "requested_to", *[F.col(f"{c}_cum").alias(f"cum_{c}") for c in value_cols]
        ).join(earlier, "symbol", "left")

        def total(c: str):
            return F.col(f"cum_{c}") + F.coalesce(F.col(f"prev_{c}"), F.lit(0))

        return cum.select(
            "symbol",
            "poll_id",
            F.timestamp_seconds("requested_to").alias("snapshot_at"),
            total("n").cast("bigint").alias("n_candles"),
            *[F.try_divide(total(f"s_{f}"), total(f"n_{f}")).alias(f"{f}_ma") for f in CANDLE_FIELDS],
        )


def run_ingest(
    spark: SparkSession,
    folder: str,
    out_root: str,
    glob: str = "*.parquet",
    validate: bool = True,
    lateness_s: int | None = None,
    files_per_batch: int | None = None,
    aggregates: frozenset[str] = frozenset({"totals", "slots", "snapshots"}),
) -> CommitLog:
    """Process every payload landed so far, then stop (``availableNow``).

    Calling it again with the same ``out_root`` resumes from the checkpoint
    and only processes files that landed since.
    """
    log = CommitLog(spark, f"{out_root}/tables")
    handler = CandleIngest(log, validate=validate, lateness_s=lateness_s, aggregates=frozenset(aggregates))
    query = (
        payload_stream(spark, folder, glob, files_per_batch)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{out_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return log


def stored_candles(log: CommitLog) -> DataFrame:
    """The candle table: one first version per (symbol, ts) with its poll."""
    return log.read("candles", STORED_CANDLE_SCHEMA)


def symbol_means(log: CommitLog) -> DataFrame:
    """Running means per symbol: the latest committed running totals."""
    sums = log.latest("symbol_totals", SYMBOL_SUMS_SCHEMA)
    return sums.select(
        "symbol",
        F.col("n").alias("n_candles"),
        *[F.try_divide(F.col(f"s_{f}"), F.col(f"n_{f}")).alias(f"{f}_ma") for f in CANDLE_FIELDS],
    )


def snapshots(log: CommitLog) -> DataFrame:
    """The snapshot history: one row per poll."""
    return log.read("snapshots", SNAPSHOT_SCHEMA)


def windows_from_slots(slots: DataFrame, length_s: int = ONE_HOUR, slide_s: int = FIVE_MINUTES) -> DataFrame:
    """Moving averages per (symbol, window start) from per-slot sums."""
    per_window = length_s // slide_s
    fanned = slots.select("*", F.explode(F.sequence(F.lit(0), F.lit(per_window - 1))).alias("k")).withColumn(
        "start", F.col("slot") - F.col("k") * slide_s
    )
    sums = fanned.groupBy("symbol", "start").agg(
        F.sum("n").alias("n_candles"),
        *[F.sum(f"s_{f}").alias(f"s_{f}") for f in CANDLE_FIELDS],
        *[F.sum(f"n_{f}").alias(f"n_{f}") for f in CANDLE_FIELDS],
    )
    return sums.select(
        "symbol",
        F.timestamp_seconds("start").alias("window_start"),
        "n_candles",
        *[F.try_divide(F.col(f"s_{f}"), F.col(f"n_{f}")).alias(f"{f}_ma") for f in CANDLE_FIELDS],
    )


def sliding_means_from_slots(log: CommitLog, length_s: int = ONE_HOUR, slide_s: int = FIVE_MINUTES) -> DataFrame:
    """Every window: those already emitted as final, plus the ones still open.

    Open windows (ending after the last watermark) are assembled from the
    per-slot sums of the batches that can touch them.
    """
    final = log.read("final_windows", WINDOW_SCHEMA)
    markers = log.markers()
    watermark = max((m["ranges"].get("watermark_s", [None])[0] for m in markers if m["ranges"].get("watermark_s")), default=None)
    if watermark is None:
        return windows_from_slots(log.read("slot_sums", SLOT_SUMS_SCHEMA), length_s, slide_s)
    open_slots = log.read("slot_sums", SLOT_SUMS_SCHEMA, overlapping=("slot", watermark - length_s, 2**62)).filter(
        F.col("slot") > F.lit(watermark - length_s)
    )
    still_open = windows_from_slots(open_slots, length_s, slide_s).filter(
        F.unix_seconds("window_start") + length_s > F.lit(watermark)
    )
    return final.unionByName(still_open)


def set_aside(log: CommitLog, output: str) -> DataFrame:
    """Payloads set aside by the stream (``late`` or ``quarantine``)."""
    return log.read(output, SET_ASIDE_SCHEMA)


# --- Spark state store form -------------------------------------------------

UPDATE_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("ts", T.TimestampType())]
    + [T.StructField(f, T.DoubleType()) for f in CANDLE_FIELDS]
    + [T.StructField("batch_id", T.LongType())]
)


@dataclass
class UpdateSink:
    """Appends each batch's updated rows, tagged with the batch id, exactly once."""

    log: CommitLog

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        attempt = self.log.new_attempt(batch_id)
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.parquet(f"{attempt}/updates")
        self.log.commit(batch_id, attempt)


def stateful_dedup(payloads: DataFrame, lateness_s: int = LATENESS_LIMIT_S) -> DataFrame:
    """First version per (symbol, ts) in Spark's state store, bounded by a watermark.

    Payloads landing more than ``lateness_s`` after their window are left
    out.  A payload that is not late holds candles no older than its window
    start, at most look-back plus lateness before anything landed earlier, so
    a watermark of that delay on ``ts`` never drops one of its candles while
    state for older minutes is evicted.
    """
    late = F.unix_micros("received_at") > (F.col("requested_to") + lateness_s) * 1_000_000
    candles = explode_candles(payloads.filter(~late))
    delay = f"{(LOOK_BACK_S + lateness_s) // 60} minutes"
    payload = F.struct(*CANDLE_FIELDS)
    order = F.struct("received_at", "poll_id")
    return (
        candles.withWatermark("ts", delay)
        .groupBy("symbol", "ts")
        .agg(F.min_by(payload, order).alias("fv"))
        .select("symbol", "ts", *[F.col(f"fv.{f}").alias(f) for f in CANDLE_FIELDS])
    )


def late_payloads(payloads: DataFrame, lateness_s: int = LATENESS_LIMIT_S) -> DataFrame:
    """Payloads that landed more than ``lateness_s`` after their window ended."""
    late = F.unix_micros("received_at") > (F.col("requested_to") + lateness_s) * 1_000_000
    return payloads.filter(late).select(
        "poll_id",
        "symbol",
        F.lit("late").alias("reason"),
        F.when(F.col("t").isNotNull(), F.size("t")).cast("int").alias("n_candles"),
    )


def run_stateful_dedup(
    spark: SparkSession, folder: str, out_root: str, glob: str = "*.parquet", files_per_batch: int | None = None
) -> tuple[CommitLog, str]:
    """Run the state-store de-duplication and the late-payload sink until caught up."""
    log = CommitLog(spark, f"{out_root}/dedup")
    firsts = stateful_dedup(payload_stream(spark, folder, glob, files_per_batch))
    q1 = (
        firsts.writeStream.outputMode("update")
        .foreachBatch(UpdateSink(log))
        .option("checkpointLocation", f"{out_root}/checkpoint-dedup")
        .trigger(availableNow=True)
        .start()
    )
    late_path = f"{out_root}/late"
    q2 = (
        late_payloads(payload_stream(spark, folder, glob, files_per_batch))
        .writeStream.format("parquet")
        .option("path", late_path)
        .option("checkpointLocation", f"{out_root}/checkpoint-late")
        .trigger(availableNow=True)
        .start()
    )
    q1.awaitTermination()
    q2.awaitTermination()
    return log, late_path


def read_late(spark: SparkSession, late_path: str) -> DataFrame:
    """Late payloads set aside by :func:`run_stateful_dedup`, repeated deliveries once."""
    return spark.read.schema(SET_ASIDE_SCHEMA).parquet(late_path).dropDuplicates(["poll_id"])


def latest_updates(log: CommitLog) -> DataFrame:
    """Current value of every key: its row from the latest batch that updated it."""
    ups = log.read("updates", UPDATE_SCHEMA)
    latest = ups.groupBy("symbol", "ts").agg(
        F.max_by(F.struct(*CANDLE_FIELDS), "batch_id").alias("fv")
    )
    return latest.select("symbol", "ts", *[F.col(f"fv.{f}").alias(f) for f in CANDLE_FIELDS])
