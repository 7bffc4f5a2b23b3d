"""Daily price bars: loading, validation, export and the per-ticker backtest.

The backtest fits one least-squares model per ticker on open, high, low,
close and volume up to a cutoff date, then scores five held-out dates.  The
whole thing is one lazy plan for any number of tickers: de-duplicate, shift
per ticker, aggregate moments per ticker, solve, join back and score.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mintaka.functions.expressions import relative_error
from mintaka.operators.candles import candle_history, daily_bars as candle_daily_bars
from mintaka.operators.frames import fill_missing, rows_at, shift_by_bucket, shift_column, side_by_date
from mintaka.operators.regression import fit_linear_by, predict_linear, predict_walk_forward
from mintaka.session import new_run_dir, shared_dir, tune
from mintaka.sources.csv import read_csv_export, write_csv_by_key
from mintaka.sources.tables import read_table

FEATURES = ("open", "high", "low", "close", "volume")
CUTOFF = datetime.date(2023, 10, 9)
TEST_DATES = tuple(datetime.date(2023, 10, d) for d in (10, 11, 12, 13, 16))
RANGE_START = datetime.date(2023, 1, 1)
RANGE_END = datetime.date(2023, 10, 17)
FILL = -99999.0
#: Earlier bars that a model needs before it is judged.
LEAST_TRAINING = 30

# Header of a per-ticker daily bar file, column by column.
EXPORT_COLUMNS = (
    ("bar_date", "Date"),
    ("open", "Open"),
    ("high", "High"),
    ("low", "Low"),
    ("close", "Close"),
    ("adj_close", "Adj Close"),
    ("volume", "Volume"),
)
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Adj Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
    ]
)


def distinct_bars(bars: DataFrame) -> DataFrame:
    """One row per (symbol, bar_date); repeated rows are identical copies."""
    return bars.dropDuplicates(["symbol", "bar_date"])


def load_bars(spark: SparkSession, root: str) -> DataFrame:
    tune(spark)
    return distinct_bars(read_table(spark, root, "daily_bars"))


def with_targets(bars: DataFrame, periods: int = 1, fill: float | None = FILL) -> DataFrame:
    """Add ``target``: the high ``periods`` bars earlier (negative: later) per symbol.

    The first (or last) bar has no such neighbour; its target is ``fill``,
    or the row is dropped when ``fill`` is None.
    """
    out = bars.withColumn("target", shift_column("high", ["symbol"], "bar_date", periods))
    if fill is None:
        return out.filter(F.col("target").isNotNull())
    return fill_missing(out, ["target"], fill)


def fit_models(bars_with_targets: DataFrame, cutoff: datetime.date = CUTOFF) -> DataFrame:
    """One model per symbol on the bars up to and including the cutoff."""
    train = bars_with_targets.filter(F.col("bar_date") <= F.lit(cutoff))
    return fit_linear_by(train, "symbol", FEATURES, "target")


def backtest(
    bars: DataFrame,
    cutoff: datetime.date = CUTOFF,
    dates: tuple[datetime.date, ...] = TEST_DATES,
    periods: int = 1,
    fill: float | None = FILL,
) -> DataFrame:
    """Relative error per symbol and test date from one fit, no refitting."""
    targeted = with_targets(bars, periods, fill)
    models = fit_models(targeted, cutoff)
    test = rows_at(targeted, "bar_date", dates)
    scored = predict_linear(test, models, "symbol", FEATURES)
    return scored.select(
        "symbol",
        "bar_date",
        "predicted",
        F.col("target").alias("actual"),
        relative_error("predicted", "target").alias("relative_error"),
    )


def write_backtest(errors: DataFrame, out_root: str) -> str:
    """Write each symbol's errors as its own CSV; returns the written version."""
    cols = [(c, c) for c in ("bar_date", "predicted", "actual", "relative_error")]
    return write_csv_by_key(errors, out_root, "symbol", cols, order=["bar_date"])


BACKTEST_SCHEMA = T.StructType(
    [
        T.StructField("bar_date", T.DateType()),
        T.StructField("predicted", T.DoubleType()),
        T.StructField("actual", T.DoubleType()),
        T.StructField("relative_error", T.DoubleType()),
    ]
)


def price_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The classic backtest: target is the previous bar's high, errors written per symbol."""
    errors = backtest(load_bars(spark, root), periods=1)
    out_root = new_run_dir(spark, "price_backtest")
    write_backtest(errors, out_root)
    back = read_csv_export(spark, out_root, "symbol", BACKTEST_SCHEMA)
    return back.select("symbol", "bar_date", "predicted", "actual", "relative_error")


def price_backtest_next_day(spark: SparkSession, root: str) -> DataFrame:
    """The same backtest with a true forecast target: the next bar's high."""
    return backtest(load_bars(spark, root), periods=-1)


def backtest_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: test rows, non-null errors, mean and largest absolute error."""
    errors = backtest(load_bars(spark, root), periods=1)
    abs_err = F.abs("relative_error")
    return errors.groupBy("symbol").agg(
        F.count("*").alias("n_dates"),
        F.count("relative_error").alias("n_errors"),
        F.avg(abs_err).alias("mean_abs_error"),
        F.max(abs_err).alias("max_abs_error"),
    )


def error_report(errors: DataFrame, symbols: list[str]) -> DataFrame:
    """Wide report: a row per test date, a relative-error column per symbol.

    Rows are the first symbol's test dates, as a chain of left joins from the
    first symbol's frame would give; it is computed with a single pivot.
    """
    first = symbols[0]
    wide = errors.groupBy("bar_date").pivot("symbol", symbols).agg(F.first("relative_error"))
    first_dates = errors.filter(F.col("symbol") == first).select("bar_date")
    return wide.join(first_dates, "bar_date", "left_semi").orderBy("bar_date")


def backtest_error_report(spark: SparkSession, root: str) -> DataFrame:
    """The backtest's end product: dates down, symbols across, relative errors inside.

    The errors (a few rows per ticker) are written once to the shared
    checkpoint folder, so listing the tickers for the pivot and the pivot
    itself read them instead of running the backtest twice.
    """
    shared_dir(spark)
    errors = backtest(load_bars(spark, root), periods=1).checkpoint(eager=True)
    symbols = sorted(r[0] for r in errors.select("symbol").distinct().collect())
    if not symbols:
        return errors.select("bar_date")
    return error_report(errors, symbols)


def bars_linear_models(spark: SparkSession, root: str) -> DataFrame:
    """One least-squares model per symbol fitted on bars up to the cutoff."""
    models = fit_models(with_targets(load_bars(spark, root), 1, FILL))
    return models.select("symbol", "n_train", "intercept", *[f"b_{c}" for c in FEATURES])


def bars_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every bar scored with its own symbol's model."""
    targeted = with_targets(load_bars(spark, root), 1, FILL)
    return predict_linear(targeted, fit_models(targeted), "symbol", FEATURES).select(
        "symbol", "bar_date", "predicted"
    )


def bars_previous_high(spark: SparkSession, root: str) -> DataFrame:
    """Previous and next bar's high per symbol, and the filled regression target."""
    bars = load_bars(spark, root).select("symbol", "bar_date", "high")
    shifted = {name: shift_column("high", ["symbol"], "bar_date", n) for name, n in (("prev_high", 1), ("next_high", -1))}
    return bars.withColumns(shifted).withColumn("target", F.coalesce("prev_high", F.lit(FILL)))


def price_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's next daily high, forecast from its latest bar by a model of its whole history."""
    bars = load_bars(spark, root)
    models = fit_linear_by(with_targets(bars, -1, None), "symbol", FEATURES, "target")
    latest = bars.groupBy("symbol").agg(F.max_by(F.struct("bar_date", *FEATURES), "bar_date").alias("bar"))
    scored = predict_linear(latest.select("symbol", "bar.*"), models, "symbol", FEATURES)
    return scored.select("symbol", "bar_date", F.col("predicted").alias("predicted_high"))


def price_walk_forward(spark: SparkSession, root: str) -> DataFrame:
    """Every bar's forecast of the next high, by a model of the symbol's earlier bars alone."""
    bars = with_targets(load_bars(spark, root), -1, None)
    scored = predict_walk_forward(bars, "symbol", "bar_date", F.year("bar_date"), FEATURES, "target")
    return scored.where(F.col("n_train") >= LEAST_TRAINING).select(
        "symbol", "bar_date", "predicted", F.col("target").alias("actual"), relative_error("predicted", "target").alias("relative_error")
    )


def on_shared_calendar(bars: DataFrame, bucket: int = 250) -> DataFrame:
    """One row per symbol and day of the common calendar, holding the symbol's last known bar.

    Days are numbered, and a bar stands from its own day to the day before the
    symbol's next bar, however long that takes.  Next bars are looked up in
    ``bucket`` days at a time, so no task holds a symbol's whole history.
    """
    # one row per trading day: about 250 a year
    days = bars.select(F.col("bar_date").alias("day")).distinct().withColumn("number", F.row_number().over(Window.orderBy("day")))
    last = days.agg(F.max("number").alias("last"))
    dated = bars.join(days.withColumnRenamed("day", "bar_date"), "bar_date")
    following = shift_by_bucket(dated, "number", ["symbol"], "number", F.floor(F.col("number") / bucket), -1, "next").crossJoin(F.broadcast(last))
    until = F.coalesce(F.col("next") - 1, "last")
    standing = following.select("symbol", *[n for n, _ in EXPORT_COLUMNS], F.posexplode(F.sequence("number", until)).alias("days_missed", "number"))
    return standing.join(days, "number").select(
        "symbol", "day", *[n for n, _ in EXPORT_COLUMNS], F.col("days_missed").cast("bigint").alias("days_missed")
    )


def bars_shared_calendar(spark: SparkSession, root: str) -> DataFrame:
    """All tickers on one trading calendar, missing days filled with the last known bar."""
    return on_shared_calendar(load_bars(spark, root))


def bars_split_by_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Training side up to and including the cutoff, the rest after it."""
    return load_bars(spark, root).select("symbol", "bar_date", side_by_date("bar_date", CUTOFF).alias("side"))


def daily_bars_range(spark: SparkSession, root: str) -> DataFrame:
    """Bars in the requested range ``[2023-01-01, 2023-10-17)``, columns unchanged."""
    bars = load_bars(spark, root)
    return bars.filter((F.col("bar_date") >= F.lit(RANGE_START)) & (F.col("bar_date") < F.lit(RANGE_END)))


def validation_report(bars: DataFrame) -> DataFrame:
    """(symbol, bar_date) pairs that are repeated, incomplete or inconsistent."""
    inside = (
        (F.col("low") <= F.col("high"))
        & (F.col("open") >= F.col("low"))
        & (F.col("open") <= F.col("high"))
        & (F.col("close") >= F.col("low"))
        & (F.col("close") <= F.col("high"))
    )
    per_pair = bars.groupBy("symbol", "bar_date").agg(
        F.count("*").alias("copies"),
        F.bool_or(F.col("open").isNull() | F.col("volume").isNull()).alias("has_null"),
        F.first(inside).alias("range_ok"),
    )
    fails = (F.col("copies") > 1) | F.col("has_null") | (F.col("range_ok") == F.lit(False))
    return per_pair.filter(F.coalesce(fails, F.lit(False)))


def daily_bars_validation(spark: SparkSession, root: str) -> DataFrame:
    """Quality report over the raw bars, before de-duplication."""
    tune(spark)
    return validation_report(read_table(spark, root, "daily_bars"))


def daily_bars_export(spark: SparkSession, root: str) -> DataFrame:
    """Write one CSV per symbol with the classic header, then read the export back."""
    bars = load_bars(spark, root)
    out_root = new_run_dir(spark, "daily_bars_export")
    write_csv_by_key(bars, out_root, "symbol", EXPORT_COLUMNS, order=["bar_date"])
    back = read_csv_export(spark, out_root, "symbol", EXPORT_SCHEMA)
    return back.select(
        "symbol",
        F.col("Date").alias("bar_date"),
        F.col("Open").alias("open"),
        F.col("High").alias("high"),
        F.col("Low").alias("low"),
        F.col("Close").alias("close"),
        F.col("Adj Close").alias("adj_close"),
        F.col("Volume").alias("volume"),
    )


def reconcile_with_candles(bars: DataFrame, candle_bars: DataFrame) -> DataFrame:
    """Daily bars next to the bars rolled up from minute candles, with their gaps.

    Both sides hold one row per (symbol, day), so the join is on unique keys.
    Candles can only stay inside the day's range when both feeds agree, so a
    candle high above the bar's high (or low below its low) is flagged.
    """
    c = candle_bars.select(
        "symbol",
        F.col("day").alias("bar_date"),
        F.col("high").alias("candle_high"),
        F.col("low").alias("candle_low"),
        F.col("volume").alias("candle_volume"),
        "n_candles",
    )
    joined = bars.select("symbol", "bar_date", "high", "low", "volume").join(c, ["symbol", "bar_date"])
    return joined.select(
        "symbol",
        "bar_date",
        F.col("high").alias("bar_high"),
        "candle_high",
        F.col("low").alias("bar_low"),
        "candle_low",
        F.col("volume").alias("bar_volume"),
        "candle_volume",
        "n_candles",
        ((F.col("candle_high") > F.col("high")) | (F.col("candle_low") < F.col("low"))).alias("outside_range"),
        F.try_divide(F.col("candle_volume"), F.col("volume").cast("double")).alias("volume_share"),
    )


def bars_candle_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars against the same days rolled up from the minute-candle feed."""
    candles_daily = candle_daily_bars(candle_history(read_table(spark, root, "candle_payloads"), extra=()))
    return reconcile_with_candles(load_bars(spark, root), candles_daily)


# Equivalent SQL (DuckDB dialect) for the results that SQL states directly.

_BARS_CTE = """
WITH bars AS (SELECT DISTINCT * FROM daily_bars)
"""

BARS_PREVIOUS_HIGH_SQL = _BARS_CTE + """
SELECT symbol, bar_date, high,
       lag(high) OVER w AS prev_high, lead(high) OVER w AS next_high,
       coalesce(lag(high) OVER w, -99999.0) AS target
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
"""

BARS_SPLIT_BY_CUTOFF_SQL = _BARS_CTE + """
SELECT symbol, bar_date, CASE WHEN bar_date <= DATE '2023-10-09' THEN 'train' ELSE 'rest' END AS side
FROM bars
"""

DAILY_BARS_RANGE_SQL = _BARS_CTE + """
SELECT * FROM bars WHERE bar_date >= DATE '2023-01-01' AND bar_date < DATE '2023-10-17'
"""

BARS_SHARED_CALENDAR_SQL = _BARS_CTE + """
, days AS (SELECT bar_date AS day, row_number() OVER (ORDER BY bar_date) AS number FROM (SELECT DISTINCT bar_date FROM bars))
SELECT s.symbol, d.day, b.bar_date, b.open, b.high, b.low, b.close, b.adj_close, b.volume, d.number - own.number AS days_missed
FROM (SELECT DISTINCT symbol FROM bars) s CROSS JOIN days d
ASOF JOIN bars b ON b.symbol = s.symbol AND b.bar_date <= d.day
JOIN days own ON own.day = b.bar_date
"""

DAILY_BARS_EXPORT_SQL = _BARS_CTE + """
SELECT * FROM bars
"""

DAILY_BARS_VALIDATION_SQL = """
SELECT symbol, bar_date, count(*) AS copies,
       bool_or(open IS NULL OR volume IS NULL) AS has_null,
       any_value(NOT (low > high OR open < low OR open > high OR close < low OR close > high)) AS range_ok
FROM daily_bars GROUP BY symbol, bar_date
HAVING count(*) > 1 OR bool_or(open IS NULL OR volume IS NULL)
    OR any_value(NOT (low > high OR open < low OR open > high OR close < low OR close > high)) = false
"""

BARS_CANDLE_RECONCILIATION_SQL = """
WITH bars AS (SELECT DISTINCT * FROM daily_bars),
polls AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY received_at) AS copy_no
        FROM candle_payloads
    ) WHERE copy_no = 1
),
cand AS (
    SELECT poll_id, symbol, received_at, to_timestamp(t[i]) AT TIME ZONE 'UTC' AS ts,
           l[i] AS l, h[i] AS h, v[i] AS v
    FROM (SELECT *, unnest(range(1, len(t) + 1)) AS i FROM polls WHERE status = 'ok' AND t IS NOT NULL)
    WHERE t[i] IS NOT NULL
),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY received_at, poll_id) AS rn FROM cand
    ) WHERE rn = 1
),
cb AS (
    SELECT symbol, CAST(ts AS DATE) AS bar_date, max(h) AS candle_high, min(l) AS candle_low,
           sum(v) AS candle_volume, count(*) AS n_candles
    FROM firsts GROUP BY ALL
)
SELECT b.symbol, b.bar_date, b.high AS bar_high, cb.candle_high, b.low AS bar_low, cb.candle_low,
       b.volume AS bar_volume, cb.candle_volume, cb.n_candles,
       cb.candle_high > b.high OR cb.candle_low < b.low AS outside_range,
       CASE WHEN b.volume <> 0 THEN cb.candle_volume / b.volume END AS volume_share
FROM bars b JOIN cb ON cb.symbol = b.symbol AND cb.bar_date = b.bar_date
"""
