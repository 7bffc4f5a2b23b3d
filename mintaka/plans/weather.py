"""Dashboard statistics over daily weather observations.

Counts, shares and pie layouts of the weather type; extents and rescaling of
the measures; heavy-rain days; and histograms of wind, precipitation and the
other measures.  Every row counts, repeated rows included, and weather text
is compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintaka.functions.bins import thresholds
from mintaka.functions.expressions import nan_to_null, rescale
from mintaka.operators import aggregates as agg
from mintaka.operators import histograms as H
from mintaka.session import tune
from mintaka.sources.tables import read_table

MEASURES = ("precipitation", "temp_max", "temp_min", "wind")
HEAVY_RAIN_MM = 50.0
WIND_DOMAIN = (0.0, 10.0)
WIND_HINTS = (5, 10, 15, 20, 25)


def observations(spark: SparkSession, root: str) -> DataFrame:
    tune(spark)
    return read_table(spark, root, "weather_obs")


def weather_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per weather value, null its own group."""
    return agg.count_by(observations(spark, root), "weather")


def weather_type_shares(spark: SparkSession, root: str) -> DataFrame:
    """Count, grand total and two-decimal percentage per weather value."""
    return agg.share_by(observations(spark, root), "weather")


def weather_share_labels(spark: SparkSession, root: str) -> DataFrame:
    """Legend labels such as ``'sun 44.10%'``."""
    return agg.share_labels(observations(spark, root), "weather")


def weather_pie_layout(spark: SparkSession, root: str) -> DataFrame:
    """Slice fractions of each weather value, largest first."""
    return agg.pie_layout(agg.count_by(observations(spark, root), "weather"), "weather")


def weather_type_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Most and least frequent weather values, ties kept."""
    return agg.extreme_groups(agg.count_by(observations(spark, root), "weather"), "weather")


def weather_extents(spark: SparkSession, root: str) -> DataFrame:
    """Minimum and maximum of the date and of each measure."""
    ext = agg.extent(observations(spark, root), ["obs_date", *MEASURES])
    return ext.select(
        F.col("obs_date_min").alias("date_min"),
        F.col("obs_date_max").alias("date_max"),
        *[F.col(f"{m}_{s}") for m in MEASURES for s in ("min", "max")],
    )


def heavy_precipitation_days_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Days above 50 mm of rain per station and year."""
    out = agg.exceedances(observations(spark, root), ["station"], "obs_date", "precipitation", HEAVY_RAIN_MM)
    return out.select("station", F.col("year").cast("int"), "days")


def weather_rescaled(spark: SparkSession, root: str) -> DataFrame:
    """Date and daily high mapped to [0, 1], as a chart's axes place them."""
    obs = observations(spark, root)
    t = nan_to_null("temp_max")
    bounds = obs.agg(
        F.min("obs_date").alias("d_lo"),
        F.max("obs_date").alias("d_hi"),
        F.min(t).alias("t_lo"),
        F.max(t).alias("t_hi"),
    )
    joined = obs.crossJoin(F.broadcast(bounds))
    days = F.datediff("obs_date", "d_lo").cast("double")
    span = F.datediff("d_hi", "d_lo").cast("double")
    return joined.select(
        "obs_id",
        rescale(days, F.lit(0.0), span).alias("date_pos"),
        rescale(t, F.col("t_lo"), F.col("t_hi")).alias("temp_pos"),
    )


def _wind_spec(hint: int) -> H.BinSpec:
    lo, hi = WIND_DOMAIN
    return H.BinSpec("wind", lo, hi, tuple(thresholds(lo, hi, hint)))


def wind_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Wind in ten unit-wide bins over [0, 10]."""
    return H.histogram(observations(spark, root), "wind", _wind_spec(10))


def wind_histogram_fine(spark: SparkSession, root: str) -> DataFrame:
    """Wind in twenty half-unit bins over [0, 10]."""
    return H.histogram(observations(spark, root), "wind", _wind_spec(20))


def wind_histogram_resolutions(spark: SparkSession, root: str) -> DataFrame:
    """Wind at every resolution of the bin-count control, in one pass."""
    return H.histogram_resolutions(observations(spark, root), "wind", *WIND_DOMAIN, WIND_HINTS)


def wind_modal_bins(spark: SparkSession, root: str) -> DataFrame:
    """The most populated unit-wide wind bin(s)."""
    return H.modal_bins(wind_histogram(spark, root))


def precipitation_histogram_auto(spark: SparkSession, root: str) -> DataFrame:
    """Precipitation over its own range with round-number bins from a hint of ten."""
    out = H.auto_histograms(observations(spark, root), {"precipitation": "precipitation"}, hint=10)
    return out.drop("variable")


def weather_variable_histograms(spark: SparkSession, root: str) -> DataFrame:
    """A histogram per measure, each over its own range, counted in one pass."""
    return H.auto_histograms(observations(spark, root), {m: m for m in MEASURES}, hint=10)


# Equivalent SQL (DuckDB dialect).

WEATHER_TYPE_COUNTS_SQL = """
SELECT weather, count(*) AS n FROM weather_obs GROUP BY weather
"""

WEATHER_TYPE_SHARES_SQL = """
SELECT weather, n, total, ((20000 * n + total) // (2 * total)) / 100.0 AS pct
FROM (SELECT weather, count(*) AS n, sum(count(*)) OVER () AS total FROM weather_obs GROUP BY weather)
"""

WEATHER_SHARE_LABELS_SQL = """
SELECT weather, weather || ' ' || printf('%.2f', ((20000 * n + total) // (2 * total)) / 100.0) || '%' AS label
FROM (SELECT weather, count(*) AS n, CAST(sum(count(*)) OVER () AS BIGINT) AS total
      FROM weather_obs GROUP BY weather)
WHERE weather IS NOT NULL
"""

WEATHER_PIE_LAYOUT_SQL = """
WITH c AS (SELECT weather, count(*) AS n FROM weather_obs GROUP BY weather),
r AS (SELECT weather, n,
             CAST(row_number() OVER (ORDER BY n DESC, weather ASC NULLS LAST) AS INTEGER) AS rank,
             coalesce(sum(n) OVER (ORDER BY n DESC, weather ASC NULLS LAST
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
             sum(n) OVER () AS total
      FROM c)
SELECT weather, n, rank, before / total AS start_fraction, before / total + n / total AS end_fraction FROM r
"""

WEATHER_TYPE_EXTREMES_SQL = """
WITH c AS (SELECT weather, count(*) AS n FROM weather_obs WHERE weather IS NOT NULL GROUP BY weather)
SELECT 'max' AS extreme, weather, n FROM c WHERE n = (SELECT max(n) FROM c)
UNION ALL
SELECT 'min' AS extreme, weather, n FROM c WHERE n = (SELECT min(n) FROM c)
"""

WEATHER_EXTENTS_SQL = """
SELECT (SELECT min(obs_date) FROM weather_obs) AS date_min,
       (SELECT max(obs_date) FROM weather_obs) AS date_max,
       (SELECT min(precipitation) FROM weather_obs WHERE NOT isnan(precipitation)) AS precipitation_min,
       (SELECT max(precipitation) FROM weather_obs WHERE NOT isnan(precipitation)) AS precipitation_max,
       (SELECT min(temp_max) FROM weather_obs WHERE NOT isnan(temp_max)) AS temp_max_min,
       (SELECT max(temp_max) FROM weather_obs WHERE NOT isnan(temp_max)) AS temp_max_max,
       (SELECT min(temp_min) FROM weather_obs WHERE NOT isnan(temp_min)) AS temp_min_min,
       (SELECT max(temp_min) FROM weather_obs WHERE NOT isnan(temp_min)) AS temp_min_max,
       (SELECT min(wind) FROM weather_obs WHERE NOT isnan(wind)) AS wind_min,
       (SELECT max(wind) FROM weather_obs WHERE NOT isnan(wind)) AS wind_max
"""

HEAVY_PRECIPITATION_DAYS_PER_YEAR_SQL = """
SELECT station, CAST(year(obs_date) AS INTEGER) AS year, count(DISTINCT obs_date) AS days
FROM weather_obs
WHERE lower(CAST(precipitation AS VARCHAR)) NOT LIKE '%nan%' AND precipitation > 50
GROUP BY station, year(obs_date)
"""

WEATHER_RESCALED_SQL = """
WITH b AS (SELECT min(obs_date) AS d_lo, max(obs_date) AS d_hi,
                  min(CASE WHEN temp_max = 'NaN'::DOUBLE THEN NULL ELSE temp_max END) AS t_lo,
                  max(CASE WHEN temp_max = 'NaN'::DOUBLE THEN NULL ELSE temp_max END) AS t_hi FROM weather_obs)
SELECT obs_id,
       CASE WHEN d_hi <> d_lo THEN CAST(obs_date - d_lo AS DOUBLE) / CAST(d_hi - d_lo AS DOUBLE) END AS date_pos,
       CASE WHEN t_hi <> t_lo AND NOT temp_max = 'NaN'::DOUBLE THEN (temp_max - t_lo) / (t_hi - t_lo) END AS temp_pos
FROM weather_obs, b
"""

_FIXED_BINS = """
WITH bins AS (SELECT CAST(i AS INTEGER) AS bin, {lo} + i * {step} AS x0,
                     CASE WHEN i = {nb} - 1 THEN {hi} ELSE {lo} + (i + 1) * {step} END AS x1
              FROM range(0, {nb}) r(i)),
vals AS (SELECT CAST(least(floor((wind - {lo}) / {step}), {nb} - 1) AS INTEGER) AS bin
         FROM weather_obs WHERE NOT wind = 'NaN'::DOUBLE AND wind >= {lo} AND wind <= {hi})
SELECT b.bin, CAST(b.x0 AS DOUBLE) AS x0, CAST(b.x1 AS DOUBLE) AS x1, count(v.bin) AS n
FROM bins b LEFT JOIN vals v ON v.bin = b.bin GROUP BY b.bin, b.x0, b.x1
"""

WIND_HISTOGRAM_SQL = _FIXED_BINS.format(lo=0, hi=10, step=1, nb=10)
WIND_HISTOGRAM_FINE_SQL = _FIXED_BINS.format(lo=0, hi=10, step=0.5, nb=20)

WIND_MODAL_BINS_SQL = f"""
WITH h AS ({WIND_HISTOGRAM_SQL})
SELECT * FROM h WHERE n = (SELECT max(n) FROM h)
"""

WIND_HISTOGRAM_RESOLUTIONS_SQL = " UNION ALL ".join(
    f"SELECT {hint} AS bin_hint, * FROM ({_FIXED_BINS.format(lo=0, hi=10, step=step, nb=int(10 / step))})"
    for hint, step in ((5, 2), (10, 1), (15, 0.5), (20, 0.5), (25, 0.5))
)
