"""Dashboard statistics over car records read as text.

Text is trimmed and read as a decimal number; empty, ``?`` and other text
become null.  Integer columns are truncated toward zero (``'4.7'`` gives 4).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintaka.functions.expressions import to_integer, to_number
from mintaka.operators import aggregates as agg
from mintaka.operators import histograms as H
from mintaka.session import tune
from mintaka.sources.csv import read_plain_csv
from mintaka.sources.tables import read_table

DOUBLE_COLUMNS = ("mpg", "displacement", "horsepower", "acceleration")
INTEGER_COLUMNS = ("cylinders", "weight", "model_year")
ACCELERATION_DOMAIN = (10.0, 30.0)


def typed_cars(raw: DataFrame) -> DataFrame:
    """Numeric columns from the text ones; other columns stay in front."""
    texts = {*DOUBLE_COLUMNS, *INTEGER_COLUMNS}
    return raw.select(
        *(c for c in raw.columns if c not in texts),
        to_number("mpg").alias("mpg"),
        to_integer("cylinders").alias("cylinders"),
        to_number("displacement").alias("displacement"),
        to_number("horsepower").alias("horsepower"),
        to_integer("weight").alias("weight"),
        to_number("acceleration").alias("acceleration"),
        to_integer("model_year").alias("model_year"),
    )


def cars(spark: SparkSession, root: str) -> DataFrame:
    tune(spark)
    return typed_cars(read_table(spark, root, "cars"))


#: Columns of the dashboard's car file, in its order.
FILE_COLUMNS = ("mpg", "cylinders", "displacement", "horsepower", "weight", "acceleration", "model-year")


def load_cars_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed car records from CSV files that each begin with a header line."""
    schema = ", ".join(f"`{c}` string" for c in FILE_COLUMNS)
    return typed_cars(read_plain_csv(spark, path, schema, header=True).withColumnRenamed("model-year", "model_year"))


def cars_typed(spark: SparkSession, root: str) -> DataFrame:
    """Car records with typed numeric columns."""
    return cars(spark, root)


def cars_per_model_year(spark: SparkSession, root: str) -> DataFrame:
    """Cars per model year."""
    return agg.count_by(cars(spark, root), "model_year")


def cylinders_per_model_year(spark: SparkSession, root: str) -> DataFrame:
    """Total cylinders per model year."""
    return agg.sum_by(cars(spark, root), "model_year", "cylinders", "total_cylinders")


def model_year_shares(spark: SparkSession, root: str) -> DataFrame:
    """Count, total and two-decimal percentage of cars per model year."""
    return agg.share_by(cars(spark, root), "model_year")


def model_year_pie_layout(spark: SparkSession, root: str) -> DataFrame:
    """Slice fractions per model year, largest first."""
    return agg.pie_layout(agg.count_by(cars(spark, root), "model_year"), "model_year")


def acceleration_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Acceleration in ten bins of width 2 over [10, 30]."""
    spec = H.spec_for_hint("acceleration", *ACCELERATION_DOMAIN, 10)
    return H.histogram(cars(spark, root), "acceleration", spec)


def car_variable_histograms(spark: SparkSession, root: str) -> DataFrame:
    """A histogram of each numeric variable over its own range."""
    return H.auto_histograms(cars(spark, root), {c: c for c in DOUBLE_COLUMNS}, hint=10)


# Equivalent SQL (DuckDB dialect).

_NUM = (
    "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN CAST(trim({c}) AS DOUBLE) END"
)


def _int(c: str) -> str:
    return f"CAST(trunc({_NUM.format(c=c)}) AS INTEGER)"


_TYPED = f"""
WITH typed AS (
    SELECT car_id, {_NUM.format(c='mpg')} AS mpg, {_int('cylinders')} AS cylinders,
           {_NUM.format(c='displacement')} AS displacement, {_NUM.format(c='horsepower')} AS horsepower,
           {_int('weight')} AS weight, {_NUM.format(c='acceleration')} AS acceleration,
           {_int('model_year')} AS model_year
    FROM cars
)
"""

CARS_TYPED_SQL = _TYPED + "SELECT * FROM typed"

CARS_PER_MODEL_YEAR_SQL = _TYPED + "SELECT model_year, count(*) AS n FROM typed GROUP BY model_year"

CYLINDERS_PER_MODEL_YEAR_SQL = _TYPED + """
SELECT model_year, CAST(sum(cylinders) AS BIGINT) AS total_cylinders FROM typed GROUP BY model_year
"""

MODEL_YEAR_SHARES_SQL = _TYPED + """
SELECT model_year, n, total, ((20000 * n + total) // (2 * total)) / 100.0 AS pct
FROM (SELECT model_year, count(*) AS n, CAST(sum(count(*)) OVER () AS BIGINT) AS total
      FROM typed GROUP BY model_year)
"""

MODEL_YEAR_PIE_LAYOUT_SQL = _TYPED + """
, c AS (SELECT model_year, count(*) AS n FROM typed GROUP BY model_year),
r AS (SELECT model_year, n,
             CAST(row_number() OVER (ORDER BY n DESC, model_year ASC NULLS LAST) AS INTEGER) AS rank,
             coalesce(sum(n) OVER (ORDER BY n DESC, model_year ASC NULLS LAST
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
             sum(n) OVER () AS total
      FROM c)
SELECT model_year, n, rank, before / total AS start_fraction, before / total + n / total AS end_fraction FROM r
"""

ACCELERATION_HISTOGRAM_SQL = _TYPED + """
, bins AS (SELECT CAST(i AS INTEGER) AS bin, CAST(10 + 2 * i AS DOUBLE) AS x0, CAST(12 + 2 * i AS DOUBLE) AS x1
           FROM range(0, 10) r(i)),
vals AS (SELECT CAST(least(floor((acceleration - 10) / 2), 9) AS INTEGER) AS bin
         FROM typed WHERE acceleration >= 10 AND acceleration <= 30)
SELECT b.bin, b.x0, b.x1, count(v.bin) AS n
FROM bins b LEFT JOIN vals v ON v.bin = b.bin GROUP BY b.bin, b.x0, b.x1
"""
