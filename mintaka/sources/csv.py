"""CSV sources and sinks.

Exports are versioned: every write goes to a new sub-folder of the export
root and a small ``_LATEST`` file is switched to it only after the write has
committed.  Readers follow the pointer, so a new export replaces the earlier
one for every reader without any job deleting files, and a failed write never
leaves readers with half an export.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mintaka.session import read_text_file, write_text_file

LATEST = "_LATEST"


def read_csv_inferred(spark: SparkSession, path: str, names: Sequence[str] | None = None, trim: bool = True) -> DataFrame:
    """Headerless CSV with inferred types; values are trimmed unless ``trim=False``."""
    df = (
        spark.read.option("inferSchema", True)
        .option("ignoreLeadingWhiteSpace", trim)
        .option("ignoreTrailingWhiteSpace", trim)
        .csv(path)
    )
    return df.toDF(*names) if names else df


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header line, read with a declared schema; empty fields are null."""
    return spark.read.option("header", True).schema(schema).csv(path)


def read_plain_csv(spark: SparkSession, path: str, schema: str, header: bool) -> DataFrame:
    """CSV in which quotes are doubled inside quoted fields, which may hold line breaks and backslashes."""
    reader = spark.read.schema(schema).option("header", header).option("escape", '"')
    return reader.option("multiLine", True).option("lineSep", "\n").csv(path)


def write_csv_by_key(
    df: DataFrame,
    root: str,
    key: str,
    columns: Sequence[tuple[str, str]],
    order: Sequence[str] = (),
) -> str:
    """Write one CSV with a header per value of ``key`` as a new export version.

    ``columns`` maps frame columns to header names.  Each key's rows are
    gathered into one task (``repartition(key)``) so each key folder holds a
    single file; meant for per-key series whose size the calendar bounds.
    Returns the folder of the new version.
    """
    spark = df.sparkSession
    version = f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"
    out = df.select(F.col(key), *[F.col(src).alias(name) for src, name in columns])
    (
        out.repartition(key)
        .sortWithinPartitions(key, *order)
        .write.partitionBy(key)
        .option("header", True)
        .csv(version)
    )
    write_text_file(spark, f"{root.rstrip('/')}/{LATEST}", version)
    return version


def write_csv(df: DataFrame, root: str, partition_by: str | None = None) -> str:
    """Write ``df`` as CSV with a header as a new export version under ``root``.

    With ``partition_by`` there is one file per key value (see
    :func:`write_csv_by_key`); without it, every task writes its own part file
    of the version folder, so no single task has to hold the whole frame.
    Returns the folder of the new version.
    """
    if partition_by:
        cols = [(c, c) for c in df.columns if c != partition_by]
        return write_csv_by_key(df, root, partition_by, cols)
    spark = df.sparkSession
    version = f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"
    df.write.option("header", True).csv(version)
    write_text_file(spark, f"{root.rstrip('/')}/{LATEST}", version)
    return version


def read_csv_export(spark: SparkSession, root: str, key: str, schema: T.StructType) -> DataFrame:
    """Rows of the current export version; ``key`` comes from each file's folder."""
    version = read_text_file(spark, f"{root.rstrip('/')}/{LATEST}").strip()
    full = T.StructType(list(schema.fields) + [T.StructField(key, T.StringType())])
    return spark.read.option("header", True).schema(full).csv(version)


# Columns of a landed per-ticker daily bar file, in file order.
TICKER_FILE_SCHEMA = T.StructType(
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


def read_daily_bars(
    spark: SparkSession,
    folder: str,
    start=None,
    end=None,
    symbols: Sequence[str] | None = None,
    suffix: str = "_stock_data.csv",
) -> DataFrame:
    """Daily bars from landed per-ticker CSV files named ``<SYMBOL><suffix>``.

    The symbol comes from each file's name; rows are kept for ``start <= date
    < end`` when given.  All files are read in one scan, so the load is one
    job however many tickers there are.
    """
    raw = (
        spark.read.option("header", True)
        .option("pathGlobFilter", f"*{suffix}")
        .schema(TICKER_FILE_SCHEMA)
        .csv(folder)
        .select("*", F.col("_metadata.file_name").alias("__file"))
    )
    symbol = F.regexp_extract("__file", "^(.*)" + suffix.replace(".", r"\.") + "$", 1)
    bars = raw.select(
        symbol.alias("symbol"),
        F.col("Date").alias("bar_date"),
        F.col("Open").alias("open"),
        F.col("High").alias("high"),
        F.col("Low").alias("low"),
        F.col("Close").alias("close"),
        F.col("Adj Close").alias("adj_close"),
        F.col("Volume").alias("volume"),
    )
    if symbols is not None:
        bars = bars.filter(F.col("symbol").isin(list(symbols)))
    if start is not None:
        bars = bars.filter(F.col("bar_date") >= F.lit(start))
    if end is not None:
        bars = bars.filter(F.col("bar_date") < F.lit(end))
    return bars
