"""Reading the landed Parquet tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(root, name))
