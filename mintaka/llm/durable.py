"""Intermediate tables that survive the loss of executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mintaka.session import new_run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a new Parquet folder on shared storage and read it back.

    Later passes read the files instead of repeating the work, also after an
    executor is lost.  The folder lies under ``spark.checkpoint.dir``; the
    cluster's own housekeeping of that folder removes it.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
