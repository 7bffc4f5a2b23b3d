"""Vectors stored as lines of whitespace-separated numbers.

A line is split at runs of white space (spaces or tabs, ends ignored).  It is
a vector when it has the expected number of tokens and every token is a
finite decimal number; other lines are skipped.  Parsing is a pure column
expression, so it runs inside the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintaka.functions.expressions import NUMBER


def split_numbers(line: Column | str) -> Column:
    """Tokens of a line split at runs of white space, leading and trailing blanks dropped."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+")


def parse_points(lines: DataFrame, dim: int) -> DataFrame:
    """``point_id, vec`` for every well-formed line of ``dim`` numbers.

    One pattern over the whole line decides; only lines with a number long
    enough to overflow are also checked value by value.
    """
    line = F.col("line")
    values = split_numbers(line).cast("array<double>")
    well_formed = line.rlike(rf"^\s*{NUMBER}(?:\s+{NUMBER}){{{dim - 1}}}\s*$")
    may_overflow = line.rlike(r"[eE]\+?[0-9]{3}|[0-9]{300}")
    finite = F.forall(values, lambda x: F.abs(x) < float("inf"))
    return lines.where(F.when(well_formed, ~may_overflow | finite)).select("point_id", values.alias("vec"))


def parse_seeds(lines: DataFrame) -> DataFrame:
    """``seed_set, cluster, centroid``; the cluster id is the line number."""
    return lines.select(
        "seed_set",
        F.col("line_no").cast("int").alias("cluster"),
        F.transform(split_numbers("line"), lambda t: t.cast("double")).alias("centroid"),
    )


def read_vectors(spark: SparkSession, path: str, dim: int) -> DataFrame:
    """Vectors from text files, one per line, from any Hadoop URI."""
    lines = spark.read.text(path).select(F.monotonically_increasing_id().alias("point_id"), F.col("value").alias("line"))
    return parse_points(lines, dim)


def read_centroids(spark: SparkSession, path: str, seed_set: str) -> DataFrame:
    """Seed centroids from one text file; the line number is the cluster id."""
    text = spark.read.text(path, wholetext=True)
    lines = text.select(F.posexplode(F.split(F.col("value"), "\n")).alias("line_no", "line")).filter(
        F.trim("line") != ""
    )
    return parse_seeds(lines.withColumn("seed_set", F.lit(seed_set)))
