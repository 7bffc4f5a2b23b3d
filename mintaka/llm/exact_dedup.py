"""Exact copies of documents, with the most frequent texts split off before the shuffle.

Texts are compared by the digest of what is left without white space.  A
shuffle on digests would send all copies of one text to one task, so
Misra-Gries counters (Spark's frequent-item sketch) first find the digests
that many rows share.  An exact pass over those rows confirms them and picks
the row that stays; the few winners are broadcast, and their copies are
settled where they lie.  All other digests are shuffled as usual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintaka.llm.durable import written

SPACE = " \t\n\x0b\f\r"
#: Digests that are settled without a shuffle, at most: so many rows are broadcast.
FREQUENT = 1000
#: Counters of a sketch. A digest held by more than about 1/500 of all rows never escapes them.
COUNTERS = 2048
#: Sketches of the tasks are merged in so many groups before the last merge.
MERGES = 64


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without ASCII white space, in lowercase hex; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SPACE}]+", ""), 256)


def frequent_digests(digests: DataFrame, most: int = FREQUENT) -> DataFrame:
    """The ``most`` values of ``text_sha256`` that seem to be held by the most rows."""
    tasks = digests.groupBy(F.pmod(F.spark_partition_id(), F.lit(MERGES)).alias("merge")).agg(
        F.expr(f"approx_top_k_accumulate(text_sha256, {COUNTERS})").alias("sketch")
    )
    merged = tasks.groupBy(F.lit(True)).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {COUNTERS}), {most})").alias("top"))
    return merged.select(F.explode("top.item").alias("text_sha256"))


def copies(docs: DataFrame, keep: Sequence[str] = ("doc_id",), frequent: int = FREQUENT) -> DataFrame:
    """One row per document: its digest, its group of equal texts and whether it stays.

    Columns: ``doc`` (the columns ``keep`` of ``docs``), ``text_sha256``,
    ``keep_id`` (``doc_id`` of the row that stays), ``group_size``, ``kept``.
    The longest original text of a group stays, then the smallest ``doc_id``;
    null ids come last.  One row of each group stays, also if rows repeat
    with their id.  Null, empty and blank texts are equal to each other.
    """
    digests = written(
        docs.select(
            F.struct(*keep).alias("doc"),
            text_digest(F.col("text")).alias("text_sha256"),
            F.struct(
                (-F.length(F.coalesce("text", F.lit("")))).alias("shortness"),
                F.col("doc_id").isNull().alias("no_id"),
                F.col("doc_id").alias("id"),
                F.monotonically_increasing_id().alias("row"),
            ).alias("place"),
        ),
        "exact_copies",
    )
    suspects = digests.join(F.broadcast(frequent_digests(digests, frequent)), "text_sha256", "left_semi")
    # written, as counters may name other texts when they run again
    winners = written(
        suspects.groupBy("text_sha256")
        .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1"),
        "frequent_texts",
    )
    marked = digests.join(F.broadcast(winners), "text_sha256", "left")
    group = Window.partitionBy("text_sha256")
    others = marked.where("group_size is null").select(
        "doc", "text_sha256", "place",
        F.min("place").over(group).alias("first"),
        F.count(F.lit(1)).over(group).alias("group_size"),
    )
    return marked.where("group_size is not null").select(others.columns).unionByName(others).select(
        "doc", "text_sha256", F.col("first.id").alias("keep_id"), "group_size",
        (F.col("place.row") == F.col("first.row")).alias("kept"),
    )


def without_copies(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    return copies(docs, docs.columns, frequent).where("kept").select("doc.*")
