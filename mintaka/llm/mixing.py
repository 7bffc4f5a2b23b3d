"""Mixing sources to target weights: each source gives an exact number of words.

Documents are ordered within their source by a hash-random key.  The range of
keys is cut into equal buckets, and those lie in equal regions.  Prefix sums
over the regions' word counts, and over the buckets of each region, find the
bucket in which a source's budget ends, and only that bucket is sorted.  So
no task sums up more than about the square root of a source's buckets.  What remains is one small row per source: how many whole epochs it
gives, and the key at which the last, partial one stops.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintaka.llm.durable import written

WORD = r"[^\x20\x09-\x0D]+"
#: Documents per bucket of the key range, on average.
BUCKET_ROWS = 4096


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(totals: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """``totals`` (source, source_size) with each source's target number of words.

    Sources take the weights in turn, in the code point order of their names,
    null last.  Together they get ``share`` of all words; a source stops at
    ``max_epochs`` times its size and the excess goes to the others by weight.
    In the order of size per weight, a source reaches its stop if it does so
    with all that is left for it and those after it.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    stop = F.col("source_size") * float(max_epochs)
    everyone = Window.partitionBy()
    filling = Window.orderBy("fill", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda x: F.coalesce(F.sum(x).over(filling), F.lit(0.0))
    rate = (F.sum("source_size").over(everyone) * float(share) - before("stop")) / (
        F.sum("weight").over(everyone) - before("weight")
    )
    open_rate = F.min_by(F.when(F.col("fill") > F.col("rate"), F.col("rate")), F.when(F.col("fill") > F.col("rate"), F.col("place")))
    return (
        totals.withColumns({"weight": weight, "stop": stop})
        .withColumn("fill", F.col("stop") / F.col("weight"))
        .withColumns({"rate": rate, "place": F.row_number().over(Window.orderBy("fill", F.col("source").asc_nulls_last()))})
        .withColumn("open_rate", open_rate.over(everyone))
        .withColumn("target", F.least("stop", F.coalesce(F.col("weight") * F.col("open_rate"), F.col("stop"))))
        .select("source", "source_size", "target")
    )


def epochs(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2) -> DataFrame:
    """One row per source: its size and target, whole epochs, and where the partial epoch stops.

    ``sizes`` holds (source, size, key) of every document.  Documents with a
    key below ``cut_key`` are in the partial epoch whole, those at it with
    ``cut_words`` words.  Rows that are equal in every column share a key and
    split the last words evenly, rounded down.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    totals = written(totals.coalesce(1), "mixing_totals")
    rows = totals.agg(F.sum("rows")).first()[0] or 0
    bits = max(1, (rows // BUCKET_ROWS).bit_length())
    budget = F.floor("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    plan = written(
        targets(totals, weights, share, max_epochs)
        .withColumn("whole", whole)
        .withColumn("rest", budget - F.col("whole") * F.col("source_size"))
        .coalesce(1),
        "mixing_targets",
    )
    bucket = F.shiftright("key", 64 - bits)
    placed = sizes.withColumn("bucket", bucket)
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    upto = lambda place, *within: F.sum("words").over(Window.partitionBy("source", *within).orderBy(place)) - F.col("words")
    sums = placed.groupBy("source", "bucket").agg(F.sum("size").alias("words")).withColumn("region", F.shiftright("bucket", bits // 2))
    regions = (
        sums.groupBy("source", "region").agg(F.sum("words").alias("words"))
        .select("source", "region", upto("region").alias("before_region"))
    )
    buckets = sums.withColumn("inside", upto("bucket", "region"))
    buckets = buckets.join(regions, same(buckets, regions) & (buckets["region"] == regions["region"])).select(
        buckets["source"], "bucket", "words", (F.col("before_region") + F.col("inside")).alias("before")
    )
    last = (
        buckets.join(plan, same(buckets, plan))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select(plan["source"], "bucket", (F.col("rest") - F.col("before")).alias("left"))
    )
    last = written(last.coalesce(1), "mixing_buckets")
    keyed = (
        placed.join(last, same(placed, last) & (placed["bucket"] == last["bucket"]))
        .groupBy(last["source"], "left", "key").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("copies"))
    )
    before = F.sum("words").over(Window.partitionBy("source").orderBy("key")) - F.col("words")
    cuts = (
        keyed.withColumn("before", before)
        .where((F.col("before") <= F.col("left")) & (F.col("left") < F.col("before") + F.col("words")))
        .select("source", F.col("key").alias("cut_key"), F.floor((F.col("left") - F.col("before")) / F.col("copies")).alias("cut_words"))
    )
    return written(
        plan.join(cuts, same(plan, cuts), "left").select(plan["source"], "source_size", "target", "whole", "cut_key", "cut_words").coalesce(1),
        "mixing_epochs",
    )


def order_key(docs: DataFrame) -> Column:
    """The hash-random place of a row, the same on every run."""
    return F.xxhash64(F.lit("mix"), *(docs[c] for c in ("doc_id", "source", "text")))


def partial_words(size: Column, key: Column, plan: DataFrame) -> Column:
    """Words of a document in its source's partial epoch."""
    return F.when(key < plan["cut_key"], size).when(key == plan["cut_key"], plan["cut_words"]).otherwise(0)


def mixed_sizes(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every row.

    ``taken`` counts the words that the mix takes of the document, repeats
    included.  A null text has size 0; a null source is a source of its own;
    a null ``doc_id`` takes part.  Columns other than doc_id, source and text
    are not read.
    """
    sizes = written(
        docs.select("doc_id", "source", word_count(docs["text"]).alias("size"), order_key(docs).alias("key")), "mixing_sizes"
    )
    plan = epochs(sizes, weights, share, max_epochs)
    taken = plan["whole"] * sizes["size"] + partial_words(sizes["size"], sizes["key"], plan)
    return sizes.join(plan, sizes["source"].eqNullSafe(plan["source"])).select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its first ``count`` words, white space as it was."""
    parts = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(parts, F.lit(1), count.cast("int")), "")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated for every epoch that takes them.

    A source's last document may be cut after some words; ``n_chars``, if
    there is such a column, then follows its text.  Documents without words
    are left out.  All columns of ``docs`` are kept.
    """
    measured = docs.select(F.struct(*docs.columns).alias("doc"), word_count(docs["text"]).alias("size"), order_key(docs).alias("key"))
    plan = epochs(measured.select("doc.source", "size", "key"), weights, share, max_epochs)
    part = partial_words(measured["size"], measured["key"], plan)
    words = F.concat(F.array_repeat("size", plan["whole"].cast("int")), F.array(part.cast("long")))
    taken = (
        measured.join(plan, measured["doc.source"].eqNullSafe(plan["source"]))
        .select("doc", "size", F.explode(words).alias("words"))
        .where("words > 0")
    )
    cut = F.col("words") < F.col("size")
    text = F.when(cut, first_words(F.col("doc.text"), F.col("words"))).otherwise(F.col("doc.text"))
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(cut, F.length(text)).otherwise(F.col("doc.n_chars")).cast(docs.schema["n_chars"].dataType)
    return taken.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))
