"""Choosing documents like a target set by importance resampling.

Two generative models of hashed words and word pairs are counted: one over
the target documents, one over all raw text.  A document's weight is the
ratio of its likelihoods under them.  Adding Gumbel noise to the logarithm of
the weights and taking the k largest draws k documents without replacement,
in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintaka.llm.durable import written

BUCKETS = 10_000
SEED = 42
#: Values among which the cut is looked up in one pass.
BINS = 4096
#: Words that are hashed at a time.
BLOCK = 1 << 18


def gram_counts(text: str | None, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, count) of the text's words and pairs of neighbouring words, A-Z in lower case."""
    words = (text or "").encode().lower().split()
    total = np.zeros(buckets, np.int64)
    last = np.empty(0, np.uint64)
    for at in range(0, len(words), BLOCK):
        part = words[at : at + BLOCK]
        single = np.fromiter(map(xxhash.xxh64_intdigest, part, repeat(SEED)), np.uint64, len(part))
        chain = np.concatenate([last, single])
        pairs = (chain[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ chain[1:]
        total += np.bincount((np.concatenate([single, pairs]) % np.uint64(buckets)).astype(np.int64), minlength=buckets)
        last = single[-1:]
    found = np.flatnonzero(total)
    return found, total[found]


def count_models(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Gram counts (2, buckets) over all rows of (text, target): of the target rows, and of all."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, buckets), np.int64)
        for batch in batches:
            for text, target in zip(batch["text"], batch["target"]):
                found, counts = gram_counts(text, buckets)
                totals[1, found] += counts
                if target:
                    totals[0, found] += counts
        used = np.flatnonzero(totals[1])
        yield pd.DataFrame({"bucket": used, "target": totals[0, used], "raw": totals[1, used]})

    sums = docs.select("text", "target").mapInPandas(count, "bucket long, target long, raw long")
    out = np.zeros((2, buckets), np.int64)
    for r in sums.groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw")).collect():
        out[:, r["bucket"]] = r["target"], r["raw"]
    return out


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """Log of each gram's probability in the target model over that in the raw one."""
    smooth = counts + 1.0
    target, raw = smooth / smooth.sum(axis=1, keepdims=True)
    return np.log(target / raw)


def _cut(keys: DataFrame, k: int) -> float:
    """The k-th largest ``key``: each pass counts keys in equal bins and goes on inside the bin that holds it."""
    low, high, rows = keys.agg(F.min("key"), F.max("key"), F.count("key")).first()
    if rows <= k:
        return float("-inf")
    while True:
        inside = keys.where(F.col("key").between(low, high))
        width = (high - low) / BINS
        if width == 0 or low + width == low:
            return low
        place = F.least(F.floor((F.col("key") - low) / width), F.lit(BINS - 1))
        bins = inside.groupBy(place.alias("bin")).agg(F.count("key").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
        for r in sorted(bins.collect(), key=lambda r: -r["bin"]):
            if k <= r["n"]:
                low, high = r["low"], r["high"]
                break
            k -= r["n"]
        if k == 1:
            return high
        if low == high:
            return low


def resampled(docs: DataFrame, share: float, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """(doc_id, log_weight, key) of the documents drawn: ``share`` of all rows, rounded up.

    ``docs`` holds doc_id, text and target, a boolean that is true for the
    documents to resemble (null counts as false).  ``log_weight`` is the log
    likelihood ratio of the whole text; ``key`` adds the Gumbel noise, which
    is drawn from a hash of doc_id and text and so is the same on every run.  Texts without words have weight 0.  Rows with equal keys at the cut
    are all drawn.  A share of 0 draws nothing.
    """
    ratios = log_ratios(count_models(docs, buckets))

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            found, counts = gram_counts(text, buckets)
            out.append(float(ratios[found] @ counts))
        return pd.Series(out, dtype="float64")

    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    scored = written(
        docs.select("doc_id", weigh("text").alias("log_weight"), (-F.log(-F.log(uniform))).alias("noise")), "importance"
    ).select("doc_id", "log_weight", (F.col("log_weight") + F.col("noise")).alias("key"))
    wanted = int(np.ceil(share * scored.count()))
    return scored.where(F.col("key") >= _cut(scored, wanted) if wanted else F.lit(False))
