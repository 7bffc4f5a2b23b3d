"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints within three bits of each other differ in at most two bits
once the right third of the bits is left out.  So every fingerprint emits,
for each third left out, itself and all variants with one more bit flipped:
half the remaining radius.  Two close fingerprints meet in a variant, which
is the shuffle key.  Only fingerprints that collide are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintaka.llm.components import connected_components
from mintaka.llm.durable import written

MAX_BITS = 3
SHINGLE_WORDS = 3
SEED = 42
#: The parts of a fingerprint of which one is left out at a time, as (first bit, bits).
PARTS = ((0, 21), (21, 21), (42, 22))
BLOCK = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    Words are runs of anything but ASCII white space, A-Z in lower case.
    Every shingle counts, repeats included; a text shorter than a shingle is
    one shingle, and a text without words (or null) has fingerprint zero.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        tokens = [b" ".join(tokens)]
        words = 1
    total = len(tokens) - words + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, BLOCK):
        part = tokens[start : min(start + BLOCK, total) + words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(words))))
        count = len(part) - words + 1
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fp) of every row; fp is the fingerprint as a long."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, words) for x in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col)).alias("fp"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _variants(fp: str) -> F.Column:
    """Array of all variants of a fingerprint column, one third of the bits left out each time."""
    out = []
    for first, width in PARTS:
        kept = ((1 << 64) - 1) ^ (((1 << width) - 1) << first)
        base = F.col(fp).bitwiseAND(F.lit(_signed(kept)))
        out.append(base)
        out += [base.bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64) if kept >> i & 1]
    return F.array(*out)


def distances(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    """Differing bits of fingerprints held as signed integers."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _forest(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the same fingerprints as all close pairs do, fewer than there are fingerprints."""
    fps = np.unique(fps)
    group = np.arange(len(fps))
    links = []
    for i in range(1, len(fps)):
        near = np.flatnonzero(distances(fps[:i], fps[i]) <= max_bits)
        for g in np.unique(group[near]):
            if g != group[i]:
                links.append((int(fps[near[group[near] == g][0]]), int(fps[i])))
                group[group == max(g, group[i])] = min(g, group[i])
    return links


def _links_of_runs(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links among fingerprints that share a variant; rows come sorted by variant."""
    rest = np.empty((0, 2), np.int64)
    for batch in chain(batches, (None,)):
        rows = rest if batch is None else np.concatenate([rest, batch[["variant", "fp"]].to_numpy()])
        if not len(rows):
            continue
        cut = len(rows) if batch is None else int(np.searchsorted(rows[:, 0], rows[-1, 0]))
        rest, rows = rows[cut:], rows[:cut]
        starts = np.flatnonzero(np.r_[True, rows[1:, 0] != rows[:-1, 0]]) if len(rows) else np.empty(0, int)
        sizes = np.diff(np.r_[starts, len(rows)])
        two = starts[sizes == 2]
        a, b = rows[two, 1], rows[two + 1, 1]
        close = (distances(a, b) <= max_bits) & (a != b)
        links = [(a[close], b[close])]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            if found := _forest(rows[start : start + size, 1], max_bits):
                links.append(tuple(np.array(found, np.int64).T))
        yield pd.DataFrame({"a": np.concatenate([x for x, _ in links]), "b": np.concatenate([y for _, y in links])})


def close_fingerprints(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``max_bits`` (3 at most).

    Fingerprints that are equal count once, so a group of copies is one row.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    # each fingerprint grows to over a hundred rows, so they are spread over all tasks first
    tasks = int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = fps.select("fp").distinct().repartition(tasks)
    variants = spread.select("fp", F.explode(_variants("fp")).alias("variant"))
    return (
        variants.repartition("variant")
        .sortWithinPartitions("variant")
        .mapInPandas(lambda batches: _links_of_runs(batches, max_bits), "a long, b long")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """(id, fp, component) of every row: its fingerprint and the smallest id it is linked to.

    Links are chains of fingerprints within ``max_bits`` of each other.  Rows
    without words share fingerprint zero and are linked like any others.  A
    null id takes part but never names a component (null if no row of the
    component has an id); repeated rows each get their row.  Other columns
    of ``docs`` are not read.
    """
    prints = written(with_fingerprint(docs, id_col, text_col, words), "simhash")
    least = prints.groupBy("fp").agg(F.min("id").alias("low"))
    members = connected_components(close_fingerprints(prints, max_bits))
    rooted = (
        least.join(members, least.fp == members.node, "left")
        .select("fp", F.coalesce("root", "fp").alias("root"), "low")
    )
    lows = rooted.groupBy("root").agg(F.min("low").alias("component"))
    return prints.join(rooted.join(lows, "root").select("fp", "component"), "fp").select("id", "fp", "component")


def one_per_group(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each group of near-duplicates.

    Rows without a ``doc_id`` stay; rows that share one stay or go together.
    """
    found = near_duplicates(docs, words=words, max_bits=max_bits)
    extra = found.where(F.col("id") != F.col("component")).select(F.col("id").alias("doc_id"))
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
