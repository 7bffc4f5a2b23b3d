"""Spelling variants: words one edit apart, grouped under their common form.

The vocabulary is laid out in sorted lists of words that share their first
half, and again backwards, so that any two words one edit apart meet in one
list.  A list is compared with each of its words by dynamic programming: the
banded row of the edit matrix for a shared prefix is computed once for all
words behind it (neighbours' common prefixes say where it changes), and a
range whose prefix is already more than one edit away is skipped whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintaka.llm.durable import written

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: A word's form has at least so many times its occurrences.
RATIO = 10
#: Lists of more words than this are dealt to shorter ones that share more letters.
LONG_LIST = 20_000
#: Letters of the lists that are scanned together, and words compared with them at a time.
SCAN_LETTERS = 1 << 21
SCAN_WORDS = 1 << 12
#: Distinct words that a task counts before it hands them on.
HELD_WORDS = 1 << 16


def word_counts(docs: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n): the words of all texts with their occurrences, A-Z in lower case.

    Shorter and rarer words are left out; a null text has no words.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for text in chain.from_iterable(batch["text"].dropna() for batch in batches):
            counts.update(w for w in LETTERS.findall(text.encode().lower().decode()) if len(w) >= least_letters)
            if len(counts) > HELD_WORDS:
                yield pd.DataFrame(counts.items(), columns=["word", "n"])
                counts.clear()
        yield pd.DataFrame(counts.items(), columns=["word", "n"])

    counts = docs.select("text").mapInPandas(counted, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _lists(words: DataFrame) -> DataFrame:
    """(block, backwards, m, text, n): every word in the lists where its near words may be.

    For a pair whose shorter word has m letters, the edit leaves either the
    first m // 2 letters alone or the last m - m // 2.
    """
    rows = words.select(
        "n", F.explode(F.array(F.struct(F.lit(False).alias("backwards"), F.col("word").alias("text")),
                               F.struct(F.lit(True).alias("backwards"), F.reverse("word").alias("text")))).alias("w"),
        F.length("word").alias("size"),
    ).select("n", "w.*", F.explode(F.array("size", F.col("size") - 1)).alias("m")).where("m > 0")
    rows = rows.withColumn("head", F.expr("if(backwards, m - m div 2, m div 2)").cast("int"))
    rows = rows.withColumn("block", F.concat_ws(" ", "m", "backwards", F.expr("left(text, head)")))
    long = rows.groupBy("block").count().where(F.col("count") > LONG_LIST).select("block", F.lit(True).alias("long"))
    # in a long list, what follows the shared letters is halved once more
    half = "(m - head) div 2"
    finer = F.array(
        F.concat_ws(" ", "block", F.lit("then"), F.expr(f"substr(text, head + 1, {half})")),
        F.concat_ws(" ", "block", F.lit("last"), F.expr(f"right(text, m - head - {half})")),
    )
    blocks = F.when(F.col("long"), finer).otherwise(F.array("block"))
    return rows.join(long, "block", "left").select(F.explode(blocks).alias("block"), "backwards", "m", "text", "n")


def near_pairs(words: np.ndarray, starts: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (a, b) of words exactly one edit apart, in both directions.

    ``words`` holds sorted lists of distinct words one after the other, which
    begin at ``starts``; words of a list share their first ``shared`` letters.
    """
    count = len(words)
    sizes = np.char.str_len(words)
    letters = np.zeros((count, sizes.max() + 2), np.uint32)
    letters[:, :-2] = words.astype(f"U{sizes.max()}").view(np.uint32).reshape(count, -1)
    common = np.r_[0, (letters[1:] != letters[:-1]).argmax(axis=1)]
    turns = np.argsort(common, kind="stable")  # where the letter after a common prefix changes, by its length
    ends = np.r_[starts[1:], count]
    own = np.repeat(np.arange(len(starts)), ends - starts)
    found = [np.empty((2, 0), np.int64)]
    for first in range(0, count, SCAN_WORDS):
        q = np.arange(first, min(first + SCAN_WORDS, count))
        low, high = starts[own[q]], ends[own[q]]
        # the band of the edit matrix: distances of the prefix to q's first depth - 1, depth and depth + 1 letters
        a, b, c = (np.full(len(q), x, np.int8) for x in (1 if shared else 2, 0, 1))
        for depth in range(shared, letters.shape[1] - 1):
            over = sizes[low] == depth
            gap = sizes[q] - depth
            one = over & (np.select([gap == -1, gap == 0, gap == 1], [a, b, c], 2) == 1)
            found.append(np.array([q[one], low[one]]))
            low = low + over
            at = turns[slice(*np.searchsorted(common, [depth, depth + 1], sorter=turns))]
            left = np.searchsorted(at, low, "right")
            parts = np.where(low < high, np.searchsorted(at, high, "left") - left + 1, 0)
            row = np.repeat(np.arange(len(q)), parts)
            if not len(row):
                break
            part = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
            at = np.r_[at, 0]
            next_low = np.where(part == 0, low[row], at[left[row] + part - 1])
            high = np.where(part == parts[row] - 1, high[row], at[np.minimum(left[row] + part, len(at) - 1)])
            q, low, a, b, c = q[row], next_low, a[row], b[row], c[row]
            letter = letters[low, depth]
            a = np.minimum(a + (letter != letters[q, depth - 1]), b + 1)
            b = np.minimum(np.minimum(b + (letter != letters[q, depth]), c + 1), a + 1)
            c = np.minimum(c + (letter != letters[q, depth + 1]), b + 1)
            go = (np.minimum(np.minimum(a, b), c) <= 1) & ((high - low > 1) | (low != q))
            q, low, high, a, b, c = (x[go] for x in (q, low, high, a, b, c))
    return tuple(np.concatenate(found, axis=1))


def _starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.r_[len(values) > 0, values[1:] != values[:-1]])


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Near pairs within lists; the rows come sorted by block and text."""
    rest = None
    for batch in chain(batches, (None,)):
        rows = pd.concat([x for x in (rest, batch) if x is not None], ignore_index=True)
        starts = _starts(rows["block"].to_numpy())
        if batch is not None and len(rows):  # the last list may go on in the next batch
            rest, rows, starts = rows[starts[-1] :], rows[: starts[-1]], starts[:-1]
        sizes = np.diff(np.r_[starts, len(rows)])
        rows = rows[np.repeat(sizes > 1, sizes)]
        # lists are scanned together if their words have about one length, up to so many letters
        m = rows["m"].to_numpy()
        ends = _starts(rows["block"].to_numpy())
        turns = np.cumsum(m + 1) // SCAN_LETTERS
        cuts = ends[np.r_[True, (m[ends[1:]] != m[ends[:-1]]) | (turns[ends[1:]] != turns[ends[:-1]])]] if len(m) else ends
        for low, high in zip(cuts, np.r_[cuts[1:], len(m)]):
            part = rows[low:high]
            a, b = near_pairs(part["text"].to_numpy(str), ends[(ends >= low) & (ends < high)] - low, int(m[low]) // 2)
            yield pd.DataFrame({
                "backwards": part["backwards"].to_numpy()[a], "word": part["text"].to_numpy()[a],
                "near": part["text"].to_numpy()[b], "n": part["n"].to_numpy()[b],
            })


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, n): all ordered pairs of distinct words one edit apart; ``n`` is that of ``near``."""
    found = (
        _lists(words)
        .repartition("block")
        .sortWithinPartitions("block", "text")
        .mapInPandas(_scan, "backwards boolean, word string, near string, n long")
    )
    forwards = [F.when(F.col("backwards"), F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("word", "near")]
    return found.select(*forwards, "n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last form that each word leads to; each pass doubles the steps taken."""
    while True:
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = written(
            forms.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")),
            "spelling_roots",
        )
        forms = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return forms


def variants(counts: DataFrame) -> DataFrame:
    """Every word's usual form, and the root that forms lead to.

    ``counts`` holds distinct words and their occurrences ``n``; rows with a
    null or empty word are left out, other columns are not read.  A form is
    the near word with most occurrences (ties: the first in code-point
    order), if it has at least ``RATIO`` times those of the word.  Columns:
    word, form, root (the word itself if it has no form), n, n_near, form_n.
    """
    words = written(counts.where("word != ''").select("word", F.col("n").cast("long").alias("n")), "spelling_words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), F.col("near").alias("near"))).alias("best")
    )
    usual = -F.col("best.less") >= RATIO * F.col("n")
    judged = written(
        words.join(best, "word", "left").select(
            "word", F.when(usual, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, -F.col("best.less")).alias("form_n"),
        ),
        "spelling_forms",
    )
    roots = _roots(judged.where("form is not null").select("word", F.col("form").alias("root")))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
