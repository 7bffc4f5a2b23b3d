"""Spelling variants against an edit-distance search over all pairs of words."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from mintaka.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    forms, out = {}, {}
    for w, n in counts.items():
        near = sorted((-m, v) for v, m in counts.items() if one_edit(w, v))
        forms[w] = near[0][1] if near and -near[0][0] >= spelling.RATIO * n else None
        out[w] = (n, len(near))
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, *out[w], counts.get(forms[w]))
    return out


def found(spark, counts: dict[str, int]) -> dict[str, tuple]:
    rows = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(rows) == len(counts)
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}


@pytest.mark.parametrize("long_list, scan", [(20_000, 1 << 21), (3, 40)])
def test_all_pairs(spark, monkeypatch, long_list, scan):
    """Made-up words of few letters, so that most have near ones; short lists and long ones dealt anew."""
    monkeypatch.setattr(spelling, "LONG_LIST", long_list)
    monkeypatch.setattr(spelling, "SCAN_LETTERS", scan)
    rng = np.random.default_rng(3)
    words = {"".join(w) for w in product("ab", repeat=7)} | {"".join(rng.choice(list("aéz"), rng.integers(1, 12))) for _ in range(300)}
    counts = {w: int(10 ** rng.uniform(0.4, 6)) for w in sorted(words)}
    assert found(spark, counts) == plain_variants(counts)


def test_chain_of_forms_and_odd_words(spark):
    counts = {"harbour": 10**6, "harbur": 10**4, "harbr": 10**2, "habr": 10, "hbr": 1, "x" * 50_000: 2, "x" * 49_999: 40, "ÿ": 3}
    got = found(spark, counts)
    assert got["hbr"][:2] == ("habr", "harbour")
    assert got == plain_variants(counts)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([("Harbour harbour, ÉTUDES-ÉTUDES x1harbours", 1), (None, 2), ("", 3), ("short short", 4)], "text string, n int")
    assert {tuple(r) for r in spelling.word_counts(docs).collect()} == {("harbour", 2)}
    assert {tuple(r) for r in spelling.word_counts(docs, 6, 1).collect()} == {("harbour", 2), ("harbours", 1), ("Études", 2)}


def test_empty_table(spark):
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).count() == 0
