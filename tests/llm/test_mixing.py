"""Source mixing: targets, budgets and the mixed rows against plain versions."""

from __future__ import annotations

import re

import pandas as pd
import pytest

from conftest import table_dirs
from mintaka.llm import jobs, mixing

SCHEMA = "doc_id long, text string, source string, n_chars int, key string"


def plain_targets(sizes: dict[str | None, int], weights=(3, 1, 2), share=1.5, most=2) -> dict[str | None, float]:
    """Fill by weight; stop the sources that overflow and share their excess again, until none does."""
    names = sorted((x for x in sizes if x is not None)) + [None] * (None in sizes)
    weight = {x: weights[i % len(weights)] for i, x in enumerate(names)}
    left, open_names, out = share * sum(sizes.values()), list(names), {}
    while open_names:
        rate = left / sum(weight[x] for x in open_names)
        over = [x for x in open_names if weight[x] * rate > most * sizes[x]]
        if not over:
            return out | {x: weight[x] * rate for x in open_names}
        for x in over:
            out[x] = float(most * sizes[x])
            left -= out[x]
            open_names.remove(x)
    return out


@pytest.mark.parametrize("root", table_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_mix_of_the_whole_table(spark, root):
    docs = pd.read_parquet(f"{root}/documents.parquet")
    got = jobs.source_mix(spark, root).toPandas()
    sizes = docs["text"].map(lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")))
    assert sorted(zip(got["doc_id"], got["size"])) == sorted(zip(docs["doc_id"], sizes))
    assert ((0 <= got["taken"]) & (got["taken"] <= 2 * got["size"])).all()
    source = docs["source"].astype(object).where(docs["source"].notna(), None)
    totals = {x: int(sizes[source.isna() if x is None else source == x].sum()) for x in source.unique()}
    want = plain_targets(totals)
    groups = got.drop_duplicates("doc_id").merge(docs.assign(source=source).drop_duplicates("doc_id"), on="doc_id")
    for name, rows in groups.groupby("source", dropna=False):
        name = None if pd.isna(name) else name
        assert rows["source_size"].unique().tolist() == [totals[name]]
        assert rows["target"].iloc[0] == pytest.approx(want[name])
    taken = got.groupby(["source_size", "target"])["taken"].sum().reset_index()
    assert ((taken["target"] - taken["taken"]).abs() < 50).all()
    again = jobs.source_mix(spark, root).toPandas()
    order = lambda df: df.sort_values(list(df.columns), ignore_index=True)
    pd.testing.assert_frame_equal(order(got), order(again))


def test_mixed_rows_hold_the_words_that_the_sizes_promise(spark):
    rows = [(i, " ".join(f"w{i}" for _ in range(5 + i)), "big" if i % 4 else "small", 0, "k") for i in range(40)]
    rows += [(40, None, "big", None, None), (41, "", None, 0, "x"), (None, "two words", None, 9, "y"), (3, rows[3][1], "big", 0, "k")]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
    words = mixed.toPandas().assign(n=lambda d: d["text"].str.split().str.len()).groupby("doc_id", dropna=False)["n"].sum()
    sizes = mixing.mixed_sizes(docs).toPandas().groupby("doc_id", dropna=False)["taken"].sum()
    pd.testing.assert_series_equal(words, sizes[sizes > 0], check_names=False, check_dtype=False)


def test_no_words_at_all(spark):
    assert mixing.mixed_sizes(spark.createDataFrame([], SCHEMA)).count() == 0
    empty = spark.createDataFrame([(1, None, "a", None, None), (2, " ", None, None, None)], SCHEMA)
    assert [r["taken"] for r in mixing.mixed_sizes(empty).collect()] == [0, 0]
    assert mixing.mixed_documents(empty).count() == 0


def test_first_words_keeps_white_space(spark):
    df = spark.createDataFrame([(" a  b\nc d", 3), ("a b", 5), ("a b", 0)], "t string, n long")
    assert [r[0] for r in df.select(mixing.first_words(df["t"], df["n"])).collect()] == [" a  b\nc", "a b", ""]


def test_any_number_of_buckets_gives_the_same_mix(spark, monkeypatch):
    docs = spark.createDataFrame(
        [(i, "abc"[min(i % 7, 2)] if i % 11 else None, "word " * (i % 13)) for i in range(3000)], "doc_id long, source string, text string"
    )
    whole = sorted(map(tuple, mixing.mixed_sizes(docs).collect()))
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 4)
    assert sorted(map(tuple, mixing.mixed_sizes(docs).collect())) == whole
