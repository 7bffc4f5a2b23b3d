"""Exact copies against a plain version, with and without the split of frequent texts."""

from __future__ import annotations

import hashlib
import re

import pandas as pd
import pytest

from conftest import table_dirs
from mintaka.llm import exact_dedup, jobs


def plain_copies(docs: pd.DataFrame) -> pd.DataFrame:
    texts = docs["text"].fillna("")
    rows = pd.DataFrame({
        "doc_id": docs["doc_id"], "size": -texts.str.len(),
        "text_sha256": [hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", t).encode()).hexdigest() for t in texts],
    }).sort_values(["size", "doc_id"])
    groups = rows.groupby("text_sha256")["doc_id"]
    rows["keep_id"], rows["group_size"] = groups.transform("first"), groups.transform("size")
    rows["kept"] = rows["doc_id"] == rows["keep_id"]
    return rows.drop(columns="size")


def ordered(df: pd.DataFrame) -> pd.DataFrame:
    return df[["doc_id", "keep_id", "group_size", "kept", "text_sha256"]].sort_values("doc_id", ignore_index=True)


@pytest.mark.parametrize("root", table_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_whole_table(spark, root):
    got = jobs.exact_copies(spark, root).toPandas()
    pd.testing.assert_frame_equal(ordered(got), ordered(plain_copies(pd.read_parquet(f"{root}/documents.parquet"))))


@pytest.mark.parametrize("frequent", [1, 3, 1000])
def test_frequent_texts_and_others_are_judged_alike(spark, frequent):
    """Made-up texts in groups of one to 400 copies that differ in white space."""
    rows = [(1000 * g + i, " " * (i % 3) + f"text{g}\n" + "\t" * (i % 2)) for g, n in enumerate((400, 90, 30, 5, 2, 1, 1)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = exact_dedup.copies(docs, frequent=frequent).select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")
    pd.testing.assert_frame_equal(ordered(got.toPandas()), ordered(plain_copies(docs.toPandas())))


def test_found_frequent_text(spark):
    docs = spark.range(3000).selectExpr("if(id % 3 = 0, 'hot', string(id)) text_sha256").repartition(5)
    assert exact_dedup.frequent_digests(docs, 1).first()[0] == "hot"


def test_odd_rows(spark):
    """Nulls, repeated rows, a no-break space (not white space here) and columns named like the operator's own."""
    rows = [(None, "a b", 1), (4, "ab", 2), (4, "ab", 2), (None, "x", 3), (None, "x", 4), (7, None, 5), (6, "", 6), (5, " \n", 7), (8, "\xa0", 8), (9, "long " * 100_000, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    for frequent in (1, 1000):
        stay = exact_dedup.without_copies(docs, frequent)
        assert stay.columns == docs.columns
        assert sorted(r["kept"] for r in stay.collect()) in ([1, 3, 7, 8, 9], [1, 4, 7, 8, 9])
    assert exact_dedup.copies(docs.where("kept = 2")).where("kept").count() == 1


def test_empty_table(spark):
    assert exact_dedup.copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
