"""Licence mentions against a plain search, and notices that were edited."""

from __future__ import annotations

import re

import pandas as pd
import pytest

from conftest import table_dirs
from mintaka.llm import jobs
from mintaka.llm.license_scan import NOTICES, PHRASES, licences

MIT = next(text for text, label in NOTICES.items() if label == "mit")


def plain_mentions(text: str | None) -> tuple[int, int, int | None, int | None, str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        want = phrase.split()
        found = [i for i in range(len(words)) if words[i : i + len(want)] == want]
        places += found
        labels |= {label} if found else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def held_against(got: pd.DataFrame, texts: pd.Series, ids: pd.Series) -> None:
    columns = ["n_words", "n_base", "first_word", "last_word", "base_labels"]
    key = lambda row: tuple(-1 if pd.isna(x) else x for x in row)
    want = sorted((i, *key(plain_mentions(t))) for i, t in zip(ids, texts))
    assert sorted((r["doc_id"], *key(r[c] for c in columns)) for r in got.to_dict("records")) == want


@pytest.mark.parametrize("root", table_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_phrases_over_the_whole_table(spark, root):
    docs = pd.read_parquet(f"{root}/documents.parquet")
    got = jobs.licence_mentions(spark, root).toPandas()
    held_against(got, docs["text"], docs["doc_id"])
    assert got["score"].between(0, 1).all()
    assert all(set(filter(None, a.split(","))) <= set(b.split(",")) for a, b in zip(got["base_labels"], got["labels"]))


def test_odd_texts_and_edited_notices(spark):
    edited = MIT.replace("any person obtaining", "any natural person who is obtaining").replace("free of charge, ", "")
    texts = {
        1: "Under the MIT License! under the mit-license; Apache License, Version 2.0. CC-BY-NC",
        2: None, 3: "", 4: "under the mit", 5: "cc by nc " * 2000, 6: f"x y z\n{edited}\nthe end",
        7: "permission is hereby granted to enter the garden", 8: "Éunder the mit license", 9: " ".join(MIT.split()[::-1]),
        10: "under the mit license of the house", 11: "cc by cc by nc by nc",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    docs = docs.selectExpr("doc_id", "text", "'x' as row", "1 as runs", "'y' as id")
    got = licences(docs).toPandas()
    held_against(got, pd.Series(texts.values()), pd.Series(texts.keys()))
    labels = got.set_index("doc_id")["labels"]
    assert labels[1] == "apache-2,cc-by-nc,mit" and labels[6] == "mit"
    assert labels[[2, 3, 4, 7, 8, 9]].tolist() == [""] * 6


def test_similar_notices_are_told_apart(spark):
    start = "This work is licensed under a Creative Commons Attribution"
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
    rest = "General Public License as published by the Free Software Foundation, either version 3 of the License"
    use = "Permission to use, copy, modify, and distribute this software"
    want = {
        f"{gnu} {rest}": "gpl", f"{gnu} Lesser {rest}": "lgpl", f"{gnu} Affero {rest}": "agpl",
        f"{gnu.replace('program', 'library')} Lesser {rest}": "lgpl",
        f"{use} for any purpose with or without fee is hereby granted": "isc",
        f"{use.replace('and', 'and/or')} for any purpose with or without fee is hereby granted": "isc",
        f"{use} for any purpose without fee is hereby granted": "hpnd",
        f"{use} and its documentation for any purpose and without fee is hereby granted": "hpnd",
        f"{start} 4.0 International License.": "cc-by", f"{start}-NoDerivatives 4.0 International License.": "cc-by-nd", f"{start}-NonCommercial 4.0 International License.": "cc-by-nc",
        f"{start}-ShareAlike 4.0 International License.": "cc-by-sa", f"{start}-Share Alike 3.0 License": "cc-by-sa",
        f"{start}-Non-Commercial 3.0 License": "cc-by-nc", f"{start}-NonCommercial. {start}-ShareAlike.": "cc-by-nc,cc-by-sa",
    }
    got = licences(spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")).collect()
    assert [r["labels"] for r in sorted(got, key=lambda r: r["doc_id"])] == list(want.values())


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "cc by nc")] * 3 + [(None, "cc by nc")], "doc_id long, text string")
    assert [r["n_base"] for r in licences(docs).collect()] == [1] * 4
    assert licences(docs.limit(0)).count() == 0
