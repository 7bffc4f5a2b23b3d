"""Language identification: exact gradients, held-out accuracy, whole texts."""

from __future__ import annotations

import numpy as np
import pandas as pd

from conftest import table_dirs
from mintaka.llm import jobs, language_id


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    w = {k: v.astype(np.float64) for k, v in language_id.start_weights(3, units=4).items()}
    x, labels = rng.integers(97, 100, (6, 5)), np.array([0, 1, 2, 0, 1])
    _, slopes = language_id.gradients(w, x, labels)
    for name in w:
        for _ in range(4):
            at = tuple(int(rng.integers(n)) if i or "in" not in name else int(rng.integers(97, 100)) for i, n in enumerate(w[name].shape))
            old, step, losses = w[name][at], 1e-2, []
            for sign in (1, -1):
                w[name][at] = old + sign * step
                losses.append(language_id.gradients(w, x, labels)[0])
            w[name][at] = old
            assert abs((losses[0] - losses[1]) / (2 * step) - slopes[name][at]) < 2e-4, name


def test_held_out_accuracy(spark):
    for root in table_dirs():
        docs = pd.read_parquet(f"{root}/documents.parquet")
        got = jobs.document_languages(spark, root).toPandas()
        assert len(got) == len(docs) and got["score"].between(0, 1).all()
        unique = docs.drop_duplicates("doc_id", keep=False)
        both = got[got["held_out"]].merge(unique[unique["lang"].notna() & unique["text"].fillna("").str.contains("[a-z]")], on="doc_id")
        assert len(both) > 50 and (both["lang"] == both["lang_pred"]).mean() > 0.95


def test_odd_texts_and_every_part_of_a_text_counts(spark):
    english, german = "the cat and the dog with this and that ", "der hund und die katze nicht mit einer "
    rows = [(i, (english if i % 2 else german) * 3, "en" if i % 2 else "de") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs)
    texts = [None, "", "123 !?", english, german, german + english * 200, "é"]
    odd = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = {r["doc_id"]: r["p"] for r in odd.select("doc_id", language_id.predicted(model, odd["text"]).alias("p")).collect()}
    assert [got[i]["lang"] for i in range(6)] == ["und", "und", "und", "en", "de", "en"]
    assert got[0]["score"] == 0.0 and got[6]["lang"] in ("en", "de")


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    model = language_id.fit(docs)
    assert [tuple(r["p"]) for r in docs.select(language_id.predicted(model, docs["text"]).alias("p")).collect()] == [("und", 0.0)]
    assert docs.limit(0).select(language_id.predicted(model, docs["text"]).alias("p")).count() == 0
