"""Quality rules: figures against a plain count, and verdicts on texts made up for the test."""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
import pytest

from conftest import table_dirs
from mintaka.llm import jobs, quality_rules

PROSE = (
    "The river ran past the old mill and the children watched a heron wait in the shallow water while their "
    "mother read a letter aloud from the bench under the willow tree on the far bank of the village."
)
ODD = [
    None, "", " \n\t ", "one", "word " * 50, "a b c d e f g h " * 3, "x\ny\nx\n\n\nx", "x y z", "#*$%&|<>\n",
    PROSE, "\n".join([PROSE] * 3), "1 2 3 4 5 6 7 8 9 1 2 3 4 5 6 7 8", "é ü \U0001f600 ß",
]


def plain_figures(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    seen: set[str] = set()
    again = 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": again,
        "n_repeat_words": len(covered),
    }


def test_figures_of_odd_texts(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    got = docs.select("doc_id", quality_rules.figures(docs["text"]).alias("f")).select("doc_id", "f.*").toPandas()
    for row in got.to_dict("records"):
        want = plain_figures(ODD[row["doc_id"]])
        assert {k: row[k] for k in want} == want, ODD[row["doc_id"]]


@pytest.mark.parametrize("root", table_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_figures_and_base_rule_over_the_whole_table(spark, root):
    docs = pd.read_parquet(f"{root}/documents.parquet")
    got = jobs.quality_verdicts(spark, root).toPandas()
    want = pd.DataFrame([plain_figures(t) for t in docs["text"]]).assign(doc_id=docs["doc_id"])
    failed = (want["n_words"] < 20) | (100 * want["n_repeat_words"] > 30 * want["n_words"])
    want["base_failed"] = failed
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    order = lambda df: df[columns].sort_values(columns, ignore_index=True)
    pd.testing.assert_frame_equal(order(got), order(want), check_dtype=False)
    assert not (got["kept"] & got["base_failed"]).any()


def test_verdicts_follow_the_labels(spark):
    """Held against labels that the rules never see."""
    root = table_dirs()[0]
    got = jobs.quality_verdicts(spark, root).drop("quality").toPandas()
    labels = pd.read_parquet(f"{root}/labels.parquet")
    both = got[~got["base_failed"]].merge(labels, on="doc_id")
    assert both.loc[both["quality"] == 1, "kept"].mean() > 0.98
    assert both.loc[both["quality"] == 0, "kept"].mean() < 0.05


def test_junk_goes_and_prose_stays_with_all_columns(spark):
    junk = " ".join(f"word{i}###" for i in range(40))
    rows = [(i, PROSE.replace("river", f"river{i}"), "a") for i in range(30)] + [(99, junk, "b"), (100, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, figures string")  # a column name used within
    kept = quality_rules.good_documents(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(30))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality_rules.judged(docs).count() == 0
