"""Importance resampling against a plain version, on texts made up for the test."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import xxhash

from mintaka.llm import importance, jobs

GOOD = "the harbour was calm and the boats came home with nets full of silver fish".split()
BAD = "buy cheap pills now click here win cash prize offer deal bonus free spin today".split()


def made_up_docs() -> list[tuple[int, str | None, bool | None]]:
    rng = np.random.default_rng(1)
    rows = []
    for i in range(200):
        words = rng.choice(GOOD if i % 2 else BAD, 30)
        rows.append((i, " ".join(words), True if i % 2 and i < 80 else None))
    return [*rows, (200, None, None), (201, "", True), (None, "the harbour", False)]


def plain_counts(texts: list[str | None], buckets: int) -> np.ndarray:
    total = Counter()
    for text in texts:
        hashes = [xxhash.xxh64_intdigest(w, importance.SEED) for w in (text or "").lower().split()]
        total.update(h % buckets for h in hashes)
        total.update(((a * 0x9E3779B97F4A7C15 & (1 << 64) - 1) ^ b) % buckets for a, b in zip(hashes, hashes[1:]))
    return np.array([total[i] for i in range(buckets)])


def test_weights_are_the_ratio_of_both_models(spark):
    rows, buckets = made_up_docs(), 500
    got = importance.resampled(spark.createDataFrame(rows, "doc_id long, text string, target boolean"), 1.0, buckets).toPandas()
    assert len(got) == len(rows)
    target, raw = plain_counts([t for _, t, y in rows if y], buckets) + 1, plain_counts([t for _, t, _ in rows], buckets) + 1
    weights = got.set_index("doc_id")["log_weight"]
    for i in (0, 1, 50, 51, 200, 201):
        counts = plain_counts([rows[i][1]], buckets)
        want = sum(n * math.log(target[b] / target.sum() / (raw[b] / raw.sum())) for b, n in enumerate(counts) if n)
        assert abs(weights[i] - want) < 1e-6


def test_the_largest_keys_are_drawn_and_like_the_targets(spark):
    docs = spark.createDataFrame(made_up_docs(), "doc_id long, text string, target boolean")
    every = importance.resampled(docs, 1.0).toPandas().sort_values("key", ascending=False)
    drawn = importance.resampled(docs, 0.4).toPandas()
    k = math.ceil(0.4 * len(every))
    assert sorted(drawn["key"]) == sorted(every["key"].head(k))
    assert (drawn["doc_id"].dropna() % 2 == 1).mean() > 0.95


def test_cut_finds_the_kth_largest(spark):
    values = [float(x) for x in np.random.default_rng(2).normal(0, 1e6, 500)] + [7.0] * 30 + [-1e12]
    keys = spark.createDataFrame([(x,) for x in values], "key double")
    for k in (1, 2, 260, 280, 530):
        assert importance._cut(keys, k) == sorted(values, reverse=True)[k - 1]


def test_repeats_and_empty_table(spark):
    schema = "doc_id long, text string, target boolean"
    assert importance.resampled(spark.createDataFrame([], schema), 0.5).count() == 0
    assert importance.resampled(spark.createDataFrame([(1, "same", None)] * 5, schema), 0.2).count() == 5


def test_long_texts_are_counted_in_blocks(monkeypatch):
    text = " ".join(GOOD * 20)
    whole = importance.gram_counts(text, 50)
    monkeypatch.setattr(importance, "BLOCK", 7)
    parts = importance.gram_counts(text, 50)
    assert (whole[0] == parts[0]).all() and (whole[1] == parts[1]).all()


def test_nothing_is_drawn_without_a_good_label(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i} of a few words") for i in range(50)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, rows in {"bad": [(i, 0, 0) for i in range(9)], "none": []}.items():
        folder = tmp_path / name
        folder.mkdir()
        (folder / "documents.parquet").symlink_to(tmp_path / "documents.parquet")
        spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        assert jobs.documents_like_good_ones(spark, str(folder)).count() == 0
