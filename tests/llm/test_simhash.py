"""SimHash fingerprints and groups against a plain all-pairs version on small tables."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest
import xxhash

from conftest import table_dirs
from mintaka.llm import jobs, simhash


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fingerprints: np.ndarray, ids: np.ndarray, max_bits: int = 3) -> np.ndarray:
    """Smallest id reachable from each row over links within ``max_bits``."""
    low = ids.copy()
    near = [np.flatnonzero(np.bitwise_count(fingerprints ^ f) <= max_bits) for f in fingerprints]
    moved = True
    while moved:
        new = np.array([low[n].min() for n in near])
        moved = (new != low).any()
        low = new
    return low


@pytest.mark.parametrize("root", table_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_groups_of_the_whole_table(spark, root):
    docs = pd.read_parquet(f"{root}/documents.parquet")
    prints = np.array([plain_fingerprint(t) for t in docs["text"]], np.uint64)
    want = pd.DataFrame({
        "doc_id": docs["doc_id"],
        "fingerprint": [f"{x:016x}" for x in prints],
        "component_id": plain_groups(prints, docs["doc_id"].to_numpy()),
    })
    got = jobs.near_duplicate_groups(spark, root).toPandas()
    order = lambda df: df.sort_values(list(want.columns), ignore_index=True)
    pd.testing.assert_frame_equal(order(got), order(want))


def test_every_close_pair_is_linked(spark):
    """Fingerprints up to five bits from a few centres, so that runs of links chain."""
    rng = np.random.default_rng(7)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    rows = [
        int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False)) for c in centres for _ in range(25)
    ]
    prints = np.array(rows, np.uint64)
    want = plain_groups(prints, np.arange(len(prints)))
    links = simhash.close_fingerprints(spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fp long")).toPandas()
    a, b = links["a"].to_numpy(), links["b"].to_numpy()
    assert all((x ^ y).bit_count() <= 3 for x, y in zip(a.view(np.uint64).tolist(), b.view(np.uint64).tolist()))
    low = {int(x): int(x) for x in prints.view(np.int64)}
    for _ in range(len(low)):
        before = dict(low)
        for x, y in zip(a.tolist(), b.tolist()):
            low[x] = low[y] = min(low[x], low[y])
        if low == before:
            break
    found = np.array([low[int(x)] for x in prints.view(np.int64)])
    assert len(set(zip(want.tolist(), found.tolist()))) == len(set(want.tolist())) == len(set(found.tolist()))


def test_one_document_of_each_group_stays(spark):
    text = "a quiet morning in the harbour with gulls over the nets and boats asleep " * 3
    rows = [(3, text, "x"), (1, text.upper(), "y"), (2, text, "z"), (7, None, "n"), (5, "", "e"), (None, text, "no id"), (9, "other words here", "o")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["fp"] for r in kept.collect()) == ["e", "no id", "o", "y"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
