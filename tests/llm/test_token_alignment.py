"""Token groups and links against sets of offsets, with the tokenizers library as second opinion."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from tokenizers import Tokenizer

from conftest import table_dirs
from mintaka.llm import jobs, packing, token_alignment

TEXTS = [
    None, "", " ", "a", "  two  spaces ", "café 你好 \U0001f600 naïveté", "x" * 3000, "<|endoftext|> <s> </s> <unk>", "▁piece", "\x00\x01 \n\r\n\t end",
    "unbelievable antidisestablishmentarianism 3.14159 ١٢ ½ ǅ", "word " * 30_000, "ﬁ ligature   é",
]


def plain_alignments(texts: list[str | None]) -> pd.DataFrame:
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    letters = packing._byte_letters()
    model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    links, rows, counts = [], [], Counter()
    for text in texts:
        a = tokenizer.encode(f" {text}", add_special_tokens=False) if text else None
        a = [(i, bytes(letters[c] for c in t)) for i, t in zip(a.ids, a.tokens)] if text else []
        b = [(i, model.id_to_piece(i)) for i in model.encode(text)] if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()) for i, p in b]
        if any(b"".join(x for _, x in side) != f" {text}".encode() for side in (a, b)):
            a = b = []
        ends = [dict(zip(np.cumsum([len(x) for _, x in side]).tolist(), range(len(side)))) for side in (a, b)]
        cuts = sorted(ends[0].keys() & ends[1].keys())
        groups, i, j = [], 0, 0
        for cut in cuts:
            groups.append("|".join(",".join(str(x) for x, _ in side[k : e[cut] + 1]) for side, k, e in ((a, i, ends[0]), (b, j, ends[1]))))
            i, j = ends[0][cut] + 1, ends[1][cut] + 1
        links.append([(a[ends[0][c]][0], b[ends[1][c]][0]) for c in cuts])
        counts.update(links[-1])
        rows.append((len(a), len(b), len(groups), len(cuts), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    out = pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    out["n_best"] = [sum(counts[x] == most[x[1]] for x in found) for found in links]
    out["count_sum"] = [sum(counts[x] for x in found) for found in links]
    return out


def check(got: pd.DataFrame, ids: list, texts: list[str | None]) -> None:
    want = plain_alignments(texts).assign(doc_id=ids)
    got = got.sort_values("doc_id", ignore_index=True)
    pd.testing.assert_frame_equal(got, want.sort_values("doc_id", ignore_index=True)[got.columns], check_dtype=False)


@pytest.mark.parametrize("root", table_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_whole_table(spark, root):
    docs = pd.read_parquet(f"{root}/documents.parquet")
    check(jobs.token_alignments(spark, root).toPandas(), docs["doc_id"].tolist(), docs["text"].tolist())


def test_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int")
    args = packing.tokenizer_text(), token_alignment.piece_model()
    check(token_alignment.alignments(docs, *args).toPandas(), list(range(len(TEXTS))), TEXTS)
    assert token_alignment.alignments(docs.limit(0), *args).count() == 0
    assert token_alignment.alignments(docs.selectExpr("cast(null as long) doc_id", "text"), *args).where("doc_id is null").count() == len(TEXTS)


def test_stretches_of_random_cuts():
    rng = np.random.default_rng(11)
    for _ in range(300):
        size = int(rng.integers(1, 80))
        share = rng.choice([0.2, 0.9])
        a = sorted({size, *np.flatnonzero(rng.random(size) < share).tolist()} - {0})
        b = sorted({size, *(x for x in a if rng.random() < 0.9), *rng.integers(1, size + 1, 2).tolist()})
        ends, i, j = [], 0, 0
        for i0, i1, j0, j1, in_step in token_alignment.stretches(a, b):
            assert (i0, j0) == (i, j) and a[i1 - 1] == b[j1 - 1]
            assert in_step == (a[i0:i1] == b[j0:j1])
            ends += a[i0:i1] if in_step else [a[i1 - 1]]
            i, j = i1, j1
        assert (i, j) == (len(a), len(b)) and ends == sorted(set(a) & set(b))
