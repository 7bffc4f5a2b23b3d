"""Tokens of two tokenizers side by side: which of them cover the same bytes of a text.

Both tokenizers cut the same bytes, so their tokens are compared by the
offsets where they end.  Where the cuts agree one to one, the two lists run
in step at a fixed index shift: exponential probing finds how far, and the
stretch is jumped in one go.  Where they differ, the two lists are walked up
to the next common cut, which sets a new shift.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintaka.llm.durable import written
from mintaka.llm.packing import encoder

#: A linked pair (a, b) of token ids is one number: a * PAIR + b.
PAIR = 1 << 32
#: Documents whose groups are handed on at a time.
SLICE = 128


def piece_model(path: str | None = None) -> bytes:
    """The sentence-piece model file; by default piece_bpe_32k.model in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each id of a sentence-piece model stands for."""
    return [
        bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
        for i in range(pieces.get_piece_size())
    ]


def stretches(a: list[int], b: list[int]) -> Iterator[tuple[int, int, int, int, bool]]:
    """(i, i_end, j, j_end, in_step): matching stretches of two cuts of the same bytes.

    ``a`` and ``b`` are the rising offsets where tokens end.  In step, every
    token of one list has its bytes in common with one token of the other;
    otherwise the stretch is one group that only ends together.
    """
    i = j = 0
    n = len(a)
    while i < n:
        start, step = i, 1
        while i < n and a[i] == b[j]:
            if step == 1 or a[i : i + step] == b[j : j + step]:
                i += step
                j += step
                step *= 2
            else:
                step //= 2
        if i > start:
            if i > n:  # the last step went past the end, by as much in both lists
                i, j = n, j - i + n
            yield start, i, j - i + start, j, True
        if i < n:
            start, other = i, j
            end_a, end_b = a[i], b[j]
            while end_a != end_b:
                if end_a < end_b:
                    i += 1
                    end_a = a[i]
                else:
                    j += 1
                    end_b = b[j]
            i += 1
            j += 1
            yield start, i, other, j, False


def token_groups(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """Each document's tokens in groups that cover the same bytes, and the tokens that end together.

    Columns: doc_id, n_a, n_b (tokens), n_groups, ``groups`` (ids as text,
    ``a1,a2|b1;a3|b2,b3``), and the distinct linked pairs ``pairs``, as
    a * PAIR + b, with their ``times``.  The byte-level tokenizer (a) reads a
    space and the text, as the sentence-piece one (b) puts a space first;
    special tokens in texts are plain text.  A text that is null, empty or
    not given back byte for byte by both has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a_encoder = encoder(shared.value[0])
        pieces = sentencepiece.SentencePieceProcessor(model_proto=shared.value[1])
        bytes_b = piece_bytes(pieces)
        sizes_a = [len(a_encoder.decode_single_token_bytes(i)) for i in range(a_encoder.n_vocab)]
        sizes_b = [*map(len, bytes_b)]
        names = [*map(str, range(max(len(sizes_a), len(sizes_b))))]

        def row(text: str | None) -> tuple:
            data = f" {text or ''}".encode()
            a, b = (a_encoder.encode_ordinary(f" {text}"), pieces.encode(text)) if text else ((), ())
            if not text or a_encoder.decode_bytes(a) != data or b"".join([bytes_b[i] for i in b]) != data:
                return 0, 0, 0, "", [], []
            names_a, names_b, groups, last_a, last_b = [names[i] for i in a], [names[i] for i in b], [], [], []
            ends_a, ends_b = [*accumulate([sizes_a[i] for i in a])], [*accumulate([sizes_b[i] for i in b])]
            for i, i_end, j, j_end, in_step in stretches(ends_a, ends_b):
                if in_step:
                    groups += map("|".join, zip(names_a[i:i_end], names_b[j:j_end]))
                    last_a += a[i:i_end]
                    last_b += b[j:j_end]
                else:
                    groups.append(f"{','.join(names_a[i:i_end])}|{','.join(names_b[j:j_end])}")
                    last_a.append(a[i_end - 1])
                    last_b.append(b[j_end - 1])
            pairs, times = np.unique(np.array(last_a, np.int64) * PAIR + np.array(last_b, np.int64), return_counts=True)
            return len(a), len(b), len(groups), ";".join(groups), pairs, times

        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch[start : start + SLICE]
                rows = pd.DataFrame(map(row, part["text"]), columns=["n_a", "n_b", "n_groups", "groups", "pairs", "times"])
                yield rows.assign(doc_id=part["doc_id"].to_numpy())

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        align, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"
    )


def pair_counts(groups: DataFrame) -> DataFrame:
    """(pair, n): how often the documents link each pair of ids."""
    links = groups.select(F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    return links.groupBy("link.pairs").agg(F.sum("link.times").alias("n")).withColumnRenamed("pairs", "pair")


def alignments(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """Per document: its token groups' digest, and how common its links are in all documents.

    ``n_links`` pairs of tokens end together, one for each group.  A pair's
    count is the number of links between these ids in all documents;
    ``count_sum`` adds it up over the links, and ``n_best`` counts the links
    to the id that the document's b token is linked to most often anywhere,
    ties included.  Repeated rows and null ids count like others.
    """
    groups = written(
        token_groups(docs, vocabulary, model).withColumn(
            "groups", F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
        ),
        "token_groups",
    )
    # Of two tokens that end together one ends with the other, so there are no more
    # pairs than bytes in both vocabularies: under a million, however many documents.
    counts = pair_counts(groups).toPandas().sort_values("pair")
    known, n = counts["pair"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    most = np.zeros((known % PAIR).max(initial=0) + 1, np.int64)
    np.maximum.at(most, known % PAIR, n)
    shared = docs.sparkSession.sparkContext.broadcast((known, n, n == most[known % PAIR]))

    @F.pandas_udf("n_best long, count_sum long")
    def commonness(pairs: pd.Series, times: pd.Series) -> pd.DataFrame:
        known, n, best = shared.value
        rows = []
        for pair, time in zip(pairs, times):
            at = np.searchsorted(known, pair)
            rows.append((time @ best[at], time @ n[at]) if len(pair) else (0, 0))
        return pd.DataFrame(rows, columns=["n_best", "count_sum"])

    return groups.withColumn("common", commonness("pairs", "times")).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "common.*", F.col("groups").alias("groups_sha256")
    )
