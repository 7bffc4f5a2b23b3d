"""Packing tokenised documents into fixed windows with little padding.

Overlong documents are first cut into full windows; what is left of each
document is placed by best-fit decreasing: longest piece first, each into
the fullest open window that still has room for it.  A segment tree indexed
by remaining capacity finds that window.  Repeated documents, as a source mix
takes them, go to different windows.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 2048
END_ID = 1
#: Pieces shorter than a window, one per document, that are packed together on average; many enough to fill the windows.
GROUP_PIECES = 16384
#: Bytes of text whose pieces are packed together, at most on average; a task holds their ids in memory.
GROUP_BYTES = 1 << 26
#: The split pattern of byte-level BPE vocabularies of this kind.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces that are handed on at a time.
BATCH = 1024
PIECES = "doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long"


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def encoder(vocabulary: str) -> tiktoken.Encoding:
    """An encoder for the text of a byte-level BPE ``tokenizer.json`` whose ids follow its merges."""
    model = json.loads(vocabulary)
    special = {x["content"]: x["id"] for x in model.get("added_tokens", ())}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer file's text; by default byte_bpe_50k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def token_pieces(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """Each document's ids, then the end id, cut into full windows and a rest: one row per piece.

    ``ids`` holds the piece's ids, each in as few bytes as its largest one needs
    (see ``unpacked``), and ``ids_crc32`` their checksum as little-endian 32-bit
    numbers.  A null text is empty and gives a piece with the end id alone.
    ``copy`` counts the rows of the same id that came before in the same task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "copy", "ids"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(shared.value).encode
        copies: Counter[Hashable] = Counter()
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                key = None if pd.isna(doc) else doc
                ids = np.array([*encode(text or "", allowed_special="all"), END_ID], "<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    small = piece.astype(np.min_scalar_type(piece.max())).tobytes()
                    rows.append((doc, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), copies[key], small))
                    if len(rows) == BATCH:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                copies[key] += 1
            yield pd.DataFrame(rows, columns=columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(cut, PIECES.format(id=kind) + ", copy long, ids binary")


def unpacked(ids: bytes, length: int) -> np.ndarray:
    """The ``length`` token ids of a piece."""
    return np.frombuffer(ids, f"u{len(ids) // length}").astype(np.int32)


class OpenWindows:
    """Open windows by remaining capacity, with a segment tree over the capacities."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, capacity: int, window: int) -> None:
        self.windows[capacity].append(window)
        node = self.leaves + capacity
        while node and not self.filled[node]:
            self.filled[node] = 1
            node //= 2

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (capacity, window) with the least capacity of ``length`` or more."""
        node = self.leaves + length
        while not self.filled[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.filled[2 * node])
        capacity = node - self.leaves
        window = self.windows[capacity].pop()
        if not self.windows[capacity]:
            self.filled[node] = 0
            node //= 2
            while node and not (self.filled[2 * node] or self.filled[2 * node + 1]):
                self.filled[node] = 0
                node //= 2
        return capacity, window


def best_fit(lengths: np.ndarray, window: int = WINDOW, docs: Sequence[Hashable] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(window number, offset) of each piece by best-fit decreasing.

    With ``docs``, pieces of one document don't share a window, unless it has
    more pieces than all of them together fill windows.  None is no document.
    """
    places, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened, used = OpenWindows(window), 0
    enough = -(-int(lengths.sum()) // window)
    apart = {doc for doc, n in Counter(docs if docs is not None else ()).items() if doc is not None and 1 < n <= enough}
    holding: dict[Hashable, set[int]] = defaultdict(set)
    # windows that are no choice for the run of equal pieces now being placed
    passed: list[tuple[int, int]] = []
    run = None
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        doc = docs[i] if apart and docs[i] in apart else None
        if doc is None or run != (doc, length):
            while passed:
                opened.add(*passed.pop())
            run = (doc, length)
        found = opened.take_tightest(length)
        while found and doc is not None and found[1] in holding[doc]:
            passed.append(found)
            found = opened.take_tightest(length)
        capacity, place = found or (window, used)
        used += found is None
        places[i], offsets[i] = place, window - capacity
        if doc is not None:
            holding[doc].add(place)
        if capacity > length:
            passed.append((capacity - length, place))
    return places, offsets


def packed(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """One row per piece: its token ids, where it lies in its document, and in which window at which offset.

    Pieces are dealt to groups by a hash, rows that share an id in turn, and
    packed within their group, where those rows get different windows as long
    as there are enough.  Every row of ``docs`` is packed, also repeated ones
    and those with a null id.  Only ``doc_id`` and ``text`` are read, once for
    their sizes and once for the tokens, so ``docs`` is best a stored table.  A
    window is the ``ids`` of its pieces by ``offset``; they go to their group
    with the piece, so that they are moved once and stored nowhere in between.
    """
    rows, size = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    groups = max(1, -(-rows // GROUP_PIECES), -(-(size or 0) // GROUP_BYTES))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches)
        keys = ["length", "doc_id", "start", "ids_crc32"]
        group = group.take(group.select(keys).to_pandas().sort_values(keys, ascending=False).index.to_numpy())
        lengths, part = group["length"].to_numpy(), group["part"][0].as_py()
        places, offsets = best_fit(lengths, window, group["doc_id"].to_pylist())
        placed = group.drop_columns(["part", "copy", "ids"])
        placed = placed.append_column("sequence_id", pa.array(part * (1 << 32) + places)).append_column("offset", pa.array(offsets))
        for first in range(0, len(group), BATCH):
            some = slice(first, first + BATCH)
            ids = np.concatenate([unpacked(*x) for x in zip(group["ids"][some].to_pylist(), lengths[some])])
            ends = np.cumsum([0, *lengths[some]], dtype=np.int32)
            rows = placed[some].append_column("ids", pa.ListArray.from_arrays(ends, ids))
            yield from rows.combine_chunks().to_batches()

    kind = docs.schema["doc_id"].dataType.simpleString()
    part = F.pmod(F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)) + F.col("copy"), F.lit(groups))
    return (
        token_pieces(docs, vocabulary, window).withColumn("part", part.cast("int"))
        .repartitionById(groups, "part")  # a task per group, whatever their number
        .groupBy("part")
        .applyInArrow(place, PIECES.format(id=kind) + ", sequence_id long, offset long, ids array<int>")
    )
