"""Language identification by a small bidirectional gated recurrent network over bytes.

The network reads text both ways and gives every byte a distribution over
languages; a document's probabilities are their mean.  It is trained in
NumPy by backpropagation through time on short excerpts, and applied to
whole texts in windows, many at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintaka.llm.sampling import SPARE, place

UNITS = 8
#: Bytes that the network reads at a time.
STEPS = 128
#: Windows that are computed together.
BATCH = 2048
#: Training documents per language, at most, and the characters taken of each.
TRAIN_DOCS, TRAIN_CHARS = 600, 400
EPOCHS, TRAIN_BATCH, RATE, SEED = 3, 128, 0.02, 42
UNKNOWN = "und"
BLANK = 32

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def start_weights(languages: int, units: int = UNITS) -> Weights:
    """For each direction: input table by byte, gate and candidate matrices; then the output layer."""
    rng = np.random.default_rng(SEED)
    out: Weights = {}
    for way in "fb":
        out[f"{way}_in"] = rng.normal(0, 0.3, (256, 3 * units))
        out[f"{way}_gates"] = rng.normal(0, units**-0.5, (units, 2 * units))
        out[f"{way}_new"] = rng.normal(0, units**-0.5, (units, units))
    out["out"] = rng.normal(0, 0.3, (2 * units, languages))
    out["bias"] = np.zeros(languages)
    return {k: v.astype(np.float32) for k, v in out.items()}


def run_direction(w: Weights, way: str, x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """States (steps, windows, units) of one direction over bytes x (steps, windows)."""
    table, gates, new = w[f"{way}_in"], w[f"{way}_gates"], w[f"{way}_new"]
    units = len(new)
    states = np.empty((*x.shape, units), np.float32)
    h = np.zeros((x.shape[1], units), np.float32)
    trail = []
    for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
        given = table[x[t]]
        g = h @ gates
        g += given[:, : 2 * units]
        g = _sigmoid(g)
        n = (g[:, :units] * h) @ new
        n += given[:, 2 * units :]
        np.tanh(n, out=n)
        if keep:
            trail.append((t, h, g, n))
        h = h + g[:, units:] * (n - h)
        states[t] = h
    return states, trail


def position_probabilities(w: Weights, x: np.ndarray) -> np.ndarray:
    """Language probabilities (steps, windows, languages) of every byte."""
    units = len(w["f_new"])
    scores = run_direction(w, "f", x)[0].reshape(-1, units) @ w["out"][:units]
    scores += run_direction(w, "b", x)[0].reshape(-1, units) @ w["out"][units:]
    scores += w["bias"]
    np.exp(np.clip(scores, -30, 30, out=scores), out=scores)
    scores /= scores @ np.ones((scores.shape[1], 1), np.float32)
    return scores.reshape(*x.shape, -1)


def gradients(w: Weights, x: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """Mean loss over all bytes, each labelled with its window's language, and its gradients."""
    steps, windows = x.shape
    units = len(w["f_new"])
    runs = {way: run_direction(w, way, x, keep=True) for way in "fb"}
    states = np.concatenate([runs["f"][0], runs["b"][0]], axis=2)
    scores = states @ w["out"] + w["bias"]
    scores -= scores.max(axis=2, keepdims=True)
    p = np.exp(scores)
    p /= p.sum(axis=2, keepdims=True)
    loss = float(-np.log(p[:, np.arange(windows), labels] + 1e-9).mean())
    p[:, np.arange(windows), labels] -= 1
    p /= steps * windows
    out = {k: np.zeros_like(v) for k, v in w.items()}
    out["out"] = np.einsum("tbi,tbj->ij", states, p)
    out["bias"] = p.sum(axis=(0, 1))
    back = p @ w["out"].T
    for way, part in (("f", back[..., :units]), ("b", back[..., units:])):
        gates, new = w[f"{way}_gates"], w[f"{way}_new"]
        dh = np.zeros((windows, units), np.float32)
        for t, h, g, n in reversed(runs[way][1]):
            dh = dh + part[t]
            reset, update = g[:, :units], g[:, units:]
            dn = dh * update * (1 - n * n)
            through = dn @ new.T
            dg = np.concatenate([through * h * reset * (1 - reset), dh * (n - h) * update * (1 - update)], axis=1)
            out[f"{way}_new"] += (reset * h).T @ dn
            out[f"{way}_gates"] += h.T @ dg
            np.add.at(out[f"{way}_in"], x[t], np.concatenate([dg, dn], axis=1))
            dh = dh * (1 - update) + through * reset + dg @ gates.T
    return loss, out


def train(texts: list[str], labels: np.ndarray, languages: int) -> Weights:
    """Fit the network on excerpts with Adam; the same input gives the same weights."""
    windows, owner = [], []
    for text, label in zip(texts, labels):
        rows, _ = _windows([text])
        windows.append(rows)
        owner += [label] * len(rows)
    x, y = np.concatenate(windows), np.array(owner)
    w = start_weights(languages)
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    rng, step = np.random.default_rng(SEED), 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(x))
        for at in range(0, len(x), TRAIN_BATCH):
            chosen = order[at : at + TRAIN_BATCH]
            _, slopes = gradients(w, np.ascontiguousarray(x[chosen].T), y[chosen])
            step += 1
            for k, slope in slopes.items():
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.01 * (slope * slope - second[k])
                w[k] -= RATE * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return w


def _windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Whole texts in lower case as rows of STEPS bytes, blanks at the end, and each text's number of bytes."""
    data = [t.lower().encode() for t in texts]
    sizes = np.array([len(d) for d in data])
    rows = -(-sizes // STEPS)
    flat = np.frombuffer(b"".join(d.ljust(r * STEPS) for d, r in zip(data, rows.tolist())), np.uint8)
    return flat.reshape(-1, STEPS), sizes


def text_probabilities(w: Weights, texts: list[str]) -> np.ndarray:
    """Mean language probabilities of each text over all of its bytes."""
    x, sizes = _windows(texts)
    rows = -(-sizes // STEPS)
    sums = np.zeros((len(x), len(w["bias"])))
    used = np.full(len(x), STEPS)
    used[np.cumsum(rows)[rows > 0] - 1] -= (rows * STEPS - sizes)[rows > 0]
    for at in range(0, len(x), BATCH):
        part = np.ascontiguousarray(x[at : at + BATCH].T)
        p = position_probabilities(w, part)
        short = np.flatnonzero(used[at : at + BATCH] < STEPS)
        for i in short:
            p[used[at + i] :, i] = 0
        sums[at : at + BATCH] = p.sum(axis=0)
    total = np.zeros((len(texts), sums.shape[1]))
    np.add.at(total, np.repeat(np.arange(len(texts)), rows), sums)
    return total / np.maximum(sizes, 1)[:, None]


@dataclass(frozen=True)
class Model:
    languages: tuple[str, ...]
    weights: Weights


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> Model:
    """Learn from a hash sample of labelled documents, TRAIN_DOCS per language at most.

    Of each, one excerpt of TRAIN_CHARS characters is used, from a place that
    the hash names.  Rows without a language or without a letter are left out.
    """
    labelled = docs.where(F.col(lang_col).isNotNull())
    sizes = {r[0]: r["count"] for r in labelled.groupBy(lang_col).count().collect()}
    if not sizes:
        return Model((), {})
    pick = place(id_col, seed=SEED)
    # far larger hashes are passed over before sorting, so that no task gets all rows of a language
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, SPARE * TRAIN_DOCS / n)))
    text = F.col(text_col)
    start = F.pmod(F.xxhash64(id_col), F.greatest(F.length(text) - TRAIN_CHARS, F.lit(1))) + 1
    order = Window.partitionBy("lang").orderBy("pick", "text")
    rows = (
        labelled.where((pick <= share[F.col(lang_col)]) & has_letter(text))
        .select(F.col(lang_col).alias("lang"), pick.alias("pick"), F.substr(text, start.cast("int"), F.lit(TRAIN_CHARS)).alias("text"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= TRAIN_DOCS)
        .orderBy("lang", "place")
        .toPandas()
    )
    languages = tuple(sorted(rows["lang"].unique()))
    if not languages:
        return Model((), {})
    labels = rows["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
    return Model(languages, train(rows["text"].to_list(), labels, len(languages)))


def has_letter(text: Column) -> Column:
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


def predicted(model: Model, text: Column) -> Column:
    """Struct of ``lang`` and its probability ``score``; "und" and 0 for a text that is null or has no letter."""

    @F.pandas_udf("lang string, score double")
    def predict(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, known in parts:
            lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            rows = np.flatnonzero(known.to_numpy()) if model.languages else np.empty(0, int)
            if len(rows):
                p = text_probabilities(model.weights, texts.iloc[rows].to_list())
                best = p.argmax(axis=1)
                lang[rows] = np.array(model.languages, object)[best]
                score[rows] = np.clip(p[np.arange(len(rows)), best], 0, 1)
            yield pd.DataFrame({"lang": lang, "score": score})

    return predict(text, has_letter(text))
