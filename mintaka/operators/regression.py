"""One least-squares model per key, fitted from aggregated moments.

Spark ML fits one model per call.  Here every key is fitted at once: a single
``groupBy(key)`` gathers count, means and population covariances (merged
with Spark's numerically stable pairwise update, and pre-aggregated on each
task, so a key with most of the rows never sits in one task).  Only those
moments, one small row per key, reach Python, where the normal equations are
solved in ``mapInPandas``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

from mintaka.operators.scan import running_totals

# The solver runs on executors; ship this module's code with the task so the
# executors need nothing installed beyond NumPy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _moment_name(i: int, j: int) -> str:
    return f"__cov_{i}_{j}"


def _solve_centered(cov: np.ndarray, cxy: np.ndarray, rel_tol: float = 1e-10) -> np.ndarray:
    """Minimum-norm solution of ``cov @ b = cxy`` for a covariance matrix.

    Features are scaled to unit variance for conditioning (volumes of 1e7
    next to prices of 1e2); constant features get a zero coefficient.  When
    the scaled system is singular, the particular solution is projected off
    the null space of the unscaled matrix, which makes it minimum-norm in the
    original units.
    """
    k = cov.shape[0]
    beta = np.zeros(k)
    var = np.diag(cov).copy()
    active = np.flatnonzero(var > 0)
    if active.size == 0:
        return beta
    sd = np.sqrt(var[active])
    corr = cov[np.ix_(active, active)] / np.outer(sd, sd)
    rhs = cxy[active] / sd
    w, vecs = np.linalg.eigh(corr)
    keep = w > rel_tol * max(w.max(), 1.0)
    inv_w = np.where(keep, 1.0 / np.where(keep, w, 1.0), 0.0)
    scaled = vecs @ (inv_w * (vecs.T @ rhs))
    b = scaled / sd
    if not keep.all():
        null_basis = vecs[:, ~keep] / sd[:, None]
        q, _ = np.linalg.qr(null_basis)
        b = b - q @ (q.T @ b)
    beta[active] = b
    return beta


def fit_linear_by(df: DataFrame, key: str, features: Sequence[str], target: str) -> DataFrame:
    """Least squares with intercept of ``target`` on ``features`` for each ``key``.

    Rows with a null feature or target are left out.  Returns one row per key:
    ``key, n_train, intercept, b_<feature>...``.  Coefficients are the
    minimum-norm ones when the fit is not unique.
    """
    features = list(features)
    k = len(features)
    usable = df
    for c in features + [target]:
        usable = usable.filter(F.col(c).isNotNull())
    xs = [F.col(c).cast("double") for c in features]
    y = F.col(target).cast("double")
    aggs: list[Column] = [F.count("*").alias("n_train"), F.avg(y).alias("__mean_y")]
    aggs += [F.avg(x).alias(f"__mean_{i}") for i, x in enumerate(xs)]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.covar_pop(xs[i], xs[j]).alias(_moment_name(i, j)))
        aggs.append(F.covar_pop(xs[i], y).alias(f"__cxy_{i}"))
    moments = usable.groupBy(key).agg(*aggs)

    out_fields = [
        T.StructField(key, df.schema[key].dataType),
        T.StructField("n_train", T.LongType()),
        T.StructField("intercept", T.DoubleType()),
    ] + [T.StructField(f"b_{c}", T.DoubleType()) for c in features]
    out_schema = T.StructType(out_fields)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                cov = np.zeros((k, k))
                for i in range(k):
                    for j in range(i, k):
                        cov[i, j] = cov[j, i] = rec[_moment_name(i, j)]
                cxy = np.array([rec[f"__cxy_{i}"] for i in range(k)], dtype=float)
                means = np.array([rec[f"__mean_{i}"] for i in range(k)], dtype=float)
                beta = _solve_centered(cov, cxy)
                intercept = float(rec["__mean_y"] - means @ beta)
                rows.append([rec[key], int(rec["n_train"]), intercept, *[float(b) for b in beta]])
            yield pd.DataFrame(rows, columns=[f.name for f in out_fields])

    return moments.mapInPandas(solve, out_schema)


def predict_linear(df: DataFrame, models: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """Score every row with its key's model: intercept plus coefficients times features.

    Rows whose key has no model are dropped; a null feature gives a null score.
    """
    pred = F.col("intercept")
    for c in features:
        pred = pred + F.col(f"b_{c}") * F.col(c).cast("double")
    coef_cols = ["intercept"] + [f"b_{c}" for c in features]
    return df.join(models.select(key, *coef_cols), key).select(*df.columns, pred.alias("predicted"))


def predict_walk_forward(
    df: DataFrame, key: str, order: str, bucket: Column, features: Sequence[str], target: str
) -> DataFrame:
    """Add ``n_train`` and ``predicted``: every row scored by a model of its key's earlier rows.

    A refit for every row would read the history again each time.  Instead
    the sums that least squares needs run along each key (``bucket`` never
    decreases along ``order``, so long histories are summed in pieces), and
    each row solves its own small system from the sums before it.  Rows with
    a null feature aren't trained on and get no score.  Values are taken
    relative to the key's first row, which keeps the sums precise.
    """
    features = list(features)
    k = len(features)
    names = [*features, target]
    first = df.groupBy(key).agg(F.min_by(F.struct(*(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"__first_{i}") for i, c in enumerate(names))), order).alias("__first"))
    usable = F.lit(True)
    for c in features:
        usable = usable & F.col(c).isNotNull()
    based = df.join(first, key).withColumns({f"__x_{i}": F.col(c).cast("double") - F.col(f"__first.__first_{i}") for i, c in enumerate(names)})
    sums = {"__n": F.lit(1.0)} | {f"__s_{i}": F.col(f"__x_{i}") for i in range(k + 1)}
    sums |= {f"__p_{i}_{j}": F.col(f"__x_{i}") * F.col(f"__x_{j}") for i in range(k + 1) for j in range(i, k + 1)}
    terms = based.withColumns({name: F.when(usable, value).otherwise(0.0) for name, value in sums.items()}).withColumn("__bucket", bucket)
    run = running_totals(terms, [key], [order], "__bucket", list(sums), "_before", inclusive=False)

    before = F.array(*(f"{name}_before" for name in sums)).alias("__sums")
    offsets = F.array(*(f"__x_{i}" for i in range(k))).alias("__offsets")

    @F.pandas_udf("double")
    def score(sums: pd.Series, offsets: pd.Series, base: pd.Series) -> pd.Series:
        upper = np.triu_indices(k + 1)
        scores = []
        for s, x, y0 in zip(sums, offsets, base):
            products = np.zeros((k + 1, k + 1))
            products[upper] = s[k + 2 :]
            products = np.triu(products) + np.triu(products, 1).T
            mean = s[1 : k + 2] / s[0] if s[0] else s[1 : k + 2]
            cov = products / max(s[0], 1) - np.outer(mean, mean)
            np.fill_diagonal(cov, np.maximum(np.diag(cov), 0))
            beta = _solve_centered(cov[:k, :k], cov[:k, k])
            scores.append(y0 + mean[k] + (np.asarray(x, float) - mean[:k]) @ beta)
        return pd.Series(scores, dtype="float64")

    scored = run.select(*df.columns, F.col("__n_before").cast("long").alias("n_train"), before, offsets, F.col(f"__first.__first_{k}").alias("__base"), usable.alias("__usable"))
    return scored.withColumn("predicted", score("__sums", "__offsets", "__base")).select(
        *df.columns, "n_train", F.when(F.col("__usable") & (F.col("n_train") > 0), F.col("predicted")).alias("predicted")
    )
