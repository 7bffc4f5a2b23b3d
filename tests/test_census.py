"""Census encodings, the keyed split, the classifier and the AUC."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import data_dir, table_dirs
from mintaka.operators import classification
from mintaka.operators.classification import roc_auc
from mintaka.plans import census as P


@pytest.mark.parametrize("root", table_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_feature_vectors_follow_the_index_tables(spark, root):
    idx = P.census_category_index(spark, root).toPandas()
    recs = P.trimmed(spark, root).toPandas().set_index("record_id")
    tables = {
        c: {r.value: r.idx for r in idx[(idx.column_name == c) & idx.value.notna()].itertuples()}
        for c in P.CATEGORICAL
    }
    for r in P.census_feature_vectors(spark, root).toPandas().itertuples():
        rec = recs.loc[r.record_id]
        want = [float(rec[c]) for c in P.NUMERIC]
        for c in P.CATEGORICAL:
            block = [0.0] * len(tables[c])
            v = rec[c]
            if v is not None and v == v:
                block[tables[c][v]] = 1.0
            want += block
        assert list(r.features) == want
        assert r.label == (1.0 if rec["income"] == ">50K" else 0.0)


def test_split_is_stable_and_near_seventy_percent(spark):
    root = f"{data_dir()}/sf0.1"
    a = P.census_split(spark, root)
    b = P.census_split(spark, root).repartition(7)
    joined = a.join(b.withColumnRenamed("side", "side2"), "record_id")
    assert joined.filter("side <> side2").count() == 0
    share = a.filter("side = 'train'").count() / a.count()
    assert abs(share - 0.7) <= 0.05


def test_classifier_matches_exact_fit_and_clears_the_bar(spark):
    root = f"{data_dir()}/sf0.1"
    fv = P.census_feature_vectors(spark, root).toPandas()
    sides = P.census_split(spark, root).toPandas().set_index("record_id").side
    scored = P.census_income_classifier(spark, root).toPandas().set_index("record_id")
    x = np.stack(fv.features.to_numpy())
    y = fv.label.to_numpy()
    train = sides.loc[fv.record_id].to_numpy() == "train"
    design = np.hstack([np.ones((len(x), 1)), x])
    mu, sd = design[train].mean(0), design[train].std(0)
    mu[0], sd[0] = 0.0, 1.0
    sd[sd == 0] = 1.0
    z = (design - mu) / sd
    w = np.zeros(z.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-z[train] @ w))
        hess = (z[train] * (p * (1 - p))[:, None]).T @ z[train] + 1e-9 * np.eye(len(w))
        step = np.linalg.solve(hess, z[train].T @ (p - y[train]))
        w -= step
        if np.abs(step).max() < 1e-10:
            break
    exact = 1 / (1 + np.exp(-z[~train] @ w))
    got = scored.loc[fv.record_id[~train], "probability"].to_numpy()
    assert np.mean(np.abs(got - exact) <= 0.02) >= 0.99
    metrics = P.census_model_metrics(spark, root).first()
    assert metrics.n_test == (~train).sum()
    assert metrics.accuracy >= 0.80 and metrics.auc >= 0.85
    terms = P.census_logistic_model(spark, root).toPandas()
    assert terms.term.iloc[0] == "intercept" and len(terms) == x.shape[1] + 1


def brute_auc(scores, labels):
    pos = [s for s, lab in zip(scores, labels) if lab == 1]
    neg = [s for s, lab in zip(scores, labels) if lab != 1]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("per_range", [classification.SCORES_PER_RANGE, 30])
def test_auc_counts_ties_half(spark, monkeypatch, per_range):
    monkeypatch.setattr(classification, "SCORES_PER_RANGE", per_range)
    rng = np.random.default_rng(7)
    scores = rng.integers(0, 5, 300).astype(float).tolist()
    labels = rng.integers(0, 2, 300).tolist()
    df = spark.createDataFrame(list(zip(scores, labels)), "s double, y int")
    row = roc_auc(df, "y", "s").first()
    assert row.n_pos == sum(labels) and row.n_neg == 300 - sum(labels)
    assert row.auc == pytest.approx(brute_auc(scores, labels), abs=1e-12)
    cont = rng.normal(size=500).tolist()
    lab2 = rng.integers(0, 2, 500).tolist()
    df2 = spark.createDataFrame(list(zip(cont, lab2)), "s double, y int")
    assert roc_auc(df2, "y", "s").first().auc == pytest.approx(brute_auc(cont, lab2), abs=1e-12)


def test_ranges_of_scores_stay_level(spark):
    """Ten times the scores in ten times the ranges are no more for each task."""
    for n in (2_000, 20_000):
        ranged = classification.score_ranges(spark.range(n).selectExpr("id * id / 7.0 s"), n // 500)
        assert ranged.groupBy("range").count().agg({"count": "max"}).first()[0] < 1_000


def test_classifier_reports_accuracy_and_auc_beside_its_scores(spark):
    scored = P.census_income_classifier(spark, f"{data_dir()}/sf0.01")
    folder = scored.inputFiles()[0].rsplit("/", 2)[0]
    (metrics,) = spark.read.parquet(f"{folder}/metrics").collect()
    rows = scored.toPandas()
    assert metrics["n_test"] == len(rows)
    assert metrics["accuracy"] == pytest.approx((rows["label"] == rows["prediction"]).mean())
    p, q = (rows.loc[rows["label"] == x, "probability"].to_numpy() for x in (1, 0))
    assert metrics["auc"] == pytest.approx(((p[:, None] > q).mean() + (p[:, None] >= q).mean()) / 2)


def test_census_file_with_awkward_texts(spark, scratch_dir):
    # made-up records: quotes, a comma, a line break, spaces, an empty and an unknown value
    with open(f"{scratch_dir}/a.csv", "w") as f:
        f.write('39,"a ""b"", c\\",77516,,13,"two\nlines",?,"  ",x,y,1,0,40,z,<=50K\n,,,,,,,,,,,,,,\n')
    got = P.load_census_csv(spark, scratch_dir).collect()
    assert len(got) == 2 and all(v is None for v in got[1])
    r = got[0]
    assert (r.age, r.fnlwgt, r.education, r.marital_status, r.occupation, r.relationship) == (39, 77516, None, "two\nlines", "?", None)


def test_saved_model_scores_every_complete_record(spark):
    root = f"{data_dir()}/sf0.1"
    got = P.census_saved_model_scores(spark, root).toPandas().set_index("record_id")
    records = P.trimmed(spark, root).toPandas().set_index("record_id")
    assert sorted(got.index) == sorted(records.index[records[list(P.NUMERIC)].notna().all(axis=1)])
    assert got["prediction"].tolist() == [float(p > 0.5) for p in got["probability"]]
    income = records["income"].reindex(got.index)
    right = (got["prediction"] == 1.0) == (income == ">50K")
    assert right[income.notna()].mean() > 0.8
    same = records.drop(columns="income").reindex(got.index).astype(str).agg("|".join, axis=1)
    assert (got.groupby(same.to_numpy())["probability"].nunique() == 1).all()
