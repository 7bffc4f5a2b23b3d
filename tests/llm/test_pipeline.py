"""The corpus pipeline from raw documents to packed windows."""

from __future__ import annotations

import pandas as pd

import corpus_pipeline
from conftest import table_dirs


def test_stages_hand_documents_on(spark):
    for root in table_dirs():
        docs = spark.read.parquet(f"{root}/documents.parquet")
        columns, ids = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.written(stage(spark, docs, root), "pipeline_test")
            assert docs.columns == columns, name
            left = {r["doc_id"] for r in docs.select("doc_id").collect()}
            assert left <= ids and len(left) > 0.5 * len(ids), name
            ids = left
        got = corpus_pipeline.STAGES[-1][1](spark, docs, root).toPandas()
        assert set(got["doc_id"]) == ids
        assert (got["ids"].map(len) == got["length"]).all()


def test_run_keeps_clean_documents(spark):
    root = table_dirs()[0]
    got = corpus_pipeline.run(spark, root).select("doc_id").distinct().toPandas()
    labels = pd.read_parquet(f"{root}/labels.parquet")
    left = labels["doc_id"].isin(got["doc_id"])
    assert left[labels["quality"] == 1].mean() > 0.8 and left[labels["quality"] == 0].mean() < 0.05
