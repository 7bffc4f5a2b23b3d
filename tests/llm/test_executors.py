"""Executors run every corpus job without a copy of the package."""

from __future__ import annotations

import os
import subprocess
import sys

from conftest import data_dir

SCRIPT = """
import sys, tempfile
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from mintaka.llm import jobs
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
    .config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", tempfile.mkdtemp()).getOrCreate())
for job in (jobs.packed_windows, jobs.documents_with_pseudonyms, jobs.near_duplicate_groups, jobs.document_languages,
            jobs.documents_like_good_ones, jobs.page_texts, jobs.nearest_vectors, jobs.token_alignments, jobs.exact_copies):
    job(spark, sys.argv[2]).write.format("noop").mode("overwrite").save()
"""


def test_code_travels_with_the_tasks(tmp_path):
    """A session of its own, started where the package can't be found by its workers."""
    repo = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = {k: v for k, v in os.environ.items() if k not in ("PYTHONPATH", "SPARK_ENV_LOADED", "PYSPARK_GATEWAY_PORT")}
    run = subprocess.run(
        [sys.executable, "-c", SCRIPT, repo, f"{data_dir()}/sf0.001"], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600
    )
    assert run.returncode == 0, run.stderr[-2000:]
