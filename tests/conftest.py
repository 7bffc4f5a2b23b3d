"""Shared Spark session and test-table locations.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1
table folders (and, when present, the ``odd`` folder of awkward rows).
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dirs() -> list[str]:
    base = data_dir()
    dirs = [f"{base}/sf0.01"]
    if os.path.isdir(f"{base}/odd"):
        dirs.append(f"{base}/odd")
    return dirs


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("mintaka-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        ckpt = tempfile.mkdtemp(prefix="mintaka-tests-")
        session.sparkContext.setCheckpointDir(ckpt)
        session.conf.set("spark.checkpoint.dir", ckpt)
    yield session


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="mintaka-test-run-")
