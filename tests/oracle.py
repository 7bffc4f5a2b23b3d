"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
import re

import duckdb
import numpy as np
import pandas as pd

TABLE_NAMES = (
    "candle_payloads daily_bars census_records points centroid_seeds graph_nodes graph_links "
    "weather_obs cars"
).split()


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    # The statements must not depend on the DuckDB session zone.
    con.execute(f"SET TimeZone = '{os.environ.get('ORACLE_TIME_ZONE', 'UTC')}'")
    for name in TABLE_NAMES:
        if re.search(rf"\b{name}\b", sql):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, datetime.date):
        return datetime.datetime.combine(v, datetime.time())
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm_value(x) for x in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) for x in r))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return a == b
    return a == b


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def compare(spark_df, sql: str, root: str, rel: float = 1e-9, abs_: float = 1e-9) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal)."""
    got = spark_rows(spark_df)
    want = duckdb_result(sql, root)
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(want.columns)}")
        return problems
    g, w = _rows(got), _rows(want)
    if len(g) != len(w):
        problems.append(f"row counts differ: spark {len(g)} vs sql {len(w)}")
    for i, (a, b) in enumerate(zip(g, w)):
        if not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            problems.append(f"row {i}: spark {a} vs sql {b}")
            if len(problems) > 5:
                break
    return problems


def compare_frames(got_df, want_df, rel: float = 1e-9, abs_: float = 1e-9) -> list[str]:
    """Differences between two Spark results, ignoring row order."""
    got, want = got_df.toPandas(), want_df.toPandas()
    if list(got.columns) != list(want.columns):
        return [f"columns differ: {list(got.columns)} vs {list(want.columns)}"]
    g, w = _rows(got), _rows(want)
    problems = []
    if len(g) != len(w):
        problems.append(f"row counts differ: {len(g)} vs {len(w)}")
    for i, (a, b) in enumerate(zip(g, w)):
        if not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            problems.append(f"row {i}: {a} vs {b}")
            if len(problems) > 5:
                break
    return problems
