"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["engine_cycles", "end_labels", "unit_scores", "work_orders", "model_runs", "mill_runs", "export_lines",
          "escalation_tiers", "dataset_configs"]


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, dict, str)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, list) or (hasattr(v, "tolist") and not isinstance(v, str)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        if seq and isinstance(seq[0], tuple) and len(seq[0]) == 2:
            return {k: _norm(x) for k, x in seq}
        return [_norm(x) for x in seq]
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], tol) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key: list[str] | None = None, tol: float = 1e-9):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), f"columns {list(got.columns)} != {list(expected.columns)}"
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    rows_g = [[_norm(v) for v in r] for r in got.itertuples(index=False)]
    rows_e = [[_norm(v) for v in r] for r in expected.itertuples(index=False)]
    cols = list(got.columns)
    idx = [cols.index(k) for k in (key or cols)]

    def sort_key(r):
        return tuple((r[i] is None, str(r[i]) if not isinstance(r[i], (int, float)) else r[i]) for i in idx)
    rows_g.sort(key=sort_key)
    rows_e.sort(key=sort_key)
    for rg, re_ in zip(rows_g, rows_e):
        for c, a, b in zip(cols, rg, re_):
            assert _close(a, b, tol), f"column {c}: {str(a)[:300]} != {str(b)[:300]} at key {[rg[i] for i in idx]}"
