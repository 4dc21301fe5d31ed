"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["train_ads", "test_ads", "active_ads", "ad_periods", "ad_images", "model_scores",
          "category_names", "city_points", "word_vectors"]


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.date()
    if v is pd.NaT:
        return None
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def same_value(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, con, sql: str, keys: list[str] | None = None, rel: float = 1e-6,
                abs_: float = 1e-9) -> None:
    """Columns, row count and every value agree (rows matched by sorting)."""
    got = spark_df.toPandas()
    want = con.sql(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    order = [cols.index(k) for k in keys] if keys else list(range(len(cols)))
    g = sorted(rows_of(got), key=lambda r: _sort_key([r[i] for i in order] + list(r)))
    w = sorted(rows_of(want), key=lambda r: _sort_key([r[i] for i in order] + list(r)))
    bad = []
    for rg, rw in zip(g, w):
        for c, a, b in zip(cols, rg, rw):
            if not same_value(a, b, rel, abs_):
                bad.append((c, a, b, rg[:3]))
                break
        if len(bad) >= 5:
            break
    assert not bad, bad
