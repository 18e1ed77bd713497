"""The folder of test tables, and comparison of a Spark result with SQL that
DuckDB runs over the same tables as views under their names."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duck_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].astype(object).itertuples(index=False):
        out.append(tuple(_norm(None if (isinstance(x, float) and math.isnan(x)) or x is pd.NA or x is pd.NaT else x) for x in rec))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same_rows(spark_df, sql: str, data_dir: str, rel: float = 1e-9):
    """The Spark result and the SQL result hold the same multiset of rows."""
    left = spark_df.toPandas()
    right = duck_frame(sql, data_dir)
    cols = list(left.columns)
    assert sorted(cols) == sorted(right.columns), (cols, list(right.columns))
    a, b = rows_of(left, cols), rows_of(right, cols)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None or u == v, (x, y)
                if u is not None:
                    assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
