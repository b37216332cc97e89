"""Comparing a Spark result with DuckDB running reference SQL."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("od_history", "components", "components_wide", "release_files")


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    """Rows as tuples with nulls as None, in a canonical order (floats
    rounded to 4 places only for ordering)."""
    out = [tuple(_norm(v) for v in rec)
           for rec in df.astype(object).where(df.notna(), None).itertuples(index=False)]

    def key(r):
        return tuple((x is None, round(x, 4) if isinstance(x, float) else (str(x) if x is not None else ""))
                     for x in r)

    return sorted(out, key=key)


def same_value(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same(spark_df, sql: str, data_dir: str) -> None:
    left = spark_df.toPandas()
    right = duckdb_result(sql, data_dir)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    lr, rr = rows(left), rows(right)
    for a, b in zip(lr, rr):
        assert len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b)), (a, b)
