"""Helpers shared by the tests: locating the test tables and comparing a Spark result
with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def tables_dir(scale: str) -> str:
    """Folder of one scale's tables, under the folder named by TEST_DATA_DIR."""
    import pytest
    root = os.environ["TEST_DATA_DIR"]
    folder = os.path.join(root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables at {folder}")
    return folder


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def normalise(value, places: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        r = round(value, places)
        return 0.0 if r == 0 else r
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, places) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v, places)) for k, v in value.items()))
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def diff_rows(spark_df, sql: str, folder: str, places: int = 6, tol: float = 1e-9) -> dict:
    """Compare as multisets after rounding doubles to ``places``; rows that differ only
    by rounding at the last place (values within ``tol``) are paired up too."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    s = Counter(normalise(r, places) for r in s_rows)
    d = Counter(normalise(r, places) for r in d_rows)
    only_s = sorted((s - d).elements(), key=repr)
    only_d = sorted((d - s).elements(), key=repr)
    if only_s and len(only_s) == len(only_d):
        raw_s = sorted((normalise(r, 15) for r in s_rows if normalise(r, places) in set(only_s)), key=repr)
        raw_d = sorted((normalise(r, 15) for r in d_rows if normalise(r, places) in set(only_d)), key=repr)
        if len(raw_s) == len(raw_d) and all(_close(a, b, tol) for a, b in zip(raw_s, raw_d)):
            only_s, only_d = [], []
    return {"columns_match": s_cols == d_cols, "spark_columns": s_cols, "sql_columns": d_cols,
            "spark_rows": len(s_rows), "sql_rows": len(d_rows),
            "only_spark": only_s[:5], "only_sql": only_d[:5],
            "equal": s_cols == d_cols and not only_s and not only_d}
