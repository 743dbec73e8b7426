"""Helpers comparing a Spark job with its SQL statement run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "execution_lines", "report_files", "report_grids", "page_texts", "countries",
    "macro_series", "event_years", "label_rules", "function_groups", "variable_dictionary",
]


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, root: str, sql: str, rel: float = 1e-9):
    """Same columns, row count and values (floats to a relative tolerance)."""
    cols, expected = duck_rows(root, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    expected = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=max(rel, 1e-6), abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)
