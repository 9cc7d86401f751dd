"""Helpers shared by the tests: DuckDB views over the landed tables and frame comparison."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("export_rows", "export_files", "project_codes", "task_codes", "events")


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{root}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01")) if v == v.quantize(Decimal("0.01")) else v
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in rel.fetchall()]


def assert_same_rows(got, want, context=""):
    """Multiset equality, reporting a few differences."""
    cg, cw = Counter(got), Counter(want)
    if cg == cw:
        return
    extra = list((cg - cw).elements())[:5]
    missing = list((cw - cg).elements())[:5]
    raise AssertionError(
        f"{context}: {len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}"
    )
