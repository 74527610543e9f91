"""Comparing a Spark result with rows from DuckDB as multisets."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ("invoice_lines", "late_invoice_lines", "invoice_csv_text", "stock_counts", "product_categories")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_multiset(records, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in records),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(df, con, sql: str) -> None:
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = as_multiset([dict(zip(want_cols, r)) for r in cur.fetchall()], want_cols)
    assert df.columns == want_cols
    got = as_multiset([r.asDict() for r in df.collect()], df.columns)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g == w
