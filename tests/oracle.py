"""Compare a Spark result with reference SQL run by DuckDB over the same stored tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

STORED_TABLES = ("products", "shop_orders", "order_items", "landing_lines", "securities", "load_requests",
                 "quote_bars", "checkout_messages", "fund_prices")


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in STORED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (dt.datetime, dt.date, str)):
        return v
    return v


def _coarse(v):
    return float(f"{v:.6g}") if isinstance(v, float) else v


def _sort_key(row):
    return tuple((x is None, "" if x is None else str(_coarse(x))) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in row) for row in rows), key=_sort_key)


def diff(spark_df, data_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when the Spark rows equal the SQL rows as multisets (doubles to a relative
    1e-9), else a short report."""
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(duck_rows(data_dir, sql))
    if len(got) == len(want) and all(
        len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)) for g, w in zip(got, want)
    ):
        return None
    gc, wc = Counter(got), Counter(want)
    extra = list((gc - wc).elements())[:limit]
    missing = list((wc - gc).elements())[:limit]
    return (f"rows spark={len(got)} sql={len(want)}; only in spark: {extra}; only in sql: {missing}")
