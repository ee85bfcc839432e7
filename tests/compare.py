"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import inspect
import math

import duckdb

TABLES = (
    "crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
    "erp_loc_a101", "erp_px_cat_g1v2", "sales_extract_lines",
)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def call_job(fn, spark, source_dir, **params):
    accepted = inspect.signature(fn).parameters
    return fn(spark, source_dir, **{k: v for k, v in params.items() if k in accepted})


def diff(spark_rows, duck_rows, ordered=False):
    """A readable difference of two row lists, or '' when they are equal."""
    a, b = list(spark_rows), list(duck_rows)
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    if a == b:
        return ""
    sa = {}
    for r in a:
        sa[r] = sa.get(r, 0) + 1
    for r in b:
        sa[r] = sa.get(r, 0) - 1
    extra = [r for r, n in sa.items() if n > 0][:5]
    missing = [r for r, n in sa.items() if n < 0][:5]
    if not extra and not missing:
        return f"same rows, different order; first spark rows {a[:3]} duck rows {b[:3]}"
    return f"spark={len(a)} duck={len(b)}; only in spark {extra}; only in duck {missing}"
