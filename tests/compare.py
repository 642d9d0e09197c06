"""Helpers that compare a Spark result with a DuckDB result as multisets (or in order)."""

from __future__ import annotations

import math

import duckdb
import datetime
import decimal

TABLES = ("invoice_lines", "invoice_text", "customer_feed")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the three project tables of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def _close(a, b, rel=1e-9, abs_=1e-6):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row):
    return tuple(
        (0, 0.0, "") if x is None else (1, round(float(x), 4), "") if isinstance(x, (int, float)) else (2, 0.0, repr(x))
        for x in row
    )


def assert_same(spark_df, duck: tuple[list[str], list[tuple]], ordered: bool = False, rel=1e-9, abs_=1e-6):
    """Assert a Spark DataFrame and a DuckDB result hold the same rows (same order if ``ordered``)."""
    cols_a, a = spark_rows(spark_df)
    cols_b, b = duck
    assert cols_a == cols_b, (cols_a, cols_b)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert _close(x, y, rel, abs_), f"row {i}: {x} != {y}"
