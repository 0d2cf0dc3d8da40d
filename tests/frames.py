"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

VIEWS = ["raw_logs", "raw_logs_bytes", "transfers", "fetch_attempts", "wallet_requests", "model_versions", "retry_attempts", "refetched_logs"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for v in VIEWS:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{sf_dir}/{v}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() or True else v
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(x) for x in r) for r in res.fetchall()]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def same_rows(spark_rows: list[tuple], duck_rows: list[tuple], ordered: bool = False) -> tuple[bool, str]:
    a, b = (spark_rows, duck_rows) if ordered else (sorted(spark_rows, key=_key), sorted(duck_rows, key=_key))
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return False, f"first difference at row {i}: spark {x} vs sql {y}"
    return True, ""


def explain_text(df) -> str:
    """The formatted physical plan of ``df`` as text."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()
