"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import collections
import datetime
import decimal
import os

import duckdb

TABLES = ["ledger", "media", "uploads", "parse_trees", "predictions", "model_results", "outcomes",
          "status_updates", "doc_requests", "recorded_replies"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return v.astimezone(datetime.timezone.utc).isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def diff(spark_result, duck_result, limit: int = 5) -> str:
    """'' when equal as multisets (and in column names), else a description."""
    scols, srows = spark_result
    dcols, drows = duck_result
    if scols != dcols:
        return f"columns differ: spark {scols} duckdb {dcols}"
    s, d = collections.Counter(srows), collections.Counter(drows)
    if s == d:
        return ""
    only_s = list((s - d).elements())[:limit]
    only_d = list((d - s).elements())[:limit]
    return (f"rows differ: spark {len(srows)} duckdb {len(drows)}\n"
            f"only in spark: {[str(r)[:300] for r in only_s]}\nonly in duckdb: {[str(r)[:300] for r in only_d]}")
