"""Comparing a Spark result with a DuckDB result as unordered multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("firms", "statements", "prices", "betas")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0 if abs(v) < 1e12 else float(f"{v:.12e}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def diff_rows(spark_rows, duck_rows, digits: int = 6, rel_tol: float = 1e-9):
    """Rows present in one result but not the other, after rounding doubles to `digits`."""
    a = normalise([tuple(r) for r in spark_rows], digits)
    b = normalise(duck_rows, digits)
    if len(a) != len(b):
        return a, b, f"row counts differ: spark {len(a)} duckdb {len(b)}"
    bad = []
    for x, y in zip(a, b):
        if x != y:
            close = len(x) == len(y) and all(
                (p == q)
                or (isinstance(p, float) and isinstance(q, float) and math.isclose(p, q, rel_tol=rel_tol, abs_tol=1e-9))
                for p, q in zip(x, y)
            )
            if not close:
                bad.append((x, y))
    return a, b, (f"{len(bad)} rows differ, first: {bad[:2]}" if bad else "")
