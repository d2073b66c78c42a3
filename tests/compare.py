"""Helpers that compare a Spark result with rows from another engine, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalize(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def duckdb_rows(con, sql: str):
    return con.execute(sql).fetchall()


def register_tables(con, folder: str, names) -> None:
    for n in names:
        con.execute(f"CREATE OR REPLACE VIEW {n} AS SELECT * FROM read_parquet('{folder}/{n}.parquet')")


def mismatches(spark_rows, other_rows, digits: int = 6, rel: float = 1e-9):
    """Rows present in one side but not the other, after rounding floats; [] when equal."""
    a = normalize([tuple(r) for r in spark_rows], digits)
    b = normalize([tuple(r) for r in other_rows], digits)
    if len(a) != len(b):
        return [("row count", len(a), len(b))]
    bad = []
    for x, y in zip(a, b):
        if len(x) != len(y):
            bad.append((x, y))
            continue
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=10 ** -digits):
                    bad.append((x, y))
                    break
            elif u != v:
                bad.append((x, y))
                break
    return bad[:5]
