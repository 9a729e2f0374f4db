"""Order-insensitive comparison of result sets with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("export_rows", "export_files", "site_registry", "stored_stations", "stored_readings", "stored_daily")


def duck_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: list, want: list, label: str = "", rel: float = 1e-9) -> None:
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    w = sorted((tuple(_norm(x) for x in r) for r in want), key=_key)
    assert len(g) == len(w), f"{label}: {len(g)} rows, expected {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        assert len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b)), \
            f"{label}: row {i} differs:\n got  {a}\n want {b}"
