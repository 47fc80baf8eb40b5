"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter

import duckdb

SOURCES = ("telemetry_events", "vehicles", "drivers", "customers", "trips")


def duckdb_rows(source_dir: str, sql: str, tables=SOURCES, views=None):
    """Run ``sql`` in DuckDB with each source, and each table of ``views``, registered as a view."""
    con = duckdb.connect()
    try:
        for name, table in (views or {}).items():
            con.register(name, table)
        for t in tables:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, [tuple(r) for r in cur.fetchall()]
    finally:
        con.close()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _close(a, b, last_digit=False):
    """Equal but for float noise, or, with ``last_digit``, one unit of a value rounded to 2 or 3 places."""
    for x, y in zip(a, b, strict=True):
        if isinstance(x, float) and isinstance(y, float):
            gap = abs(x - y)
            places = 2 if round(x, 2) == x and round(y, 2) == y else 3
            rounded = round(x, places) == x and round(y, places) == y
            if gap > 3e-9 * max(1.0, abs(x)) and not (last_digit and rounded and gap < 1.001 * 10**-places):
                return False
        elif x != y:
            return False
    return True


def unmatched(left, right, digits=9, boundary_rows=3):
    """Rows of ``left`` and ``right`` that have no partner in the other.

    Doubles may differ by float noise.  A mean that lies on a rounding boundary
    can fall either way; that is rare, so at most ``boundary_rows`` rows may
    differ by one unit of a rounded value's last digit.
    """
    a, b = (Counter(tuple(_norm(v, digits) for v in r) for r in rows) for rows in (left, right))
    only_a, only_b = list((a - b).elements()), list((b - a).elements())
    for last_digit in (False, True):
        rest, paired = [], 0
        for r in only_a:
            partner = next((i for i, s in enumerate(only_b) if _close(r, s, last_digit)), None)
            if partner is None or last_digit and paired == boundary_rows:
                rest.append(r)
            else:
                del only_b[partner]
                paired += 1
        only_a = rest
    return only_a, only_b
