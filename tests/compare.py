"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating, float, decimal.Decimal)):
        return round(float(v), digits) + 0.0
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        if len(v) and isinstance(v[0], tuple) and len(v[0]) == 2 and not isinstance(v, np.ndarray):
            return tuple(sorted((str(k), _norm(x, digits)) for k, x in v))
        return tuple(_norm(x, digits) for x in v)
    if pd.isna(v) if not isinstance(v, (str, bytes)) else False:
        return None
    return v


def rows_of(records: list[dict], columns: list[str], digits: int) -> list[tuple]:
    out = [tuple(_norm(r.get(c), digits) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df, digits: int = 6):
    cols = df.columns
    recs = [r.asDict(recursive=True) for r in df.collect()]
    return cols, rows_of(recs, cols, digits)


def duck_rows(con, sql: str, columns: list[str], digits: int = 6):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    recs = [dict(zip(names, row)) for row in res.fetchall()]
    missing = [c for c in columns if c not in names]
    assert not missing, f"reference query lacks columns {missing}"
    return rows_of(recs, columns, digits)


def assert_same(df, con, sql: str, digits: int = 6, allow_empty: bool = False) -> None:
    cols, got = spark_rows(df, digits)
    want = duck_rows(con, sql, cols, digits)
    assert allow_empty or want, "reference query returned no rows; the comparison would prove nothing"
    if got != want and len(got) == len(want) and _close(got, want):
        return
    if got != want:
        gs, ws = set(got), set(want)
        only_s = sorted(gs - ws, key=str)[:5]
        only_d = sorted(ws - gs, key=str)[:5]
        raise AssertionError(
            f"rows differ: spark={len(got)} duckdb={len(want)}\n"
            f"only in spark: {only_s}\nonly in duckdb: {only_d}"
        )


def _close(got, want, tol: float = 0.0101) -> bool:
    """Pairs differing only in floats by at most one unit in the second decimal.

    DuckDB's ``round_even`` and Python's ``round`` disagree on a few doubles
    whose shortest text ends in 5; the jobs follow Python.
    """
    only_g = sorted(set(got) - set(want), key=str)
    only_w = sorted(set(want) - set(got), key=str)
    if len(only_g) != len(only_w):
        return False

    def key(row):
        return tuple(None if isinstance(v, float) else v for v in row)

    pool = {}
    for row in only_w:
        pool.setdefault(key(row), []).append(row)
    for row in only_g:
        cands = pool.get(key(row), [])
        hit = None
        for c in cands:
            if all(
                (a == b) or (isinstance(a, float) and isinstance(b, float) and abs(a - b) <= tol)
                for a, b in zip(row, c)
            ):
                hit = c
                break
        if hit is None:
            return False
        cands.remove(hit)
    return True
