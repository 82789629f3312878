"""Order-insensitive comparison of result rows, with a tolerance for floating point."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("facility_daily", "facility_region", "region_shapes", "donor_visits", "region_population")


def duck(folder: str):
    """A DuckDB connection with one view per stored table."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, repr(v)))
    return out


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected):
    act = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(act) == len(exp), f"{len(act)} rows, expected {len(exp)}"
    for i, (a, e) in enumerate(zip(act, exp)):
        assert len(a) == len(e) and all(_same(x, y) for x, y in zip(a, e)), f"row {i}: {a} != {e}"
