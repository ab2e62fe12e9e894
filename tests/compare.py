"""Compare a Spark result with a DuckDB statement of the expected rows, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("card_txns", "cardholders", "txn_feed", "verdict_log")


def duckdb_rows(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return pd.DataFrame.from_records(cur.fetchall(), columns=columns, coerce_float=False)


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if v is pd.NaT:
        return None
    return v


def row_multiset(pdf: pd.DataFrame, columns, digits: int = 6) -> Counter:
    out = Counter()
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out[tuple(_norm(None if (not isinstance(v, (list, tuple)) and pd.isna(v)) else v, digits) for v in rec)] += 1
    return out


def _is_float(v) -> bool:
    return isinstance(v, float)


def _sort_key(row):
    # non-float values first (as text), then floats: rows that differ only in the last
    # bits of a float still line up with each other
    fixed = tuple("" if v is None else f"{type(v).__name__}:{v}" for v in row if not _is_float(v))
    floats = tuple(v for v in row if _is_float(v))
    return fixed, floats


def _normalized(pdf: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in pdf.itertuples(index=False, name=None):
        rows.append(tuple(_norm(None if (not isinstance(v, (list, tuple)) and pd.isna(v)) else v, 12) for v in rec))
    return sorted(rows, key=_sort_key)


def assert_same_rows(spark_df, sql: str, tables_dir: str, digits: int = 6) -> int:
    """Assert equal columns and equal multisets of rows; floats agree to a relative
    ``10 ** -digits`` (sums taken in another order differ in the last bits)."""
    got = pd.DataFrame.from_records([tuple(r) for r in spark_df.collect()], columns=spark_df.columns)
    want = duckdb_rows(sql, tables_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = _normalized(got), _normalized(want)
    tol = 10.0 ** -digits
    if len(a) != len(b) or any(
        len(x) != len(y) or not all(
            (math.isclose(u, v, rel_tol=tol, abs_tol=tol) if _is_float(u) and _is_float(v) else u == v)
            for u, v in zip(x, y)
        )
        for x, y in zip(a, b)
    ):
        ca, cb = row_multiset(got, got.columns, digits), row_multiset(want, want.columns, digits)
        extra, missing = list((ca - cb).items())[:5], list((cb - ca).items())[:5]
        raise AssertionError(f"rows differ: spark-only {extra} duckdb-only {missing} (sizes {len(got)} vs {len(want)})")
    return len(got)


def _close(a, b, rel: float) -> bool:
    a = _norm(None if a is None or (isinstance(a, float) and math.isnan(a)) else a, 12)
    b = _norm(None if b is None or (isinstance(b, float) and math.isnan(b)) else b, 12)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def assert_close_by_key(spark_df, sql: str, tables_dir: str, key, rel: float = 1e-7) -> int:
    """Rows matched on ``key`` (unique) and compared with a relative float tolerance."""
    got = pd.DataFrame.from_records([tuple(r) for r in spark_df.collect()], columns=spark_df.columns)
    want = duckdb_rows(sql, tables_dir)
    assert list(got.columns) == list(want.columns)
    key = [key] if isinstance(key, str) else list(key)
    g = {tuple(r[k] for k in key): r for r in got.to_dict("records")}
    w = {tuple(r[k] for k in key): r for r in want.to_dict("records")}
    assert len(g) == len(got) and len(w) == len(want) and set(g) == set(w)
    for k, row in w.items():
        for c in want.columns:
            assert _close(g[k][c], row[c], rel), (k, c, g[k][c], row[c])
    return len(got)
