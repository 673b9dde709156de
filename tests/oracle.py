"""Compare a Spark result with independent SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{root}/{name}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _split(row):
    """Exact part (everything but floats) and float part of a normalized row."""
    exact, floats = [], []
    for v in row:
        if isinstance(v, float):
            exact.append("<float>")
            floats.append(v)
        else:
            exact.append(v)
    return tuple(exact), floats


def assert_same_rows(got_rows, want_rows, rel: float = 1e-9) -> None:
    """Equal as multisets; floats compared with a relative tolerance."""
    got = normalized(got_rows, 12)
    want = normalized(want_rows, 12)
    missing = want - got
    extra = got - want
    if missing or extra:
        left = sorted((_split(r) for r in missing.elements()), key=repr)
        right = sorted((_split(r) for r in extra.elements()), key=repr)
        ok = len(left) == len(right) and all(
            a[0] == b[0] and all(math.isclose(x, y, rel_tol=rel, abs_tol=1e-9) for x, y in zip(a[1], b[1]))
            for a, b in zip(left, right)
        )
        assert ok, (
            f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
            f"missing e.g. {list(missing)[:3]}, unexpected e.g. {list(extra)[:3]}"
        )


def assert_matches_sql(df, root: str, sql: str) -> None:
    """The DataFrame equals the SQL result as a multiset, column names included."""
    cols, expected = duckdb_rows(root, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    assert_same_rows(df.collect(), expected)
