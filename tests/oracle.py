"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else \
            v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _sortable(x):
    if isinstance(x, float):
        return float(f"{x:.6g}")
    if isinstance(x, tuple):
        return tuple(_sortable(v) for v in x)
    return x


def _key(row):
    return tuple((x is None, str(type(x).__name__), _sortable(x) if x is not None else 0)
                 for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, source_dir: str, sql: str, check_columns: bool = True) -> int:
    """Assert the Spark DataFrame and the DuckDB statement give the same multiset of rows."""
    cols, expected = duck_rows(source_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    if check_columns:
        assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    e, g = normalized(expected), normalized([tuple(r) for r in got])
    assert len(e) == len(g), f"row counts differ: expected {len(e)}, got {len(g)}"
    for a, b in zip(e, g):
        assert _close(a, b), f"first differing row:\n expected {a}\n got      {b}"
    return len(e)
