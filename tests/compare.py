"""Compare a Spark result with a DuckDB statement over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
from pyspark.sql import Row


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        # DuckDB structs arrive as dicts in field order; maps compare as sorted entries.
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _map_norm(v):
    """Like _norm, but dicts are maps: compared as their entries sorted by key."""
    if isinstance(v, dict):
        return tuple(sorted((_map_norm(k), _map_norm(x)) for k, x in v.items()))
    if isinstance(v, (Row, list, tuple)):
        return tuple(_map_norm(x) for x in v)
    return _norm(v)


def _sort_key(v):
    if isinstance(v, tuple):
        return tuple(_sort_key(x) for x in v)
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.6e}")
    if isinstance(v, bool):
        return (2, str(v))
    if isinstance(v, (int,)):
        return (1, f"{float(v):.6e}", v)
    return (3, str(v))


def _close(a, b, rel=1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def duckdb_rows(tables_dir: str, sql: str, maps: bool = False):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    norm = _map_norm if maps else _norm
    return [norm(r) for r in rows]


def spark_rows(df, maps: bool = False):
    norm = _map_norm if maps else _norm
    return [norm(tuple(r)) for r in df.collect()]


def assert_same(df, tables_dir: str, sql: str, maps: bool = False, drop=()):
    """Fail unless the DataFrame and the statement return the same rows, any order."""
    cols = [c for c in df.columns if c not in drop]
    got = sorted(spark_rows(df.select(*cols), maps), key=_sort_key)
    want = sorted(duckdb_rows(tables_dir, sql, maps), key=_sort_key)
    if drop:
        want = sorted([tuple(x for c, x in zip(df.columns, r) if c not in drop) for r in want], key=_sort_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]!r} sql={bad[0][1]!r}"
