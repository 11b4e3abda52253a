"""Helpers comparing a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = ("cycle_readings", "fleets", "cycle_lines", "scoring_runs", "result_docs")


def duck(tables: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = Path(tables) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("num", float(f"{v + 0.0:.6g}"))
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if hasattr(v, "tolist"):
        return _canon(v.tolist())
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("num", float(v))
    if isinstance(v, int):
        return ("num", float(v))
    if hasattr(v, "isoformat"):
        return ("ts", v.replace(tzinfo=None).isoformat() if getattr(v, "tzinfo", None) else v.isoformat())
    return ("s", v)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return _canon(a) == _canon(b)
    return a == b


def _exact_key(row):
    """The row's non-float fields: rows are matched within equal keys."""
    return tuple(_canon(x) for x in row if not isinstance(x, float) and not isinstance(x, (list, tuple)))


def assert_same_rows(spark_rows, spark_cols, duck_cols, duck_rows, ordered: bool = False):
    assert [c.lower() for c in spark_cols] == [c.lower() for c in duck_cols], (spark_cols, duck_cols)
    left = [tuple(r) for r in spark_rows]
    right = [tuple(r) for r in duck_rows]
    assert len(left) == len(right), (len(left), len(right))
    if ordered:
        for a, b in zip(left, right):
            assert all(_close(x, y) for x, y in zip(a, b)), (a, b)
        return
    groups: dict = {}
    for b in right:
        groups.setdefault(_exact_key(b), []).append(b)
    for a in left:
        candidates = groups.get(_exact_key(a), [])
        for i, b in enumerate(candidates):
            if all(_close(x, y) for x, y in zip(a, b)):
                candidates.pop(i)
                break
        else:
            raise AssertionError(("no match", a, candidates[:3]))
