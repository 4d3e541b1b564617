"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time() else v
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def rows_equal(a, b, rel=1e-9):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x is None or y is None:
            if x is not y:
                return False
        elif isinstance(x, float) or isinstance(y, float):
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def compare_frames(spark_rows, duck_rows, columns, rel=1e-9):
    """Return a list of mismatch descriptions (empty when equal as multisets)."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    for i, (x, y) in enumerate(zip(left, right)):
        if not rows_equal(x, y, rel):
            problems.append(f"row {i}: spark={x} duckdb={y} columns={columns}")
            if len(problems) > 5:
                break
    return problems
