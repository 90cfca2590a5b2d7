"""Compare a Spark result with rows from another engine, by value and ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat() if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return json.dumps([norm(x) for x in v])
    if isinstance(v, dict):
        return json.dumps({k: norm(x) for k, x in sorted(v.items())})
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    return v


def _sortable(x):
    if isinstance(x, float):
        return f"{x:.4f}"
    return "" if x is None else str(x)


def _key(row):
    return tuple((x is None, _sortable(x)) for x in row)


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def canonical(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in row) for row in rows), key=_key)


def assert_same_rows(spark_rows, other_rows, columns=None):
    a, b = canonical(spark_rows), canonical(other_rows)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y)), f"row {i} differs{' in ' + str(columns) if columns else ''}:\n spark: {x}\n other: {y}"
