"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("num", float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return v


def _round_key(row, digits=6):
    out = []
    for v in row:
        if isinstance(v, tuple) and v and v[0] == "num":
            out.append(("num", round(v[1], digits)))
        else:
            out.append(v)
    return tuple(out)


def assert_same_rows(spark_rows, duck_rows, rel=1e-9):
    """Multiset equality, numbers compared with a small relative tolerance."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    ca, cb = Counter(_round_key(r) for r in a), Counter(_round_key(r) for r in b)
    if ca == cb:
        return
    sa = sorted(a, key=repr)
    sb = sorted(b, key=repr)
    for x, y in zip(sa, sb):
        assert len(x) == len(y)
        for u, w in zip(x, y):
            if isinstance(u, tuple) and isinstance(w, tuple) and u and w and u[0] == w[0] == "num":
                assert math.isclose(u[1], w[1], rel_tol=rel, abs_tol=1e-9), f"{x} != {y}"
            else:
                assert u == w, f"{x} != {y}"
