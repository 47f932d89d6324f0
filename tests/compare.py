"""Order-insensitive comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np


def norm(v):
    if v is None:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float)):
        return (2, f"{round(float(v), 6):.6f}")
    if isinstance(v, tuple):
        return (3, str(tuple(_key(x) for x in v)))
    return (4, str(v))


def close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(got_cols, got_rows, want_cols, want_rows, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    assert list(got_cols) == list(want_cols), f"columns differ: {got_cols} vs {want_cols}"
    got = sorted((tuple(norm(v) for v in r) for r in got_rows), key=lambda r: tuple(_key(v) for v in r))
    want = sorted((tuple(norm(v) for v in r) for r in want_rows), key=lambda r: tuple(_key(v) for v in r))
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        ok = all(close(a, b, rel, abs_) for a, b in zip(g, w))
        assert ok, f"row {i} differs:\n  spark:  {g}\n  duckdb: {w}"
