"""Comparing query results as bags of rows, with a tolerance for floating-point noise."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

REL_TOL = 1e-9
ABS_TOL = 1e-9


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def _key(row):
    return tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v for v in row)


def assert_same_rows(actual, expected, ordered: bool = False):
    """Assert two lists of tuples hold the same rows (as bags unless ``ordered``)."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    b = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} expected"
    if not ordered:
        a = sorted(a, key=lambda r: repr(_key(r)))
        b = sorted(b, key=lambda r: repr(_key(r)))
    mismatches = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y))]
    if mismatches and not ordered:
        # Near-equal floats can sort differently; fall back to an exact bag comparison of rounded keys.
        if Counter(map(_key, a)) == Counter(map(_key, b)):
            return
    assert not mismatches, f"{len(mismatches)} rows differ, e.g. {mismatches[:3]}"
