"""Comparison helpers for DataFrame results."""

from __future__ import annotations

import math


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def _sort_key(row):
    return tuple((v is None, str(v) if isinstance(v, float) else v if v is not None else "") for v in row)


def _rounded(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


def assert_same_rows(actual, expected, tol=1e-9):
    """Multiset equality of row tuples, floats compared with a tolerance."""
    actual = sorted(actual, key=lambda r: _sort_key(_rounded(r)))
    expected = sorted(expected, key=lambda r: _sort_key(_rounded(r)))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e), (a, e)
        assert all(_close(x, y, tol) for x, y in zip(a, e)), (a, e)
