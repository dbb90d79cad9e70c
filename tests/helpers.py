"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

UTC = dt.timezone.utc


def norm(v, digits=6):
    if isinstance(v, float):
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v if v.tzinfo else v.replace(tzinfo=UTC)
    return v


def rows_of(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def as_counter(tuples):
    return Counter(tuple(norm(v) for v in t) for t in tuples)
