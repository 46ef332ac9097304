"""Comparison helpers for DataFrames against plain-Python expectations."""

from __future__ import annotations

import math


def _norm(v, places=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, list):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of(df, columns=None, places=9):
    columns = columns or df.columns
    return sorted(
        (tuple(_norm(r[c], places) for c in columns) for r in df.select(*columns).collect()),
        key=repr,
    )


def as_rows(dicts, columns, places=9):
    return sorted((tuple(_norm(d[c], places) for c in columns) for d in dicts), key=repr)
