"""Compare Spark results with expected rows as multisets."""

from __future__ import annotations

import datetime as dt
from collections import Counter


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def as_key(row: dict, cols: list[str]):
    return tuple(repr(norm(row.get(c))) for c in cols)


def diff(actual_rows: list[dict], expected_rows: list[dict], cols: list[str], limit: int = 5):
    """Return a description of differences, or '' when the multisets are equal."""
    a = Counter(as_key(r, cols) for r in actual_rows)
    e = Counter(as_key(r, cols) for r in expected_rows)
    if a == e:
        return ""
    extra = list((a - e).elements())[:limit]
    missing = list((e - a).elements())[:limit]
    return (f"actual {sum(a.values())} rows, expected {sum(e.values())};\n"
            f"unexpected: {extra}\nmissing: {missing}")
