"""Shared helpers for tests: order-insensitive row comparison."""

import datetime
import decimal
import math
from collections import Counter


def canon(v):
    if isinstance(v, bool) or v is None or isinstance(v, (int, str)):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.10g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return "ts:" + v.isoformat()
    if isinstance(v, datetime.date):
        return "d:" + v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    return str(v)


def canon_rows(rows):
    return sorted((tuple(canon(x) for x in r) for r in rows), key=repr)


def assert_same_rows(got, want, limit=5):
    a, b = canon_rows(got), canon_rows(want)
    if a != b:
        ca, cb = Counter(a), Counter(b)
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected\n only got: {list((ca - cb).elements())[:limit]}\n"
            f" only expected: {list((cb - ca).elements())[:limit]}")
