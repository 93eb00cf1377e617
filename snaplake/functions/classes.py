"""Derived report columns: UTC calendar date, UTC wall clock, price direction
and market-cap band.

Dates come from the instant itself (microseconds since the epoch), so they do
not depend on the session time zone.  NaN compares greater than every number
in Spark, so the classes check it explicitly: NaN is ``STABLE`` and
``SMALL CAP``, as is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Market-cap bands: lower bound (inclusive) and label, from the largest down.
MARKET_CAP_BANDS = [
    (1e11, "MEGA CAP"),
    (1e10, "LARGE CAP"),
    (1e9, "MID CAP"),
]
SMALLEST_BAND = "SMALL CAP"

# Price directions of the 24-hour change.
PRICE_UP, PRICE_DOWN, PRICE_STABLE = "UP", "DOWN", "STABLE"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(_as_column(ts))  # whole seconds, rounded down: exact as doubles
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_wall_clock(ts: Column | str) -> Column:
    """UTC wall-clock time of an instant as ``timestamp_ntz``."""
    return F.convert_timezone(None, F.lit("UTC"), _as_column(ts).cast("timestamp"))


def price_status(change: Column | str) -> Column:
    """``UP`` above zero, ``DOWN`` below, otherwise ``STABLE`` (0, -0.0, NULL, NaN)."""
    c = _as_column(change)
    return (
        F.when(F.isnan(c), F.lit(PRICE_STABLE))
        .when(c > 0, F.lit(PRICE_UP))
        .when(c < 0, F.lit(PRICE_DOWN))
        .otherwise(F.lit(PRICE_STABLE))
    )


def market_cap_band(cap: Column | str) -> Column:
    """Band of a market capitalisation; NULL, NaN and negatives are the smallest band."""
    c = _as_column(cap)
    expr = F.when(F.isnan(c), F.lit(SMALLEST_BAND))
    for bound, label in MARKET_CAP_BANDS:
        expr = expr.when(c >= F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(SMALLEST_BAND))
