"""Column -> Column building blocks.  All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from snaplake.functions.classes import market_cap_band, price_status, utc_date, utc_wall_clock

__all__ = [
     "price_status", "market_cap_band",
    "utc_date", "utc_wall_clock",
]
