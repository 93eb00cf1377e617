"""SQL text of the published views.

Views are published from SQL text because Spark analyses a SQL view on every
read: a view over a table folder then lists the folder anew and sees rows
appended after publishing.  The expressions mirror
:mod:`snaplake.functions.classes` and :mod:`snaplake.operators.views`; tests
check that both give the same rows.
"""

from __future__ import annotations

from snaplake.functions.classes import MARKET_CAP_BANDS, SECONDS_PER_DAY, PRICE_DOWN, PRICE_STABLE, PRICE_UP, SMALLEST_BAND
from snaplake.schemas import (
    BULK_REPORT_NAMES, MARKET_CAP_BAND, PER_ASSET_REPORT_NAMES, PRICE_STATUS, REFERENCE_DATE,
)


PER_ASSET_VIEW = "vw_assets"
PER_ASSET_HISTORY_VIEW = "vw_assets_history"
BULK_HISTORY_VIEW = "vw_assets_bulk_history"


def utc_date_sql(ts: str) -> str:
    return f"date_from_unix_date(CAST(floor(unix_seconds({ts}) / {SECONDS_PER_DAY}) AS INT))"


def price_status_sql(change: str) -> str:
    return (f"CASE WHEN isnan({change}) THEN '{PRICE_STABLE}' WHEN {change} > 0 THEN '{PRICE_UP}' "
            f"WHEN {change} < 0 THEN '{PRICE_DOWN}' ELSE '{PRICE_STABLE}' END")


def market_cap_band_sql(cap: str) -> str:
    whens = " ".join(f"WHEN {cap} >= {bound!r}D THEN '{label}'" for bound, label in MARKET_CAP_BANDS)
    return f"CASE WHEN isnan({cap}) THEN '{SMALLEST_BAND}' {whens} ELSE '{SMALLEST_BAND}' END"


def _select(mapping: dict[str, str], ts: str, change: str, cap: str) -> str:
    cols = [f"`{src}` AS `{dst}`" for src, dst in mapping.items()]
    cols += [f"{utc_date_sql(ts)} AS {REFERENCE_DATE}",
             f"{price_status_sql(change)} AS {PRICE_STATUS}",
             f"{market_cap_band_sql(cap)} AS {MARKET_CAP_BAND}"]
    return ",\n  ".join(cols)


def history_view_sql(relation: str) -> str:
    """Every per-asset snapshot with report names and derived classes."""
    return (f"SELECT\n  {_select(PER_ASSET_REPORT_NAMES, 'ingestion_timestamp', 'change_percent24_hr', 'market_cap_usd')}"
            f"\nFROM {relation}")


def latest_view_sql(relation: str) -> str:
    """Latest per-asset row per id (newest time, then greatest source file,
    then the remaining columns in table order, as the DataFrame view does)."""
    order = ["ingestion_timestamp", "source_file"] + [
        c for c in PER_ASSET_REPORT_NAMES if c not in ("id", "ingestion_timestamp", "source_file")]
    order_sql = ", ".join(f"`{c}` DESC NULLS LAST" for c in order)
    ranked = (f"(SELECT *, row_number() OVER (PARTITION BY id ORDER BY {order_sql}) AS __rn "
              f"FROM {relation}) ranked WHERE __rn = 1")
    return (f"SELECT\n  {_select(PER_ASSET_REPORT_NAMES, 'ingestion_timestamp', 'change_percent24_hr', 'market_cap_usd')}"
            f"\nFROM {ranked}")


def bulk_history_view_sql(relation: str) -> str:
    """Every bulk snapshot with report names and derived classes."""
    return (f"SELECT\n  {_select(BULK_REPORT_NAMES, 'ingestion_timestamp', 'changepercent24hr', 'marketcapusd')}"
            f"\nFROM {relation}")
