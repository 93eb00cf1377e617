"""Report views: storage columns renamed to report names plus the reference
date, price direction and market-cap band.  All views are single projections
(no shuffle) except the latest views, which add one top-1 per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.classes import market_cap_band, price_status, utc_date, utc_wall_clock
from snaplake.operators.latest import latest_assets, latest_bulk
from snaplake.schemas import (
    BULK_REPORT_NAMES, MARKET_CAP_BAND, PER_ASSET_REPORT_NAMES, PRICE_STATUS, REFERENCE_DATE,
)


def renamed(mapping: dict[str, str]) -> list[Column]:
    return [F.col(src).alias(dst) for src, dst in mapping.items()]


def derived(ts: str, change: str, cap: str) -> list[Column]:
    """The three derived report columns."""
    return [
        utc_date(ts).alias(REFERENCE_DATE),
        price_status(change).alias(PRICE_STATUS),
        market_cap_band(cap).alias(MARKET_CAP_BAND),
    ]


def history_view(history: DataFrame) -> DataFrame:
    """Every per-asset snapshot with report names and derived classes (18 columns)."""
    return history.select(
        *renamed(PER_ASSET_REPORT_NAMES),
        *derived("ingestion_timestamp", "change_percent24_hr", "market_cap_usd"),
    )


def gold_latest(history: DataFrame) -> DataFrame:
    """Current state of each asset: its latest row, shown as :func:`history_view`."""
    return history_view(latest_assets(history))


def history_view_bulk(history: DataFrame) -> DataFrame:
    """Every bulk snapshot with report names and derived classes (17 columns).
    The reference date comes from the timestamp, not from ``ingestion_date``."""
    return history.select(
        *renamed(BULK_REPORT_NAMES),
        *derived("ingestion_timestamp", "changepercent24hr", "marketcapusd"),
    )


def bulk_latest(history: DataFrame) -> DataFrame:
    """Current state of each asset from the bulk history."""
    return history_view_bulk(latest_bulk(history))


def with_time_grains(view: DataFrame, ts: str = "dt_hr_ingestao") -> DataFrame:
    """Add the UTC wall-clock time (``timestamp_ntz``) and its hour of day."""
    wall = utc_wall_clock(ts)
    return view.select("*", wall.alias("reference_datetime"),
                       F.hour(wall).cast("int").alias("reference_hour"))


def history_time_grains(history: DataFrame) -> DataFrame:
    return with_time_grains(history_view(history))


def bulk_history_between(history: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Bulk view rows whose ``ingestion_date`` lies in ``[first_day, last_day]``.
    The filter is on the day-partition column, so a partitioned table only
    reads the matching partitions."""
    days = F.col("ingestion_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    return history_view_bulk(history.filter(days))


def asset_price_series(history: DataFrame, asset_id: str) -> DataFrame:
    """One asset's snapshots for charting, in time order (NULL times last)."""
    return (
        history.filter(F.col("id") == F.lit(asset_id))
        .select(
            F.col("ingestion_timestamp").alias("dt_hr_ingestao"),
            F.col("source_file").alias("arquivo_ref"),
            F.col("price_usd").alias("preco_usd"),
            F.col("volume_usd24_hr").alias("volume_usd_24hrs"),
            F.col("market_cap_usd").alias("cap_mercado_usd"),
            F.col("change_percent24_hr").alias("percent_mudanca_24hrs"),
        )
        .orderBy(F.col("dt_hr_ingestao").asc_nulls_last(), F.col("arquivo_ref").asc_nulls_last())
    )


def aliases_by_map(history: DataFrame, aliases: DataFrame, profile: str) -> DataFrame:
    """Rename by a stored column map (``profile, position, storage_name,
    report_name``): mapped columns with a report name, in position order.  The
    map is schema metadata (one row per column), so it is read on the driver."""
    rows = (
        aliases.filter((F.col("profile") == profile) & F.col("report_name").isNotNull())
        .select("position", "storage_name", "report_name").distinct()
        .orderBy("position").collect()
    )
    present = set(history.columns)
    return history.select(*[F.col(f"`{r.storage_name}`").alias(r.report_name)
                            for r in rows if r.storage_name in present])
