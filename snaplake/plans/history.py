"""Jobs over the history tables: latest state, views, classes and series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaplake.operators import latest, reports, views
from snaplake.plans.views_sql import (
    BULK_HISTORY_VIEW, PER_ASSET_HISTORY_VIEW, bulk_history_view_sql, history_view_sql,
)
from snaplake.sinks import lake
from snaplake.sources.tables import read_table, table_path


def _assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "asset_history")


def _bulk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bulk_history")


def gold_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of each asset with report names and derived classes."""
    return views.gold_latest(_assets(spark, tables_dir))


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest whole per-asset history row of every id."""
    return latest.latest_assets(_assets(spark, tables_dir))


def history_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every per-asset snapshot, with report names and derived classes, as a view; returns the view."""
    relation = f"parquet.`{table_path(tables_dir, 'asset_history')}`"
    lake.publish_sql_view(spark, PER_ASSET_HISTORY_VIEW, history_view_sql(relation))
    return spark.table(PER_ASSET_HISTORY_VIEW)


def history_view_bulk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every bulk snapshot, with report names and derived classes, as a view; returns the view."""
    relation = f"parquet.`{table_path(tables_dir, 'bulk_history')}`"
    lake.publish_sql_view(spark, BULK_HISTORY_VIEW, bulk_history_view_sql(relation))
    return spark.table(BULK_HISTORY_VIEW)


def bulk_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of each asset from the bulk history."""
    return views.bulk_latest(_bulk(spark, tables_dir))


def history_time_grains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History view plus UTC wall-clock time and hour of day."""
    return views.history_time_grains(_assets(spark, tables_dir))


def business_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-asset history renamed by the stored column map."""
    return views.aliases_by_map(_assets(spark, tables_dir),
                                read_table(spark, tables_dir, "column_aliases"), "per_asset")


def reference_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC calendar date of every distinct ingestion time."""
    return reports.reference_dates(_assets(spark, tables_dir))


def price_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows per price direction."""
    return reports.price_status_counts(_assets(spark, tables_dir))


def market_cap_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows per market-cap band."""
    return reports.market_cap_band_counts(_assets(spark, tables_dir))


def asset_price_series(spark: SparkSession, tables_dir: str, asset_id: str = "zorvane") -> DataFrame:
    """One asset's full snapshot series in time order."""
    return views.asset_price_series(_assets(spark, tables_dir), asset_id)


def daily_asset_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each asset's last snapshot of each UTC day."""
    return reports.daily_asset_series(_assets(spark, tables_dir))


def daily_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots per UTC day and price direction."""
    return reports.daily_status_counts(_assets(spark, tables_dir))


def daily_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct assets per UTC day and market-cap band."""
    return reports.daily_band_counts(_assets(spark, tables_dir))


def approx_distinct_assets_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct assets per UTC day."""
    return reports.approx_distinct_assets_daily(_assets(spark, tables_dir))


def cross_path_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest state per asset in the per-asset history against the bulk history."""
    return reports.cross_path_reconciliation(_assets(spark, tables_dir), _bulk(spark, tables_dir))


def snapshot_gaps(spark: SparkSession, tables_dir: str, min_gap_hours: float = 6.0) -> DataFrame:
    """Stretches of more than ``min_gap_hours`` without a snapshot, per asset."""
    return reports.snapshot_gaps(_assets(spark, tables_dir), min_gap_hours)


def rank_changes(spark: SparkSession, tables_dir: str, min_move: int = 2) -> DataFrame:
    """Assets whose rank moved by more than ``min_move`` places within a UTC day."""
    return reports.rank_changes(_assets(spark, tables_dir), min_move)


def price_change_check(spark: SparkSession, tables_dir: str, horizon_hours: float = 24.0,
                       tolerance_pct: float = 1.0) -> DataFrame:
    """Reported 24-hour change of each snapshot against the change computed
    from the asset's price ``horizon_hours`` earlier."""
    return reports.price_change_check(_assets(spark, tables_dir), horizon_hours, tolerance_pct)


def hourly_price_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly open, high, low and close price of each asset."""
    return reports.hourly_price_ohlc(_assets(spark, tables_dir))


def market_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each asset's share of the day's total market capitalisation."""
    return reports.market_share_daily(_assets(spark, tables_dir))


def top_movers_daily(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """Per UTC day, the assets with the largest rise and fall of the 24-hour change."""
    return reports.top_movers_daily(_assets(spark, tables_dir), top)
