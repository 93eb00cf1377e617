"""Data-quality jobs over the history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaplake.operators import quality
from snaplake.sources.tables import read_table


def _assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "asset_history")


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, assets, missing prices and missing symbols of the latest rows."""
    return quality.quality_summary(_assets(spark, tables_dir))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids held by more than one history row."""
    return quality.duplicate_keys(_assets(spark, tables_dir), "id")


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, row count and non-NULL count of every history column."""
    return quality.column_profile(_assets(spark, tables_dir))


def ranked_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest rows in ascending rank order."""
    return quality.ranked_listing(_assets(spark, tables_dir))


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five history rows in a fixed order."""
    return quality.preview(_assets(spark, tables_dir), 5)


def duplicate_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, ingestion time) pairs held by more than one row."""
    return quality.duplicate_snapshots(_assets(spark, tables_dir))


def suspicious_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of implausible numbers in the history."""
    return quality.suspicious_values(_assets(spark, tables_dir))


def view_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest view against distinct ids; history view against the table."""
    return quality.view_validation(_assets(spark, tables_dir))


def schema_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both history tables' column types against the declared storage schema."""
    return quality.schema_validation(
        spark,
        read_table(spark, tables_dir, "column_aliases"),
        {"per_asset": _assets(spark, tables_dir),
         "bulk": read_table(spark, tables_dir, "bulk_history")},
    )
