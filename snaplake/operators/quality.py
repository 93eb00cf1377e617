"""Data-quality checks.  Each check is one aggregation (map-side partial
aggregation, then one small shuffle); none collects rows to the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaplake.operators.latest import latest_assets
from snaplake.operators.views import gold_latest, history_view


def _valid(c: str) -> Column:
    """Present and a number (neither NULL nor NaN)."""
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def quality_summary_of_latest(latest: DataFrame) -> DataFrame:
    """One row over latest rows: rows, distinct assets, missing prices, missing
    symbols.  Latest rows hold one row per id, so distinct non-NULL ids are the
    rows with an id (no distinct aggregation needed)."""
    return latest.agg(
        F.count(F.lit(1)).alias("total_linhas"),
        F.count_if(F.col("id").isNotNull()).alias("total_ativos"),
        F.count_if(F.col("price_usd").isNull()).alias("price_usd_nulo"),
        F.count_if(F.col("symbol").isNull()).alias("symbol_nulo"),
    )


SUMMARY_COLUMNS = ["id", "ingestion_timestamp", "source_file", "price_usd", "symbol"]
LISTING_COLUMNS = ["asset_id_param", "symbol", "name", "rank", "price_usd", "market_cap_usd",
                   "volume_usd24_hr", "change_percent24_hr", "ingestion_timestamp"]


def quality_summary(history: DataFrame) -> DataFrame:
    """Quality summary of the latest rows.  Only the columns it reports on are
    read; ties left after time and source file are broken by them."""
    return quality_summary_of_latest(latest_assets(history.select(*SUMMARY_COLUMNS)))


def ranked_listing(history: DataFrame) -> DataFrame:
    """Latest rows, nine key columns, ascending rank with NULL ranks first."""
    narrow = history.select("id", "ingestion_timestamp", "source_file",
                            *[c for c in LISTING_COLUMNS if c != "ingestion_timestamp"])
    return (
        latest_assets(narrow).select(*LISTING_COLUMNS)
        .orderBy(F.col("rank").asc_nulls_first(), F.col("asset_id_param").asc_nulls_first())
    )


def duplicate_keys(df: DataFrame, keys: list[str] | str = "id") -> DataFrame:
    """Key values held by more than one row, with their row count ``qtd``."""
    keys = [keys] if isinstance(keys, str) else keys
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("qtd")).filter(F.col("qtd") > 1)


def duplicate_snapshots(history: DataFrame) -> DataFrame:
    """(id, ingestion time) pairs held by more than one row."""
    return duplicate_keys(history, ["id", "ingestion_timestamp"])


def preview(history: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows in a fixed order, for inspection.  Spark plans this as a
    per-partition top-n, so only ``n`` rows per partition move."""
    return history.orderBy(
        F.col("ingestion_timestamp").asc_nulls_last(),
        F.col("source_file").asc_nulls_last(),
        F.col("id").asc_nulls_last(),
    ).limit(n)


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: type name, row count and non-NULL count (NaN is a value)."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"__nn{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"__nn{i}").alias("non_null_count"))
        for i, f in enumerate(fields)
    ])
    return counts.select(F.col("__rows").alias("row_count"), F.inline(entries)).select(
        "column_name", "data_type", "row_count", "non_null_count")


def suspicious_values(history: DataFrame) -> DataFrame:
    """Counts of implausible numbers over all rows; NULL and NaN never count."""
    return history.agg(
        F.count_if(_valid("price_usd") & (F.col("price_usd") <= 0)).alias("n_price_not_positive"),
        F.count_if(_valid("market_cap_usd") & (F.col("market_cap_usd") < 0)).alias("n_negative_market_cap"),
        F.count_if(_valid("volume_usd24_hr") & (F.col("volume_usd24_hr") < 0)).alias("n_negative_volume"),
        F.count_if(_valid("supply") & (F.col("supply") < 0)).alias("n_negative_supply"),
        F.count_if(_valid("supply") & _valid("max_supply") & (F.col("supply") > F.col("max_supply")))
        .alias("n_supply_over_max"),
        F.count_if(F.col("rank") < 1).alias("n_rank_below_one"),
    )


def view_validation(history: DataFrame) -> DataFrame:
    """One row comparing the views with the table they read.

    The four counts come from three single-row aggregations stacked with a
    union and folded by one final aggregation (no cross join)."""
    base = history.agg(
        F.count(F.lit(1)).alias("history_rows"),
        (F.count_distinct("id") + F.coalesce(F.max(F.col("id").isNull().cast("int")), F.lit(0)))
        .alias("history_ids"),
    )
    metrics = (
        base.select(F.lit("history_rows").alias("m"), F.col("history_rows").alias("v"))
        .unionByName(base.select(F.lit("history_ids").alias("m"), F.col("history_ids").alias("v")))
        .unionByName(gold_latest(history).agg(F.count(F.lit(1)).alias("v"))
                     .select(F.lit("latest_rows").alias("m"), "v"))
        .unionByName(history_view(history).agg(F.count(F.lit(1)).alias("v"))
                     .select(F.lit("history_view_rows").alias("m"), "v"))
    )
    names = ["history_rows", "history_ids", "latest_rows", "history_view_rows"]
    folded = metrics.agg(*[F.max(F.when(F.col("m") == n, F.col("v"))).alias(n) for n in names])
    return folded.select(
        *names,
        (F.col("latest_rows") == F.col("history_ids")).alias("latest_ok"),
        (F.col("history_view_rows") == F.col("history_rows")).alias("history_ok"),
    )


def schema_validation(spark, aliases: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Declared storage types (``column_aliases``) against the tables' actual
    types, one row per declared column.  ``tables`` maps a profile to its
    table.  Only schemas are compared: the table data is never read."""
    actual_rows = [
        (profile, f.name, f.dataType.simpleString())
        for profile, df in tables.items() for f in df.schema.fields
    ]
    actual = spark.createDataFrame(
        actual_rows,
        T.StructType([T.StructField("profile", T.StringType()),
                      T.StructField("storage_name", T.StringType()),
                      T.StructField("actual_type", T.StringType())]),
    )
    return (
        aliases.select("profile", "position", "storage_name", "spark_type")
        .join(F.broadcast(actual), ["profile", "storage_name"], "left")
        .select("profile", "position", "storage_name", "spark_type", "actual_type",
                F.coalesce(F.col("actual_type") == F.col("spark_type"), F.lit(False)).alias("ok"))
    )


def require_valid_schema(validation: DataFrame) -> None:
    """Raise when any declared column is missing or has another type."""
    bad = validation.filter(~F.col("ok")).limit(20).collect()
    if bad:
        raise ValueError("schema validation failed: " + ", ".join(
            f"{r.profile}.{r.storage_name} expected {r.spark_type} got {r.actual_type}" for r in bad))
