"""Comparisons of each snapshot with the one before it.

A window over all snapshots of an asset would put a hot asset into one task.
So time is cut into days: windows work per (asset, day), and what a day needs
from earlier ones is carried over in a small table of one row per asset and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from snaplake.functions.classes import utc_date
from snaplake.schemas import REFERENCE_DATE

TIME = "ingestion_timestamp"


def number_runs(snapshots: DataFrame, values: list[str]) -> DataFrame:
    """Distinct (id, time) snapshots with ``run``: from 1, one higher whenever a value changes.

    NULL equals NULL.  Snapshots without an id or a time have no place in a
    series and are left out.
    """
    rows = snapshots.select("id", TIME, *values).where(F.col("id").isNotNull() & F.col(TIME).isNotNull())
    # One shuffle serves the removal of copies, the windows and the daily summary.
    rows = rows.withColumn("day", utc_date(TIME)).repartition("id", "day").dropDuplicates(["id", "day", TIME])
    value = F.struct(*values)
    in_day = W.partitionBy("id", "day").orderBy(TIME)
    before = F.lag(value).over(in_day)
    rows = rows.withColumn("changed", F.when(before.isNotNull() & ~before.eqNullSafe(value), 1).otherwise(0))

    days = rows.groupBy("id", "day").agg(F.min_by(value, TIME).alias("first"), F.max_by(value, TIME).alias("last"),
                                         F.sum("changed").alias("changes"))
    by_day = W.partitionBy("id").orderBy("day")
    starts = F.when(F.lag("last").over(by_day).eqNullSafe(F.col("first")), 0).otherwise(1)
    days = days.withColumn("starts", starts).select(
        "id", "day", (F.sum(F.col("starts") + F.col("changes")).over(by_day) - F.col("changes")).alias("run_at_start"))
    rows = rows.withColumn("changes", F.sum("changed").over(in_day.rowsBetween(W.unboundedPreceding, 0)))
    return rows.join(days, ["id", "day"]).select(
        "id", TIME, *values, (F.col("run_at_start") + F.col("changes")).alias("run"))


def attribute_versions(polls: DataFrame) -> DataFrame:
    """Every stretch of an asset's polls with the same symbol and name, and when it was valid.

    ``valid_to`` is the start of the next version, NULL for the current one.
    """
    versions = number_runs(polls, ["symbol", "name"]).groupBy("id", "run", "symbol", "name").agg(
        F.min(TIME).alias("valid_from"), F.count(F.lit(1)).alias("n_snapshots"))
    following = versions.select("id", (F.col("run") - 1).alias("run"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["id", "run"], "left").select(
        "id", F.col("run").cast("int").alias("version"), "symbol", "name", "valid_from", "valid_to", "n_snapshots")


def stale_prices(polls: DataFrame) -> DataFrame:
    """Stretches of two polls or more in which an asset's price stays exactly the same.

    Polls without a price (NULL or NaN) neither end nor lengthen a stretch.
    """
    priced = polls.where(F.col("price_usd").isNotNull() & ~F.isnan("price_usd"))
    runs = number_runs(priced, ["price_usd"]).groupBy("id", "run").agg(
        F.min(TIME).alias("first_ts"), F.max(TIME).alias("last_ts"), F.first("price_usd").alias("price_usd"),
        F.count(F.lit(1)).alias("n_snapshots"))
    seconds = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / 1e6
    return runs.where("n_snapshots > 1").select(
        "id", "first_ts", "last_ts", "price_usd", "n_snapshots", seconds.alias("span_seconds"))


def supply_drift(history: DataFrame) -> DataFrame:
    """Per asset and UTC day, snapshots whose supply fell, or rose above the maximum, since the one before.

    Repeated rows count once.  Rows without id, time or supply are left out; a
    NaN maximum counts as none.
    """
    order = [TIME, "source_file", "supply", "max_supply"]
    rows = history.select("id", TIME, "source_file", "supply",
                          F.when(~F.isnan("max_supply"), F.col("max_supply")).alias("max_supply"))
    rows = rows.where(F.col("id").isNotNull() & F.col(TIME).isNotNull() & F.col("supply").isNotNull() & ~F.isnan("supply"))
    rows = rows.withColumn(REFERENCE_DATE, utc_date(TIME)).repartition("id", REFERENCE_DATE).distinct()

    def fell(now, before):
        return F.when(now["supply"] < before["supply"], 1).otherwise(0)

    def rose_above(now, before):
        over = lambda row: F.coalesce(row["supply"] > row["max_supply"], F.lit(False))
        return F.when(before.isNotNull() & over(now) & ~over(before), 1).otherwise(0)

    rows = rows.select("id", REFERENCE_DATE, F.struct(*order).alias("row"))
    rows = rows.withColumn("before", F.lag("row").over(W.partitionBy("id", REFERENCE_DATE).orderBy("row")))
    row, before = F.col("row"), F.col("before")
    days = rows.groupBy("id", REFERENCE_DATE).agg(
        F.count(F.lit(1)).alias("n_snapshots"), F.sum(fell(row, before)).alias("falls"),
        F.sum(rose_above(row, before)).alias("rises"), F.min("row").alias("first"), F.max("row").alias("last"))
    days = days.withColumn("before", F.lag("last").over(W.partitionBy("id").orderBy(REFERENCE_DATE)))
    first = F.col("first")
    return days.select("id", REFERENCE_DATE, "n_snapshots", (F.col("falls") + fell(first, before)).alias("n_supply_falls"),
                       (F.col("rises") + rose_above(first, before)).alias("n_rises_above_max"))
