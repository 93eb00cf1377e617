"""Continuously maintained state over streamed history rows.

* latest row per asset: a streaming aggregation keeps, per id, the greatest
  row by (ingestion time, source file), so a late old row never replaces a
  newer one however late it comes; NULL times lose to any time;
* quality summary: computed from that latest state at every trigger;
* deduplicated append: per micro-batch, an anti join against the touched day
  partitions of the clean table (no state that grows with the table);
* daily status counts: a streaming count per (UTC day, direction).

State lives in the checkpoint, so a restart neither loses nor double-applies
rows.  The key sets (assets; days x three directions) stay small, so complete
results are written as snapshots each trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from snaplake.functions.classes import price_status, utc_date
from snaplake.operators.quality import quality_summary_of_latest
from snaplake.schemas import PER_ASSET_COLUMNS, PER_ASSET_SCHEMA, PRICE_STATUS, REFERENCE_DATE
from snaplake.sinks.lake import overwrite_partitions, read_parquet_if_exists
from snaplake.streaming.output import BATCH_PARTITION, write_snapshot

_ORDER = ["ingestion_timestamp", "source_file"]


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_state(stream: DataFrame) -> DataFrame:
    """Per id, the greatest row by (ingestion time, source file, other columns)."""
    rest = [c for c in PER_ASSET_COLUMNS if c not in _ORDER]
    return stream.groupBy("id").agg(
        F.max(F.struct(*[F.col(c) for c in _ORDER + rest])).alias("latest"))


def _latest_rows(state: DataFrame) -> DataFrame:
    return state.select(*[F.col(f"latest.{c}").alias(c) if c != "id" else F.col("id")
                          for c in PER_ASSET_COLUMNS])


def start_latest(stream: DataFrame, out_dir: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Keep the latest row per asset; each trigger writes the full state."""
    def snap(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(_latest_rows(batch), out_dir, batch_id)

    return _start(latest_state(stream).writeStream.outputMode("complete").foreachBatch(snap),
                  checkpoint, available_now)


def start_quality_summary(stream: DataFrame, out_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the one-row quality summary of the latest rows current.  The state
    holds, per id, only the columns the summary reports on."""
    narrow = ["price_usd", "symbol"]
    state = stream.groupBy("id").agg(
        F.max(F.struct(*[F.col(c) for c in _ORDER + narrow])).alias("latest"))

    def snap(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("id", *[F.col(f"latest.{c}").alias(c) for c in narrow])
        write_snapshot(quality_summary_of_latest(rows), out_dir, batch_id)

    return _start(state.writeStream.outputMode("complete").foreachBatch(snap), checkpoint, available_now)


CLEAN_DAY = "ingestion_date"
CLEAN_SCHEMA = T.StructType(PER_ASSET_SCHEMA.fields + [
    T.StructField(CLEAN_DAY, T.DateType()), T.StructField(BATCH_PARTITION, T.LongType())])


def dedup_appender(table_dir: str):
    """The per-micro-batch function of :func:`start_dedup_append`."""
    def append_new(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = (batch.select(*PER_ASSET_COLUMNS).dropDuplicates()
                .withColumn(CLEAN_DAY, utc_date("ingestion_timestamp"))).persist()
        try:
            days = [r[0] for r in rows.select(CLEAN_DAY).distinct().collect()]
            existing = read_parquet_if_exists(spark, table_dir, CLEAN_SCHEMA)
            if existing is not None and days:
                dated = [d for d in days if d is not None]
                touched = F.col(CLEAN_DAY).isin(dated) if dated else F.lit(False)
                if len(dated) < len(days):
                    touched = touched | F.col(CLEAN_DAY).isNull()
                prior = existing.filter(touched & (F.col(BATCH_PARTITION) != F.lit(batch_id)))
                same = [rows[c].eqNullSafe(prior[c]) for c in PER_ASSET_COLUMNS]
                new_rows = rows.join(prior, same, "left_anti")
            else:
                new_rows = rows
            overwrite_partitions(new_rows.withColumn(BATCH_PARTITION, F.lit(batch_id).cast("long")),
                                 table_dir, [CLEAN_DAY, BATCH_PARTITION])
        finally:
            rows.unpersist()

    return append_new


def start_dedup_append(stream: DataFrame, table_dir: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append rows not identical to any row appended before, however long ago.

    Identical rows share their ingestion time, so a repeat can only match rows
    of the same UTC day.  The clean table is partitioned by that day (and by
    load batch); each micro-batch drops its own repeats, then anti-joins
    (NULL-safe on every column) only the day partitions it touches.  No state
    grows with the table, and a batch costs what its days hold.  A replayed
    batch ignores its own earlier output and overwrites its own partitions, so
    the append is exactly-once.
    """
    return _start(stream.writeStream.foreachBatch(dedup_appender(table_dir)), checkpoint, available_now)


def read_clean_table(spark, table_dir: str) -> DataFrame:
    """The deduplicated table in storage columns."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(table_dir).select(*PER_ASSET_COLUMNS)


def start_daily_status_counts(stream: DataFrame, out_dir: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Keep counts per UTC day and price direction; late rows are counted too."""
    counts = stream.groupBy(
        utc_date("ingestion_timestamp").alias(REFERENCE_DATE),
        price_status("change_percent24_hr").alias(PRICE_STATUS),
    ).agg(F.count(F.lit(1)).alias("n_rows"))

    def snap(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, out_dir, batch_id)

    return _start(counts.writeStream.outputMode("complete").foreachBatch(snap), checkpoint, available_now)
