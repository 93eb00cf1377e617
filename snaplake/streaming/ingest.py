"""Incremental ingestion of the raw zone.

The checkpointed file source never re-reads a processed raw file.  A response
landed twice is loaded once: each job keeps a ledger of loaded response ids,
partitioned by fetch day, and every micro-batch anti-joins only the days it
touches (see :mod:`snaplake.streaming.output`), so no streaming state grows
with the number of responses.  Every output is written per micro-batch into
partitions named by the batch id and replaced on replay, so loads are
exactly-once across failures and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snaplake.functions import json_text as J
from snaplake.operators import normalize
from snaplake.sinks.lake import check_column_types, overwrite_partitions, save_column_types, table_column_types
from snaplake.sources.responses import BULK, PER_ASSET, parsed_responses, record_keys, records_of, select_profile
from snaplake.streaming.output import BATCH_PARTITION, record_loaded, unseen_responses, write_batch

QUARANTINE_SCHEMA = "response_id bigint, request_key string, reason string, fetched_at timestamp"
LANDED = ("run_id", "request_key", "status", "fetched_at")


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _with_batch(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(BATCH_PARTITION, F.lit(batch_id).cast("long"))


def quarantine_loader(out_dir: str, ledger_dir: str):
    """Per-micro-batch function of :func:`start_quarantine`."""
    def load(batch: DataFrame, batch_id: int) -> None:
        new = unseen_responses(batch, ledger_dir, batch_id).persist()
        try:
            parsed = parsed_responses(new, columns=LANDED, deduplicate=False)
            rejected = parsed.filter(F.col("reason") != J.OK).select(
                "response_id", "request_key", "reason", "fetched_at")
            overwrite_partitions(_with_batch(rejected, batch_id), out_dir, [BATCH_PARTITION])
            record_loaded(new, ledger_dir, batch_id)
        finally:
            new.unpersist()
    return load


def start_quarantine(stream: DataFrame, out_dir: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Route every response that is not ``ok`` to the quarantine table, once."""
    return _start(stream.writeStream.foreachBatch(quarantine_loader(out_dir, f"{checkpoint}/ledger")),
                  checkpoint, available_now)


def bulk_loader(table_dir: str, ledger_dir: str):
    """Per-micro-batch function of :func:`start_bulk_ingest`."""
    def load(batch: DataFrame, batch_id: int) -> None:
        new = unseen_responses(select_profile(batch, BULK), ledger_dir, batch_id).persist()
        try:
            parsed = parsed_responses(new, columns=("fetched_at",), deduplicate=False)
            rows = normalize.bulk_rows(records_of(parsed, ("fetched_at",)))
            overwrite_partitions(_with_batch(rows, batch_id), table_dir, ["ingestion_date", BATCH_PARTITION])
            record_loaded(new, ledger_dir, batch_id)
        finally:
            new.unpersist()
    return load


def start_bulk_ingest(stream: DataFrame, table_dir: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Load accepted bulk responses into the bulk history, partitioned by day."""
    return _start(stream.writeStream.foreachBatch(bulk_loader(table_dir, f"{checkpoint}/ledger")),
                  checkpoint, available_now)


def per_asset_loader(table_dir: str, rejected_dir: str, ledger_dir: str, types_dir: str | None = None):
    """Per-micro-batch function of :func:`start_per_asset_ingest`.

    Column types of the table are kept next to the ledger, one small file per
    batch, so checking a batch for type changes costs the same however large
    the table grows; a table written before the stream is read once."""
    types_dir = types_dir or f"{ledger_dir}_columns"

    def load(batch: DataFrame, batch_id: int) -> None:
        new = unseen_responses(select_profile(batch, PER_ASSET), ledger_dir, batch_id)
        parsed = parsed_responses(new, columns=LANDED, deduplicate=False).persist()
        try:
            spark = batch.sparkSession
            write_batch(parsed.filter(F.col("reason") != J.OK).drop("recs"), rejected_dir, batch_id)
            records = records_of(parsed, LANDED)
            rows = normalize.per_asset_rows(records, record_keys(records))
            have = table_column_types(spark, table_dir, types_dir, before=batch_id, ignore=(BATCH_PARTITION,))
            types = check_column_types(have, rows)
            write_batch(rows, table_dir, batch_id)
            save_column_types(spark, types_dir, batch_id, types)
            record_loaded(new, ledger_dir, batch_id)
        finally:
            parsed.unpersist()
    return load


def start_per_asset_ingest(stream: DataFrame, table_dir: str, rejected_dir: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Load accepted per-asset responses into the per-asset history and report
    the rejected ones.  Each micro-batch types its records with the fields
    they carry; a new field widens the table, a changed type fails the batch."""
    return _start(stream.writeStream.foreachBatch(
        per_asset_loader(table_dir, rejected_dir, f"{checkpoint}/ledger")), checkpoint, available_now)
