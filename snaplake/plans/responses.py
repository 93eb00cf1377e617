"""Jobs over landed API responses and fetch runs: classification, record
extraction and inspection, and request tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.numbers import lenient_double, whole_long
from snaplake.operators import normalize, reports
from snaplake.schemas import API_FIELDS, DOUBLE_FIELDS, NESTED_FIELD
from snaplake.functions.names import snake_case
from snaplake.session import new_work_dir
from snaplake.sinks import lake
from snaplake.sources import requests as rq
from snaplake.sources.responses import (
    BULK, PER_ASSET, accepted_records, distinct_responses, record_keys, select_profile,
)
from snaplake.sources.tables import read_table


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_responses")


def request_table(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """One request row per key of each per-asset run, one per bulk run.
    Per-asset runs without any key are reported under ``runs_without_keys``."""
    work = work_dir or new_work_dir(spark, "request_table")
    runs = read_table(spark, tables_dir, "fetch_runs")
    lake.append(rq.runs_without_keys(runs), f"{work}/runs_without_keys")
    return rq.request_table(runs)


def refetch_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that still have no usable response, and runs that cannot start for want of keys."""
    return reports.refetch_requests(read_table(spark, tables_dir, "fetch_runs"), _responses(spark, tables_dir))


def skip_failed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reason code of every distinct response; only ``ok`` ones go on."""
    return reports.response_reasons(_responses(spark, tables_dir)).select(
        "response_id", "run_id", "request_key", "status", "reason")


class RejectedResponsesError(RuntimeError):
    """A run holds rejected responses and strict loading was asked for."""


def require_records(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Runs that must fail because a response was rejected.  With ``strict``
    the job raises when any such run exists, before anything is appended."""
    runs = reports.require_records(_responses(spark, tables_dir))
    if strict and not runs.isEmpty():
        sample = [r.run_id for r in runs.limit(10).collect()]
        raise RejectedResponsesError(f"runs with rejected responses, e.g. {sample}")
    return runs


def response_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses per UTC fetch day, profile and outcome."""
    return reports.response_status_report(_responses(spark, tables_dir))


def run_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run: keys, calls, accepted, rejected and records."""
    return reports.run_load_report(read_table(spark, tables_dir, "fetch_runs"),
                                   _responses(spark, tables_dir))


def raw_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each body parses as a JSON object, with its record count."""
    return reports.raw_json_scan(_responses(spark, tables_dir))


def record_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field names of accepted records with how often each appears and is null."""
    return reports.record_key_inventory(
        accepted_records(_responses(spark, tables_dir), columns=()))


def explode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per accepted record with its fields' texts as written."""
    recs = accepted_records(_responses(spark, tables_dir), exact_text=True, columns=())
    names = [k for k in record_keys(recs) if k != NESTED_FIELD]
    ordered = [n for n in API_FIELDS if n in names] + sorted(set(names) - set(API_FIELDS))
    return normalize.record_text_columns(recs, ordered)


def drop_nested_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-asset records without the nested field, every record kept."""
    recs = accepted_records(_responses(spark, tables_dir), profile=PER_ASSET,
                            exact_text=True, columns=())
    names = [k for k in record_keys(recs) if k != NESTED_FIELD]
    ordered = API_FIELDS + sorted(set(names) - set(API_FIELDS))
    return normalize.record_text_columns(recs, ordered)


def flatten_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaves of bulk records as dotted paths with their texts."""
    rows = distinct_responses(select_profile(_responses(spark, tables_dir), BULK)
                              .select("response_id", "status", "body"))
    return normalize.flatten_records(rows)


def snake_case_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record field names with their snake_case column names."""
    return reports.field_name_map(accepted_records(_responses(spark, tables_dir), columns=()), "snake")


def lowercase_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record field names with their trimmed lower-case column names."""
    return reports.field_name_map(accepted_records(_responses(spark, tables_dir), columns=()), "lower")


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk records in the fixed 15-column load layout, fields as text."""
    recs = accepted_records(_responses(spark, tables_dir), profile=BULK, exact_text=True,
                            columns=("fetched_at",))
    return normalize.bulk_conformed_text(recs)


def lineage_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested key, raw file name and load time of every per-asset record."""
    recs = accepted_records(_responses(spark, tables_dir), profile=PER_ASSET)
    return recs.select(
        "response_id", "pos", F.col("rec").getItem("id").alias("id"),
        F.col("request_key").alias("asset_id_param"),
        normalize.raw_file_name(F.col("request_key"), F.col("fetched_at"),
                                F.col("response_id")).alias("source_file"),
        F.col("fetched_at").alias("ingestion_timestamp"),
    )


def audit_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load time, its UTC date and the source label of every bulk record."""
    recs = accepted_records(_responses(spark, tables_dir), profile=BULK, columns=("fetched_at",))
    low = normalize.lowered_record(F.col("rec"))
    return recs.select("response_id", "pos", low.getItem("id").alias("id"),
                       *normalize.audit_columns(F.col("fetched_at")))


def coerce_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven measures of every per-asset record as lenient doubles."""
    recs = accepted_records(_responses(spark, tables_dir), profile=PER_ASSET, columns=())
    return recs.select("response_id", "pos", *[
        lenient_double(F.col("rec").getItem(n)).alias(snake_case(n)) for n in DOUBLE_FIELDS])


def coerce_long(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Rank of every per-asset record as a whole 64-bit number."""
    recs = accepted_records(_responses(spark, tables_dir), profile=PER_ASSET,
                            exact_text=True, columns=())
    text = F.col("rec").getItem("rank")
    return recs.select("response_id", "pos", text.alias("rank_text"),
                       whole_long(text, strict=strict).alias("rank"))

