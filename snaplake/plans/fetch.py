"""Fetch jobs: expand fetch runs into requests, call the API on executors and
land the results before anything else reads them; end-to-end loads chain the
fetch with the per-asset or bulk load."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions import json_text as J
from snaplake.plans.ingest import load_bulk, load_per_asset
from snaplake.schemas import RESPONSE_SCHEMA
from snaplake.session import new_work_dir
from snaplake.sinks import lake
from snaplake.sources import fetch as fx
from snaplake.sources import rest_pages
from snaplake.sources.requests import request_table, require_keys, runs_without_keys
from snaplake.sources.tables import read_table, table_path


def _runs(spark: SparkSession, tables_dir: str, work: str, skip_empty_runs: bool) -> DataFrame:
    """The fetch runs.  One without keys is an error, or reported under ``work`` and skipped."""
    runs = read_table(spark, tables_dir, "fetch_runs")
    if skip_empty_runs:
        runs_without_keys(runs).write.mode("overwrite").parquet(f"{work}/runs_without_keys")
    else:
        require_keys(runs)
    return runs


def _land(fetched: DataFrame, out_dir: str) -> DataFrame:
    """The calls' results, written once, so that later reads never repeat the calls."""
    if not lake.path_exists(fetched.sparkSession, f"{out_dir}/_SUCCESS"):
        fetched.write.mode("overwrite").parquet(out_dir)
    return fetched.sparkSession.read.parquet(out_dir)


def rest_fetch_per_key(spark: SparkSession, tables_dir: str, *, token: str, transport: fx.Transport | None = None,
                       work_dir: str | None = None, partitions: int | None = None,
                       skip_empty_runs: bool = False) -> DataFrame:
    """One authenticated GET per requested key (30 s timeout, no retry)."""
    work = work_dir or new_work_dir(spark, "rest_fetch_per_key")
    reqs = request_table(_runs(spark, tables_dir, work, skip_empty_runs))
    return _land(fx.fetch_per_key(reqs, token=token, transport=transport, partitions=partitions),
                 f"{work}/fetched/{uuid.uuid4().hex}")


def rest_fetch_page(spark: SparkSession, tables_dir: str, *, token: str, transport: fx.Transport | None = None,
                    work_dir: str | None = None, partitions: int | None = None) -> DataFrame:
    """One GET per bulk run for its whole id list, single page (60 s timeout)."""
    work = work_dir or new_work_dir(spark, "rest_fetch_page")
    reqs = request_table(read_table(spark, tables_dir, "fetch_runs"))
    return _land(fx.fetch_pages(reqs, token=token, transport=transport, partitions=partitions),
                 f"{work}/fetched/{uuid.uuid4().hex}")


def _every_page(runs: DataFrame, work: str, pages_dir: str, **how) -> DataFrame:
    """All pages of the bulk runs.  Runs with an impossible limit or offset are reported under ``work``."""
    rest_pages.impossible_runs(runs).write.mode("overwrite").parquet(f"{work}/impossible_runs")
    return rest_pages.fetch_every_page(rest_pages.first_pages(runs), pages_dir, **how)


def rest_source(spark: SparkSession, tables_dir: str, *, token: str, transport: fx.Transport | None = None,
                work_dir: str | None = None, partitions: int | None = None) -> DataFrame:
    """The ids on every page of each bulk run's asset list, with their place.

    A page that fails is tried again.  If it keeps failing the job ends with an
    error; run again on the same work folder, it goes on from that page."""
    work = work_dir or new_work_dir(spark, "rest_source")
    pages = _every_page(read_table(spark, tables_dir, "fetch_runs"), work, work, token=token, transport=transport,
                        partitions=partitions)
    failed = pages.where("failure IS NOT NULL").select("url", "failure").limit(10).collect()
    if failed:
        raise RuntimeError(f"pages that keep failing, e.g. {[tuple(r) for r in failed]}")
    ids = pages.select("run_id", "request_offset", F.posexplode(J.Body("body").records).alias("pos", "record"))
    return ids.select("run_id", "request_offset", "pos", F.col("record")["id"].alias("id"))


def _land_raw(spark: SparkSession, fetched: DataFrame, work: str) -> DataFrame:
    """Fetch for the load that is due and land the responses in the raw zone.

    A load that was interrupted after its fetch goes on with what it fetched.
    New response ids lie above those in the raw zone; they are stored with the
    fetched calls, so landing them again adds nothing."""
    existing = lake.read_parquet_if_exists(spark, f"{work}/raw", lake.RAW_SCHEMA)
    largest = None if existing is None else existing.agg(F.max("response_id")).first()[0]
    response_id = F.monotonically_increasing_id() + F.lit(0 if largest is None else largest + 1)
    responses = fetched.withColumn("response_id", response_id).select(*RESPONSE_SCHEMA.fieldNames())
    load = lake.next_load(spark, f"{work}/loaded")
    return lake.land_raw(spark, _land(responses, lake.load_folder(f"{work}/fetched", load)), f"{work}/raw")


def _declared(spark: SparkSession, tables_dir: str) -> DataFrame | None:
    return lake.read_parquet_if_exists(spark, table_path(tables_dir, "column_aliases"))


def per_asset_fetch_load(spark: SparkSession, tables_dir: str, *, token: str, transport: fx.Transport | None = None,
                         work_dir: str | None = None, partitions: int | None = None,
                         skip_empty_runs: bool = False) -> DataFrame:
    """Fetch every per-asset request of the fetch runs, land the responses,
    and load the accepted ones into the per-asset history.  Each run on the same
    work folder fetches anew and appends."""
    work = work_dir or new_work_dir(spark, "per_asset_fetch_load")
    reqs = request_table(_runs(spark, tables_dir, work, skip_empty_runs))
    fetched = fx.fetch_per_key(reqs, token=token, transport=transport, partitions=partitions)
    return load_per_asset(spark, _land_raw(spark, fetched, work), work, aliases=_declared(spark, tables_dir))


def bulk_fetch_load(spark: SparkSession, tables_dir: str, *, token: str, transport: fx.Transport | None = None,
                    work_dir: str | None = None, partitions: int | None = None) -> DataFrame:
    """Fetch every page of each bulk run, land the responses, and load the accepted
    ones into the day-partitioned bulk history.  Each run on the same work folder
    fetches anew and appends."""
    work = work_dir or new_work_dir(spark, "bulk_fetch_load")
    pages_dir = lake.load_folder(f"{work}/paged", lake.next_load(spark, f"{work}/loaded"))
    pages = _every_page(read_table(spark, tables_dir, "fetch_runs"), work, pages_dir, token=token, transport=transport,
                        partitions=partitions)
    # An empty page after full ones only says that the list has ended.
    answers = pages.where("failure IS NOT NULL OR n_records > 0 OR request_offset = page_offset")
    fetched = answers.withColumn("request_key", F.lit(None).cast("string"))
    return load_bulk(spark, _land_raw(spark, fetched, work), work, aliases=_declared(spark, tables_dir))
