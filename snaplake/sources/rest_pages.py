"""Every page of the asset lists that bulk runs ask for, as a Spark data source.

The service returns a list page by page and doesn't say how long it is: the first
page with fewer records than the page limit is the last.  So each run is followed
page by page inside one task, and the runs are spread over the tasks.  A page that
fails ends its run for this attempt; the next attempt goes on from that page.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from snaplake.sinks.lake import path_exists, read_declared
from snaplake.sources.fetch import PAGE_TIMEOUT, Transport, ship_by_value, urllib_transport
from snaplake.sources.requests import kept_keys, request_url
from snaplake.sources.responses import BULK

# What is left to fetch of a run: ``query`` is its URL up to the offset, ``page_offset`` where the run began.
REQUEST_SCHEMA = "run_id long, query string, page_limit int, page_offset int, request_offset long"
PAGE_SCHEMA = (f"{REQUEST_SCHEMA}, url string, status int, body string, error string, fetched_at timestamp, "
               "n_records int, failure string")
ARROW_PAGE = pa.schema([
    ("run_id", pa.int64()), ("query", pa.string()), ("page_limit", pa.int32()), ("page_offset", pa.int32()),
    ("request_offset", pa.int64()), ("url", pa.string()), ("status", pa.int32()), ("body", pa.string()),
    ("error", pa.string()), ("fetched_at", pa.timestamp("us", "UTC")), ("n_records", pa.int32()), ("failure", pa.string())])

IMPOSSIBLE = "page_limit IS NULL OR page_limit < 1 OR page_offset IS NULL OR page_offset < 0"


def impossible_runs(runs: DataFrame) -> DataFrame:
    """Bulk runs whose page limit or offset no service can answer."""
    return runs.where((F.col("profile") == BULK) & F.expr(IMPOSSIBLE)).select("run_id", "page_limit", "page_offset")


def first_pages(runs: DataFrame) -> DataFrame:
    """The first page request of each bulk run with a possible limit and offset; repeated runs count once."""
    query = request_url(F.col("base_url"), F.col("search"), F.array_join(kept_keys(), ","), F.col("page_limit"), F.lit(""))
    return runs.where((F.col("profile") == BULK) & ~F.expr(IMPOSSIBLE)).select(
        "run_id", query.alias("query"), "page_limit", "page_offset",
        F.col("page_offset").cast("long").alias("request_offset")).distinct()


def records_in(status: int | None, body: str | None, error: str | None) -> tuple[list | None, str | None]:
    """The records of a page, or why there are none."""
    if status is None:
        return None, error or "no answer"
    if status != 200:
        return None, f"status {status}"
    try:
        envelope = json.loads(body or "")
    except ValueError:
        return None, "malformed body"
    records = envelope.get("data") if isinstance(envelope, dict) else None
    return (records, None) if isinstance(records, list) else (None, "no record list")


class RequestFile(InputPartition):
    """The runs that one task follows: a file of requests."""

    def __init__(self, path: str):
        self.path = path


class PageReader(DataSourceReader):
    def __init__(self, requests: str, send: Transport, headers: dict):
        self.requests, self.send, self.headers = requests, send, headers

    def partitions(self) -> list[RequestFile]:
        store, folder = fs.FileSystem.from_uri(self.requests)
        return [RequestFile(f.path) for f in store.get_file_info(fs.FileSelector(folder)) if f.path.endswith(".parquet")]

    def read(self, partition: RequestFile) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.requests)
        with store.open_input_file(partition.path) as file:
            for batch in pq.ParquetFile(file).iter_batches():
                for request in batch.to_pylist():
                    for page in self.pages(request):  # a batch each, as bodies may be large
                        yield pa.RecordBatch.from_pylist([page], ARROW_PAGE)

    def pages(self, request: dict) -> Iterator[dict]:
        offset, before = request["request_offset"], None
        while True:
            url = f"{request['query']}{offset}"
            status, body, error = self.send(url, self.headers, PAGE_TIMEOUT)
            records, failure = records_in(status, body, error)
            if records and records == before:  # it would go on for ever
                raise ValueError(f"the service ignores the offset: {url} has the records of the page before")
            yield request | {"request_offset": offset, "url": url, "status": status, "body": body, "error": error,
                             "fetched_at": datetime.now(timezone.utc), "n_records": len(records or []), "failure": failure}
            if failure or len(records) < request["page_limit"]:
                return
            offset, before = offset + request["page_limit"], records


def page_source(send: Transport, token: str) -> type[DataSource]:
    """The data source ``rest_pages``; it loads a folder of requests.  The token stays out of options and plans."""
    headers = {"Authorization": f"Bearer {token}"}

    class RestPages(DataSource):
        @classmethod
        def name(cls) -> str:
            return "rest_pages"

        def schema(self) -> str:
            return PAGE_SCHEMA

        def reader(self, schema: StructType) -> PageReader:
            return PageReader(self.options["path"], send, headers)

    return RestPages


def fetch_every_page(requests: DataFrame, work_dir: str, *, token: str, transport: Transport | None = None,
                     partitions: int | None = None, attempts: int = 3) -> DataFrame:
    """All pages from each request on (:data:`PAGE_SCHEMA`), each once.

    Pages are stored under ``work_dir`` attempt by attempt.  A later attempt, or a
    later call on the same folder, only fetches from the failed pages on.  A page
    that still fails after ``attempts`` is returned with its ``failure``.
    """
    if not token:
        raise ValueError("an API token is required")
    spark = requests.sparkSession
    send = transport or urllib_transport
    ship_by_value(send)
    ship_by_value(page_source)
    spark.dataSource.register(page_source(send, token))
    stored = f"{work_dir}/pages"
    attempt = 0
    while path_exists(spark, f"{stored}/attempt={attempt}/_SUCCESS"):
        attempt += 1

    def failed(attempt: int) -> DataFrame:
        return spark.read.schema(PAGE_SCHEMA).parquet(f"{stored}/attempt={attempt}").where("failure IS NOT NULL")

    for _ in range(attempts):
        left = failed(attempt - 1).select(*requests.columns) if attempt else requests
        if left.isEmpty():
            break
        todo = f"{work_dir}/requests/attempt={attempt}"
        left.repartition(partitions or spark.sparkContext.defaultParallelism).write.mode("overwrite").parquet(todo)
        spark.read.format("rest_pages").load(todo).write.mode("overwrite").parquet(f"{stored}/attempt={attempt}")
        attempt += 1
    pages = read_declared(spark, stored, f"{PAGE_SCHEMA}, attempt int")
    return pages.where(F.col("failure").isNull() | (F.col("attempt") == attempt - 1)).drop("attempt")
