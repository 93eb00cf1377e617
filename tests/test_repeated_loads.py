"""Loads that run again on the same work folder, loads without any row, and published views."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter

from snaplake.operators.reports import refetch_requests
from snaplake.plans import fetch, history, responses
from snaplake.schemas import RESPONSE_SCHEMA
from snaplake.sinks.lake import read_table_dir
from snaplake.sources.tables import read_table
from tests.helpers import assert_same_rows

WHEN = dt.datetime(2026, 3, 9, 12)


def answer(url, headers, timeout):
    """Stands in for the service: one made-up record."""
    return 200, '{"data": [{"id": "a", "name": "A", "priceUsd": "1.5"}]}', None


def fetch_per_asset(spark, tables, work_dir):
    return fetch.per_asset_fetch_load(spark, tables, token="t", transport=answer, work_dir=work_dir, skip_empty_runs=True)


def fetch_bulk(spark, tables, work_dir):
    return fetch.bulk_fetch_load(spark, tables, token="t", transport=answer, work_dir=work_dir)


def respond(spark, folder, bodies, first_id=1):
    """Made-up bulk responses for the test, one run each."""
    rows = [(first_id + i, first_id + i, None, "u", 200, body, None, WHEN + dt.timedelta(days=i)) for i, body in enumerate(bodies)]
    spark.createDataFrame(rows, RESPONSE_SCHEMA).write.mode("append").parquet(f"{folder}/api_responses.parquet")


@pytest.fixture()
def small(spark, tables, scratch):
    """A table folder of its own, with the column map and a few history rows."""
    for name in ("column_aliases", "bulk_history"):
        read_table(spark, tables, name).limit(50).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


class Interrupted(Exception):
    pass


@pytest.mark.parametrize("job, table", [
    
    
    (fetch_per_asset, "asset_history"), (fetch_bulk, "bulk_history")])
def test_interrupted_loads_go_on_without_repeats(spark, odd_tables, scratch, monkeypatch, job, table):
    """The load ends after each of its writes in turn and runs again every time."""
    write, done = DataFrameWriter.parquet, []

    def write_and_stop(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        place = path.removeprefix(scratch).split("/")[2]
        if place not in done and place != "loaded":  # that write ends a load
            done.append(place)
            raise Interrupted

    columns = ["id", "name", "price_usd" if table == "asset_history" else "priceusd"]
    want = job(spark, odd_tables, work_dir=f"{scratch}/whole")
    rows = lambda work: read_table_dir(spark, f"{work}/{table}", columns, merge=True).collect()
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_stop)
    for _ in range(20):
        try:
            got = job(spark, odd_tables, work_dir=f"{scratch}/stopped")
            break
        except Interrupted:
            pass
    monkeypatch.undo()
    assert len(done) >= 3
    assert_same_rows(rows(f"{scratch}/stopped"), rows(f"{scratch}/whole"))
    assert got.count() == want.count() > 0


def test_daily_fetches_append_to_one_table(spark, odd_tables, scratch):
    for job in (fetch_per_asset, fetch_bulk):
        first = job(spark, odd_tables, work_dir=f"{scratch}/{job.__name__}").count()
        assert job(spark, odd_tables, work_dir=f"{scratch}/{job.__name__}").count() == 2 * first > 0


def test_a_fetch_without_keys_is_an_error(spark, odd_tables):
    with pytest.raises(ValueError, match="empty key list"):
        fetch.per_asset_fetch_load(spark, odd_tables, token="t", transport=answer)


def test_runs_without_keys_are_reported(spark, tables, scratch):
    responses.request_table(spark, tables, work_dir=scratch)
    reported = {r.run_id for r in spark.read.parquet(f"{scratch}/runs_without_keys").collect()}
    missing = refetch_requests(read_table(spark, tables, "fetch_runs"), read_table(spark, tables, "api_responses"))
    assert reported == {r.run_id for r in missing.where("reason = 'no_keys'").collect()}
