"""Streaming jobs across stops and restarts: the final state equals the batch
job over the whole input, with late rows and copies landed twice."""

import pytest
from pyspark.sql import functions as F

from snaplake.functions.classes import utc_date
from snaplake.operators import quality
from snaplake.schemas import PER_ASSET_COLUMNS
from snaplake.sinks import lake
from snaplake.sources.tables import read_table
from snaplake.streaming import ingest as stream_ingest
from snaplake.streaming import state
from tests.helpers import assert_same_rows

SPLIT_DAY = "2026-04-01"


@pytest.fixture(scope="module")
def small_tables(data_root):
    """The smallest table set keeps the many restarts quick."""
    return f"{data_root}/sf0.001"


def _land_in_two_parts(spark, responses, raw):
    early = responses.filter(utc_date("fetched_at") < F.lit(SPLIT_DAY).cast("date"))
    late = responses.filter(utc_date("fetched_at") >= F.lit(SPLIT_DAY).cast("date"))
    return early, late


def want_count(spark, responses):
    from snaplake.operators.normalize import bulk_rows
    from snaplake.sources.responses import accepted_records
    return bulk_rows(accepted_records(responses, profile="bulk", columns=("fetched_at",))).count()


def test_quarantine_batch_replay_is_exactly_once(spark, small_tables, scratch):
    responses = read_table(spark, small_tables, "api_responses")
    raw = lake.land_raw(spark, responses, f"{scratch}/raw")
    load = stream_ingest.quarantine_loader(f"{scratch}/q", f"{scratch}/ledger")
    load(raw, 0)
    load(raw, 0)  # replay of the same batch
    load(raw, 1)  # the same responses landed again later
    q = spark.read.parquet(f"{scratch}/q")
    assert q.count() == q.select("response_id").distinct().count() > 0


def _write_history_in_chunks(spark, tables, folder):
    """History rows as three files: newest first, so older rows arrive late."""
    hist = read_table(spark, tables, "asset_history")
    day = utc_date("ingestion_timestamp")
    chunks = [
        hist.filter(day >= F.lit("2026-05-01").cast("date")),
        hist.filter(day < F.lit("2026-05-01").cast("date")),
        hist.filter(F.col("ingestion_timestamp").isNull()).unionByName(hist.limit(50)),  # late repeats
    ]
    return hist, chunks


def test_dedup_append_batch_replay_is_exactly_once(spark, small_tables, scratch):
    hist = read_table(spark, small_tables, "asset_history")
    first, second = hist.limit(300), hist
    append = state.dedup_appender(f"{scratch}/clean")
    append(first, 0)
    append(first, 0)  # a replayed batch
    append(second, 1)
    append(second, 1)
    got = state.read_clean_table(spark, f"{scratch}/clean")
    assert_same_rows(got.collect(), hist.select(*PER_ASSET_COLUMNS).distinct().collect())


def test_per_asset_stream_rejects_a_type_change(spark, small_tables, scratch):
    from snaplake.sinks.lake import SchemaChangeError
    from snaplake.sinks.lake import latest_column_types, save_column_types

    raw = lake.land_raw(spark, read_table(spark, small_tables, "api_responses"), f"{scratch}/raw")
    load = stream_ingest.per_asset_loader(f"{scratch}/t", f"{scratch}/rej", f"{scratch}/ledger",
                                          f"{scratch}/types")
    load(raw, 0)
    types = latest_column_types(spark, f"{scratch}/types", 1)
    assert types["rank"] == "bigint" and types["price_usd"] == "double"
    # an earlier writer declared rank as text: the next batch must fail
    save_column_types(spark, f"{scratch}/types", 1, {**types, "rank": "string"})
    with pytest.raises(SchemaChangeError):
        load(raw, 2)
