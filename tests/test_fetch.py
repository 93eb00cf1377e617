"""Executor-side fetch with a stand-in transport (no network)."""

import json
from urllib.parse import parse_qs, urlsplit

import pytest

from snaplake.plans import fetch

# Made-up token and responses for the test; no real API is called.
TOKEN = "test-token"


def fake_transport(url, headers, timeout):
    assert headers["Authorization"] == f"Bearer {TOKEN}"
    ids = parse_qs(urlsplit(url).query, keep_blank_values=True)["ids"][0]
    if ids == "boom":
        return None, None, "timeout after 30s"
    if ids == "gone":
        return 404, '{"error": "not found"}', None
    records = [{"id": i, "rank": "1", "priceUsd": "2.5"} for i in ids.split(",") if i]
    return 200, json.dumps({"data": records}, indent=2), None


RUNS = [
    (1, "per_asset", "alpha, beta,boom,gone", None, 100, 0, "https://api.example/v3/assets"),
    (2, "bulk", "alpha,beta", "", 100, 0, "https://api.example/v3/assets"),
]
SCHEMA = ("run_id bigint, profile string, asset_ids string, search string, page_limit int, "
          "page_offset int, base_url string")


def test_fetch_and_load_end_to_end(spark, scratch, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    spark.createDataFrame(RUNS, SCHEMA).write.parquet(str(tables / "fetch_runs.parquet"))
    per_asset = fetch.per_asset_fetch_load(spark, str(tables), token=TOKEN, transport=fake_transport,
                                           work_dir=f"{scratch}/a")
    assert sorted(r.id for r in per_asset.collect()) == ["alpha", "beta"]
    assert {r.asset_id_param for r in per_asset.collect()} == {"alpha", "beta"}
    skipped = spark.read.parquet(f"{scratch}/a/rejected")
    assert sorted(r.reason for r in skipped.collect()) == ["http_error", "transport_error"]
    bulk = fetch.bulk_fetch_load(spark, str(tables), token=TOKEN, transport=fake_transport,
                                 work_dir=f"{scratch}/b")
    assert sorted(r.id for r in bulk.collect()) == ["alpha", "beta"]
