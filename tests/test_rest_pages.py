"""Lists fetched page by page from a made-up service, which fails at times."""

import json
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

import pytest

from snaplake.plans import fetch

SCHEMA = ("run_id bigint, profile string, asset_ids string, search string, page_limit int, "
          "page_offset int, base_url string")
URL = "https://api.example/v3/assets"
RUNS = [
    (1, "bulk", "", None, 3, 0, URL), (2, "bulk", "", "", 5, 4, URL), (3, "bulk", "", "", 100, 50, URL),
    (4, "bulk", "", "", 0, 0, URL), (5, "bulk", "", "", 10, -1, URL), (6, "per_asset", "a", "", 3, 0, URL),
    (1, "bulk", "", None, 3, 0, URL),
]
IDS = [f"asset-{i:02}" for i in range(14)]


def service(log, outages, ignores_offset=False):
    """Lists IDS; the page of 3 at offset 6 fails ``outages`` times.  Each request leaves a file under ``log``."""
    def answer(url, headers, timeout):
        query = parse_qs(urlsplit(url).query)
        limit, offset = int(query["limit"][0]), 0 if ignores_offset else int(query["offset"][0])
        calls = len(list(Path(log).glob(f"{limit}-{offset}-*")))
        Path(log, f"{limit}-{offset}-{calls}").touch()
        if (limit, offset) == (3, 6) and calls < outages:
            return [(503, "<html>busy</html>", None), (None, None, "timeout"), (200, '{"data": [', None)][calls % 3]
        return 200, json.dumps({"data": [{"id": i, "rank": "1"} for i in IDS[offset:offset + limit]]}), None

    return answer


@pytest.fixture()
def runs(spark, tmp_path):
    spark.createDataFrame(RUNS, SCHEMA).write.parquet(str(tmp_path / "fetch_runs.parquet"))
    return str(tmp_path)


def received(rows):
    return sorted((r.run_id, r.request_offset, r.pos, r.id) for r in rows.collect())


WANT = sorted([(1, i // 3 * 3, i % 3, name) for i, name in enumerate(IDS)]
              + [(2, 4 + (i - 4) // 5 * 5, (i - 4) % 5, name) for i, name in enumerate(IDS) if i >= 4])


def test_failed_page_is_fetched_again_and_no_other(spark, runs, scratch, tmp_path_factory):
    log = tmp_path_factory.mktemp("log")
    got = fetch.rest_source(spark, runs, token="test-token", transport=service(str(log), 2), work_dir=scratch)
    assert received(got) == WANT
    calls = sorted(p.name for p in log.glob("3-*"))
    assert calls == ["3-0-0", "3-12-0", "3-3-0", "3-6-0", "3-6-1", "3-6-2", "3-9-0"]
    assert sorted(r.run_id for r in spark.read.parquet(f"{scratch}/impossible_runs").collect()) == [4, 5]


def test_job_goes_on_after_a_long_outage(spark, runs, scratch, tmp_path_factory):
    log = tmp_path_factory.mktemp("log")
    answer = service(str(log), 4)
    with pytest.raises(RuntimeError, match="keep failing"):
        fetch.rest_source(spark, runs, token="test-token", transport=answer, work_dir=scratch)
    assert received(fetch.rest_source(spark, runs, token="test-token", transport=answer, work_dir=scratch)) == WANT
    assert len(list(log.glob("3-0-*"))) == 1


def test_service_that_ignores_the_offset_is_an_error(spark, runs, scratch, tmp_path_factory):
    answer = service(str(tmp_path_factory.mktemp("log")), 0, ignores_offset=True)
    with pytest.raises(Exception, match="ignores the offset"):
        fetch.rest_source(spark, runs, token="test-token", transport=answer, work_dir=scratch)


def test_bulk_load_holds_assets_beyond_the_page_limit(spark, runs, scratch, tmp_path_factory):
    answer = service(str(tmp_path_factory.mktemp("log")), 1)
    table = fetch.bulk_fetch_load(spark, runs, token="test-token", transport=answer, work_dir=scratch)
    assert sorted(r.id for r in table.collect()) == sorted(IDS + IDS[4:])


def test_no_runs(spark, scratch, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "fetch_runs.parquet"))
    assert fetch.rest_source(spark, str(tmp_path), token="test-token", transport=print, work_dir=scratch).count() == 0
