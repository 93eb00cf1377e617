"""Bodies, staged lines and history tables that only look regular; all made up for the tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from snaplake.functions import json_text as J
from snaplake.operators import reports
from snaplake.plans import history
from snaplake.schemas import RESPONSE_SCHEMA
from snaplake.sources import staged_csv
from snaplake.sources.responses import accepted_records

BODY = '{"data": [{"id": "a"}]}'


@pytest.mark.parametrize("body, reason", [
    (BODY, "ok"), (f" {BODY}\n", "ok"), ("{}", "empty_body"), ("null", "malformed"), ("", "malformed"),
    (f"{BODY} xyz", "malformed"), (BODY * 2, "malformed"), (f"{BODY}<html>", "malformed"),
    (f"{BODY}, {BODY}", "malformed"), (f'{BODY}, "more": 1', "malformed"), (f"{BODY}}} x", "malformed"),
    (f"{BODY}] x", "malformed"), (f"{BODY}] [", "malformed"), ('{"data": [{"id": "a", "id": "b"}]}', "ok"),
    ('{"data": [], "data": [{"id": "a"}]}', "ok"), ('{"a": 1, "a": 2}', "no_records"), ('{"a": 1, "a": 2}] [', "malformed"),
    ('{"a": 1, "a": 2} x', "malformed"), (BODY[:-3], "malformed"), (f"[{BODY}]", "malformed"),
])
def test_a_body_is_one_object(spark, body, reason):
    rows = spark.createDataFrame([(200, body)], "status int, body string")
    assert rows.select(J.Body("body").reason("status")).first()[0] == reason


def test_of_a_repeated_key_the_last_value_counts(spark):
    body = '{"timestamp": 5, "data": [{"id": "a", "rank": 1, "id": "b"}, {"id": "c", "rank": 2}]}'
    rows = spark.createDataFrame([(1, 1, "a", "u", 200, body, None, None)] * 2, RESPONSE_SCHEMA)
    for exact in (False, True):
        records = accepted_records(rows, exact_text=exact).collect()
        assert [r.rec for r in records] == [{"id": "b", "rank": "1"}, {"id": "c", "rank": "2"}]
    assert [tuple(r) for r in reports.raw_json_scan(rows).collect()] == [(1, True, 2, 5)]


def test_bodies_may_be_larger_than_a_variant(spark, scratch):
    body = '{"timestamp": 7, "data": [{"id": "a", "name": "' + "x" * 135_000_000 + '"}, {"id": "b"}]}'
    pq.write_table(pa.table({"status": [200], "body": [body]}), f"{scratch}/large")
    rows = spark.read.parquet(f"{scratch}/large")
    found = J.Body("body")
    row = rows.select(found.reason("status"), found.timestamp, F.transform(found.records, lambda r: r["id"])).first()
    assert tuple(row) == ("ok", 7, ["a", "b"])


def test_long_and_open_quoted_fields(spark):
    end = "," * 11 + "2026-03-09T01:00:00.123456+00:00,2026-03-09,assets_api"
    lines = [f'"{"x" * 2_000_000}",1{end}', f'a,1{end[:-10]}"assets_api', f'"a ""b"", c",1{end}']
    rows = spark.createDataFrame([("f", n + 2, line) for n, line in enumerate(lines)], "file_name string, line_no int, line string")
    assert [r.problem for r in staged_csv.parse_lines(rows).orderBy("line_no").collect()] == [None, "open quote", None]
