"""Response jobs checked against plain-Python versions of the rules
(``json`` with number texts kept) over the landed responses table."""

import json
import re

import pytest
from pyspark.sql import functions as F

from snaplake.functions.names import lower_name, snake_case
from snaplake.plans import responses as jobs
from snaplake.sources.tables import read_table
from tests.helpers import assert_same_rows

NUMERAL = re.compile(r"(?i)^[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)$")
FINITE = re.compile(r"(?i)^[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?$")


def text(v):
    """Field text as written: strings verbatim, numbers as written, nested as JSON."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def as_double(t):
    if t is None:
        return None
    t = t.strip()
    return float(t) if NUMERAL.match(t) else None


def as_long(t):
    if t is None:
        return None
    t = t.strip()
    if not FINITE.match(t):
        return None
    from decimal import Decimal
    d = Decimal(t)
    if d != d.to_integral_value() or abs(d) >= 2 ** 63:
        return None
    return int(d)


class _Num(str):
    """A bare JSON number kept as its text."""


def load(body):
    return json.loads(body, parse_float=_Num, parse_int=_Num)


def accepted(rows, profile=None):
    """Distinct accepted responses: (response_id, row, records)."""
    seen = {}
    for r in rows:
        if r.response_id in seen:
            continue
        if profile == "per_asset" and r.request_key is None:
            continue
        if profile == "bulk" and r.request_key is not None:
            continue
        recs = None
        if r.status == 200 and r.body is not None:
            try:
                doc = load(r.body)
            except ValueError:
                doc = None
            if isinstance(doc, dict) and isinstance(doc.get("data"), list) and doc["data"]:
                recs = doc["data"]
        seen[r.response_id] = (r, recs)
    return [(rid, r, recs) for rid, (r, recs) in seen.items() if recs is not None]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    """The main table set and the one with NULLs, copies and repeated keys."""
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def response_rows(spark, tables):
    return read_table(spark, tables, "api_responses").collect()


def test_explode_records_texts_as_written(spark, tables, response_rows):
    df = jobs.explode_records(spark, tables)
    cols = [c for c in df.columns if c not in ("response_id", "pos")]
    assert "tokens" not in cols and cols[:3] == ["id", "rank", "symbol"]
    want = [(rid, pos, *[text(rec.get(c)) for c in cols])
            for rid, _, recs in accepted(response_rows) for pos, rec in enumerate(recs)]
    assert_same_rows(df.collect(), want)


def test_drop_nested_column_keeps_every_record(spark, tables, response_rows):
    df = jobs.drop_nested_column(spark, tables)
    cols = [c for c in df.columns if c not in ("response_id", "pos")]
    want = [(rid, pos, *[text(rec.get(c)) for c in cols])
            for rid, _, recs in accepted(response_rows, "per_asset") for pos, rec in enumerate(recs)]
    assert_same_rows(df.collect(), want)


def test_coerce_double_and_long(spark, tables, response_rows):
    fields = ["supply", "maxSupply", "marketCapUsd", "volumeUsd24Hr", "priceUsd", "changePercent24Hr", "vwap24Hr"]
    recs = [(rid, pos, rec) for rid, _, rs in accepted(response_rows, "per_asset") for pos, rec in enumerate(rs)]
    want_d = [(rid, pos, *[as_double(text(rec.get(f))) for f in fields]) for rid, pos, rec in recs]
    assert_same_rows(jobs.coerce_double(spark, tables).collect(), want_d)
    want_l = [(rid, pos, text(rec.get("rank")), as_long(text(rec.get("rank")))) for rid, pos, rec in recs]
    assert_same_rows(jobs.coerce_long(spark, tables).collect(), want_l)


def test_conform_schema_texts(spark, tables, response_rows):
    df = jobs.conform_schema(spark, tables).drop("ingestion_timestamp", "ingestion_date", "source")
    names = ["id", "rank", "symbol", "name", "supply", "maxsupply", "marketcapusd", "volumeusd24hr",
             "priceusd", "changepercent24hr", "vwap24hr", "explorer"]
    want = []
    for rid, _, recs in accepted(response_rows, "bulk"):
        for pos, rec in enumerate(recs):
            low = {lower_name(k): v for k, v in rec.items()}
            want.append((rid, pos, *[text(low.get(n)) for n in names]))
    assert_same_rows(df.collect(), want)


def leaves(obj, prefix=None):
    for k, v in obj.items():
        path = k if prefix is None else f"{prefix}.{k}"
        if isinstance(v, dict):
            yield from leaves(v, path)
        else:
            yield path, v


def test_flatten_nested_leaves(spark, tables, response_rows):
    want = []
    for r in accepted(response_rows, "bulk"):
        rid, row, _ = r
        plain = json.loads(row.body)["data"]
        for pos, rec in enumerate(load(row.body)["data"]):
            plain_leaves = dict(leaves(plain[pos]))
            for path, v in leaves(rec):
                if isinstance(v, list):
                    want.append((rid, pos, path, json.dumps(plain_leaves[path], separators=(",", ":"),
                                                            ensure_ascii=False)))
                else:
                    want.append((rid, pos, path, text(v)))
    assert_same_rows(jobs.flatten_nested(spark, tables).collect(), want)


def test_lineage_columns_one_file_per_response(spark, tables):
    df = jobs.lineage_columns(spark, tables)
    per_resp = df.groupBy("response_id").agg(F.count_distinct("source_file").alias("n"),
                                             F.first("source_file").alias("f"))
    assert per_resp.filter("n <> 1").count() == 0
    assert per_resp.select("f").distinct().count() == per_resp.count()


def test_name_maps(spark, tables, response_rows):
    names = {k for _, _, recs in accepted(response_rows) for rec in recs for k in rec}
    snake = {r.source_name: (r.snake_name, r.collides) for r in jobs.snake_case_columns(spark, tables).collect()}
    assert snake == {n: (snake_case(n), False) for n in names}
    low = {r.source_name: r.lower_name for r in jobs.lowercase_columns(spark, tables).collect()}
    assert low == {n: lower_name(n) for n in names}


def test_record_key_inventory(spark, tables, response_rows):
    counts = {}
    for rid, _, recs in accepted(response_rows):
        for rec in recs:
            for k, v in rec.items():
                c = counts.setdefault(k, [0, 0, set()])
                c[0] += 1
                c[1] += v is None
                c[2].add(rid)
    want = [(k, a, b, len(s)) for k, (a, b, s) in counts.items()]
    assert_same_rows(jobs.record_key_inventory(spark, tables).collect(), want)


# Made-up fetch runs for the test: spaces, blank pieces, repeats, empty list.
RUNS = [
    (1, "per_asset", " alpha, ,beta,,alpha", None, 100, 0, "https://api.example/v3/assets"),
    (2, "per_asset", " , ,", "", 50, 0, "https://api.example/v3/assets"),
    (3, "bulk", "a,b, c", "x y", 200, 100, "https://api.example/v3/assets"),
    (4, "bulk", "", None, 100, 0, "https://api.example/v3/assets"),
]
RUN_SCHEMA = ("run_id bigint, profile string, asset_ids string, search string, page_limit int, "
              "page_offset int, base_url string")


def test_reason_report_counts_distinct_responses(spark, tables):
    reasons = jobs.skip_failed_responses(spark, tables)
    assert reasons.count() == reasons.select("response_id").distinct().count()
    report = jobs.response_status_report(spark, tables)
    assert report.agg(F.sum("n_responses")).first()[0] == reasons.count()
