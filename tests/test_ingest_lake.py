"""Ingestion and lake writers: typed rows against plain-Python rules, round
trips with odd values, idempotent reruns and partition pruning."""

import csv
import datetime as dt
import io
import math

import pytest
from snaplake.schemas import BULK_COLUMNS, BULK_SCHEMA
from snaplake.sinks import lake
from snaplake.sources import staged_csv
from snaplake.sources.tables import read_table
from tests.test_responses import accepted, as_double, text

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table_set(request, data_root):
    """The main table set and the one with NULLs, copies and repeated keys."""
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def response_rows(spark, table_set):
    return read_table(spark, table_set, "api_responses").collect()


def _made_up_lines():
    # Made-up staged CSV files for the test: one good, one with a short line,
    # one with an unparsable rank, one header-only.
    header = ("id,rank,symbol,name,supply,maxsupply,marketcapusd,volumeusd24hr,priceusd,changepercent24hr,"
              "vwap24hr,explorer,ingestion_timestamp,ingestion_date,source")
    good = [header,
            'alpha,12.0,ALP,"Alpha, ""A"" ção ",1.5,,1e3,inf,2,-0.5,3,https://x/,2026-03-09T01:00:00.123456+00:00,'
            '2026-03-09,assets_api',
            'beta,,,  spaced  ,1,2,3,4,5,6,7,,2026-03-09T01:00:00+00:00,2026-03-09,assets_api']
    short = [header, "gamma,1,G,Gamma,1,2,3"]
    bad_rank = [header, "delta,1.5,D,Delta,1,2,3,4,5,6,7,e,2026-03-09T01:00:00+00:00,2026-03-09,assets_api"]
    no_offset = [header, "eps,1,E,Eps,1,2,3,4,5,6,7,e,2026-03-09T01:00:00,2026-03-09,assets_api"]
    rows = []
    for name, lines in [("good.csv", good), ("short.csv", short), ("bad.csv", bad_rank), ("empty.csv", [header]),
                        ("nooffset.csv", no_offset)]:
        rows += [(name, i + 1, line) for i, line in enumerate(lines)]
    return rows


def test_staged_csv_rules(spark):
    lines = spark.createDataFrame(_made_up_lines(), "file_name string, line_no int, line string")
    parsed = staged_csv.parse_lines(lines)
    good = {r.line_no: r for r in staged_csv.good_lines(parsed).collect() if r.file_name == "good.csv"}
    a = good[2]
    assert (a.id, a.rank, a.name, a.supply, a.maxsupply, a.marketcapusd, a.volumeusd24hr) == \
        ("alpha", 12, 'Alpha, "A" ção ', 1.5, None, 1000.0, float("inf"))
    assert a.ingestion_timestamp == dt.datetime(2026, 3, 9, 1, 0, 0, 123456)
    assert good[3].name == "  spaced  " and good[3].rank is None and good[3].symbol is None
    quarantined = {(r.file_name, r.line_no) for r in staged_csv.quarantined_lines(parsed).collect()}
    assert quarantined == {("short.csv", 2), ("bad.csv", 2), ("nooffset.csv", 2)}
    loaded = staged_csv.loadable_rows(parsed)
    assert loaded.count() == 2 and loaded.columns == BULK_COLUMNS


def test_staged_csv_against_python_csv(spark, tables):
    lines = read_table(spark, tables, "refined_lines")
    parsed = staged_csv.parse_lines(lines)
    got = {(r.file_name, r.line_no): r for r in staged_csv.good_lines(parsed).collect()}
    for r in lines.filter("line_no <> 1").collect():
        fields = next(csv.reader(io.StringIO(r.line)))
        key = (r.file_name, r.line_no)
        if len(fields) != 15:
            assert key not in got
            continue
        if key in got:
            g = got[key]
            assert g.id == (fields[0] or None) and g.name == (fields[3] or None)
            assert g.priceusd == as_double(fields[8] or None)


def test_csv_round_trip_odd_values(spark, scratch):
    # Made-up rows with commas, quotes, line breaks, outer spaces and empty text.
    ts = dt.datetime(2026, 3, 9, 1, 2, 3, 456789)
    rows = [("a,b", 1, ' "q" ', "line\nbreak", 0.1, None, 1e300, float("inf"), -0.0, 1 / 3, 5e-324, "",
             ts, dt.date(2026, 3, 9), "assets_api"),
            (None, None, None, None, None, None, None, None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, BULK_SCHEMA)
    lake.write_csv(df, f"{scratch}/csv")
    back = lake.read_csv(spark, f"{scratch}/csv", BULK_SCHEMA).collect()
    first = [r for r in back if r.id == "a,b"][0]
    assert first.symbol == ' "q" ' and first.name == "line\nbreak"
    assert first.supply == 0.1 and first.marketcapusd == 1e300 and first.changepercent24hr == 1 / 3
    assert first.explorer is None  # empty text comes back NULL
    assert first.ingestion_timestamp == ts and first.ingestion_date == dt.date(2026, 3, 9)
    assert len(back) == 2


def test_raw_landing_is_idempotent(spark, tables, scratch):
    responses = read_table(spark, tables, "api_responses")
    first = lake.land_raw(spark, responses, f"{scratch}/raw").count()
    again = lake.land_raw(spark, responses, f"{scratch}/raw").count()
    assert first == again == responses.select("response_id").distinct().count()
    raw = lake.read_raw(spark, f"{scratch}/raw")
    src = {r.response_id: r.body for r in responses.collect()}
    assert all(src[r.response_id] == r.body for r in raw.collect())


def test_schema_evolution_adds_columns_and_rejects_type_changes(spark, scratch):
    table = f"{scratch}/t"
    lake.append_evolving(spark, spark.createDataFrame([("a", 1)], "id string, rank bigint"), table)
    lake.append_evolving(spark, spark.createDataFrame([("b", 2, "x")], "id string, rank bigint, extra string"), table)
    lake.append_evolving(spark, spark.createDataFrame([("c",)], "id string"), table)
    got = {r.id: (r.rank, r.extra) for r in lake.read_table_dir(spark, table, merge=True).collect()}
    assert got == {"a": (1, None), "b": (2, "x"), "c": (None, None)}
    with pytest.raises(lake.SchemaChangeError):
        lake.append_evolving(spark, spark.createDataFrame([("d", "7")], "id string, rank string"), table)
