"""Column functions: number rules, classes, UTC dates, name rules, JSON helpers."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from snaplake.functions import json_text as J
from snaplake.functions.classes import market_cap_band, price_status, utc_date, utc_wall_clock
from snaplake.functions.names import ColumnCollisionError, check_collisions, lower_name, snake_case, snake_case_col

DOUBLE_CASES = [
    ("1.5", 1.5), (" 1.5 ", 1.5), ("1e3", 1000.0), (".5", 0.5), ("inf", float("inf")),
    ("-Infinity", float("-inf")), ("+7", 7.0), ("\t2\n", 2.0), ("", None), ("abc", None),
    ("1,000", None), ("NaN", None), ("1d", None), ("0x1p3", None), (None, None), ("n/a", None),
]
LONG_CASES = [
    ("7", 7), ("7.0", 7), ("+7", 7), ("1e3", 1000), ("9007199254740993", 9007199254740993),
    ("n/a", None), ("1.5", None), ("", None), (None, None), ("inf", None), (" 12 ", 12),
    ("-3", -3), ("99999999999999999999", None), ("1e-30", None), ("7.0000000000000000000001", None),
    (".5e1", 5), ("-0.0", 0), ("1e99999", None), ("120e-1", 12), ("0e-50", 0),
]


def _eval(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r.out for r in df.select("i", fn(F.col("t")).alias("out")).orderBy("i").collect()]


def test_price_status(spark):
    values = [0.0001, -0.0001, 0.0, -0.0, None, float("nan"), float("inf")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, c double")
    got = [r[0] for r in df.orderBy("i").select(price_status("c")).collect()]
    assert got == ["UP", "DOWN", "STABLE", "STABLE", "STABLE", "STABLE", "UP"]


def test_market_cap_band(spark):
    values = [1e11, 1e11 - 1, 1e10, 1e10 - 1, 1e9, 1e9 - 1, -5.0, None, float("nan")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, c double")
    got = [r[0] for r in df.orderBy("i").select(market_cap_band("c")).collect()]
    assert got == ["MEGA CAP", "LARGE CAP", "LARGE CAP", "MID CAP", "MID CAP", "SMALL CAP",
                   "SMALL CAP", "SMALL CAP", "SMALL CAP"]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Tokyo"])
def test_utc_date_and_wall_clock_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        ts = F.expr("timestamp'2026-03-09 01:00:00Z'")
        row = spark.range(1).select(utc_date(ts).alias("d"), utc_wall_clock(ts).alias("w"),
                                    utc_date(F.lit(None).cast("timestamp")).alias("n")).first()
        assert row.d == datetime.date(2026, 3, 9)
        assert row.w == datetime.datetime(2026, 3, 9, 1, 0)
        assert row.n is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("name,expected", [
    ("volumeUsd24Hr", "volume_usd24_hr"), ("HTTPStatus", "http_status"), (" a.b-c ", "a_b_c"),
    ("preçoUsd", "pre_o_usd"), ("marketCapUsd", "market_cap_usd"), ("changePercent24Hr", "change_percent24_hr"),
    ("vwap24Hr", "vwap24_hr"), ("listingStatus", "listing_status"), ("id", "id"),
])
def test_snake_case(spark, name, expected):
    assert snake_case(name) == expected
    df = spark.createDataFrame([(name,)], "n string")
    assert df.select(snake_case_col(F.col("n"))).first()[0] == expected


def test_lower_name_and_collisions():
    assert lower_name(" MarketCapUsd ") == "marketcapusd"
    with pytest.raises(ColumnCollisionError):
        check_collisions({"aB": snake_case("aB"), "a_b": snake_case("a_b")})
    check_collisions({"a": "a", "b": "b"})


# Made-up bodies for the test, including dirty ones.
BODIES = [
    '{"data": [{"a": 1902290000.0, "b": "x, 5, y", "c": -7, "d": 1e3, "e": null, "f": {"k": ["0xab", 1]},'
    ' "g": true, "h": "quote \\" 12 inside", "i": " 1.5 ", "j": 12345678901234567890}], "timestamp": 17}',
    '{\n    "data": [\n        {"id": "beta", "rank": "n/a", "name": "Beta, \\"B\\" ção", "supply": 10}\n    ]\n}',
    '{"data": [{"x": -0.5e-3, "y": [1.0, -2]}, {"x": 0}]}',
]


def test_exact_records_keep_number_text(spark):
    df = spark.createDataFrame([(b,) for b in BODIES], "body string")
    got = [[dict(m) for m in r[0]] for r in df.select(J.exact_records("body")).collect()]
    for body, recs in zip(BODIES, got):
        doc = json.loads(body, parse_float=str, parse_int=str)
        for rec_py, rec_sp in zip(doc["data"], recs):
            for k, v in rec_py.items():
                if isinstance(v, str):
                    assert rec_sp[k] == v, (k, rec_sp[k], v)
                elif v is None:
                    assert rec_sp[k] is None
                elif isinstance(v, bool):
                    assert rec_sp[k] == ("true" if v else "false")


@pytest.mark.parametrize("status,body,reason", [
    (None, None, "transport_error"),
    (503, "<html><body>503</body></html>", "http_error"),
    (404, '{"error": "upstream failure"}', "http_error"),
    (200, None, "malformed"),
    (200, '{"data": [{"id": "a"}', "malformed"),
    (200, "[1, 2]", "malformed"),
    (200, '"text"', "malformed"),
    (200, "{}", "empty_body"),
    (200, '{"data": []}', "no_records"),
    (200, '{"timestamp": 5}', "no_records"),
    (200, '{"data": 5}', "no_records"),
    (200, '{"data": [{"id": "a"}]}', "ok"),
])
def test_response_reason(spark, status, body, reason):
    df = spark.createDataFrame([(status, body)], "status int, body string")
    assert df.select(J.Body("body").reason("status")).first()[0] == reason


def test_envelope_timestamp_only_for_integers(spark):
    # Made-up envelopes for the test.
    bodies = ['{"data": [], "timestamp": 1767250953340}', '{"timestamp": "17"}', '{"timestamp": 1.5}', "{}"]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = [r[0] for r in df.orderBy("i").select(J.Body("body").timestamp).collect()]
    assert got == [1767250953340, None, None, None]


def test_classification_does_not_depend_on_ansi_mode(spark):
    # Made-up bodies for the test.
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([(200, '{"timestamp": 5}'), (200, '{"data": []}'), (200, '{"data": [{}]}')],
                                   "status int, body string")
        got = [r[0] for r in df.select(J.Body("body").reason("status")).collect()]
        assert got == ["no_records", "no_records", "ok"]
        assert [r[0] for r in df.select(J.Body("body").n_records).collect()] == [None, 0, 1]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
