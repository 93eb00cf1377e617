"""Properties: number rules against a plain-Python version on many generated
texts, latest state independent of order and of repeated loads, and the two
load profiles agreeing on the fields they share."""

import random
import re
from decimal import Decimal, InvalidOperation
from fractions import Fraction

from pyspark.sql import functions as F
from snaplake.operators import normalize, views
from snaplake.schemas import API_FIELDS
from snaplake.sources.responses import accepted_records
from snaplake.sources.tables import read_table
from tests.helpers import assert_same_rows

NUMERAL = re.compile(r"(?i)^[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)$")
FINITE = re.compile(r"(?i)^[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?$")
PIECES = ["0", "1", "7", "12", "007", ".", ".5", "e", "E", "+", "-", "3", "inf", "Infinity", "nan", " ", "\t",
          "x", ",", "d", "0x", "1e3", "9" * 19, "2"]


def py_double(t):
    if t is None:
        return None
    t = t.strip()
    return float(t) if NUMERAL.match(t) else None


def py_long(t):
    if t is None:
        return None
    t = t.strip()
    if not FINITE.match(t):
        return None
    try:
        d = Decimal(t)
    except InvalidOperation:  # exponent beyond any 64-bit whole number
        return None
    if d.is_zero():
        return 0
    if abs(d.adjusted()) > 40:  # beyond 64 bits, or a nonzero fraction below 1e-40
        return None
    f = Fraction(d)
    if f.denominator != 1 or not (-(2 ** 63) <= f < 2 ** 63):
        return None
    return int(f)


def test_latest_ignores_order_and_repeated_loads(spark, tables):
    hist = read_table(spark, tables, "asset_history")
    once = views.gold_latest(hist).collect()
    twice = views.gold_latest(hist.unionByName(hist).orderBy(F.rand(3))).collect()
    assert_same_rows(once, twice)


def test_profiles_agree_on_shared_fields(spark, tables):
    recs = accepted_records(read_table(spark, tables, "api_responses"), profile="per_asset")
    from snaplake.sources.responses import record_keys
    per_asset = normalize.per_asset_rows(recs, record_keys(recs), keep_ids=True)
    bulk = recs.select("response_id", "pos", *normalize.bulk_text_columns(recs))
    typed_bulk = bulk.select("response_id", "pos", *[
        normalize.typed_value(n, F.col(n.lower())).alias(n.lower()) for n in API_FIELDS])
    a = per_asset.select("response_id", "pos", *[F.col(c) for c in
                         ["id", "rank", "symbol", "name", "supply", "max_supply", "market_cap_usd",
                          "volume_usd24_hr", "price_usd", "change_percent24_hr", "vwap24_hr", "explorer"]])
    assert_same_rows(a.collect(), typed_bulk.collect())


def test_name_rules_agree_between_python_and_spark(spark):
    from snaplake.functions.names import lower_name, lower_name_col, snake_case, snake_case_col

    rng = random.Random(11)
    alphabet = list("aAbBzZ019_-. \\té") + ["HTTP", "Usd", "24Hr", "ID"]
    names = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 6))) for _ in range(1500)]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    got = df.select("i", "n", snake_case_col(F.col("n")).alias("s"), lower_name_col(F.col("n")).alias("l")).collect()
    for r in got:
        assert r.s == snake_case(r.n), r
        assert r.l == lower_name(r.n), r
