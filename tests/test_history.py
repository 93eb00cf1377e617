"""Latest-per-key, views and quality checks on small built rows with odd cases,
each checked against a plain-Python version of the rule."""

import datetime as dt
import math

from pyspark.sql import functions as F

from snaplake.operators import latest, quality, reports, views
from snaplake.plans import history, quality as quality_jobs
from snaplake.plans.views_sql import bulk_history_view_sql, history_view_sql, latest_view_sql
from snaplake.schemas import PER_ASSET_COLUMNS, PER_ASSET_SCHEMA
from tests.helpers import assert_same_rows

UTC = dt.timezone.utc


def ts(day, hour=0, minute=0):
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=UTC).astimezone(UTC).replace(tzinfo=None)


def row(id_, t, sf, price=1.0, change=0.5, cap=2e9, rank=1, symbol="S"):
    return (id_, rank, symbol, f"name {id_}", 10.0, 20.0, cap, 5.0, price, change, 1.1, "e",
            id_ or "unknown", sf, t)


# Odd rows: NULL id group, NULL timestamps, a late old row, timestamp ties broken
# by source file, exact repeats, NaN measures.
ROWS = [
    row("alpha", ts(1), "snap_a_1.json", price=1.0),
    row("alpha", ts(3), "snap_a_3.json", price=3.0),
    row("alpha", ts(2), "snap_a_2.json", price=2.0),           # late, older
    row("alpha", ts(3), "snap_a_3.json", price=3.0),           # exact repeat
    row("beta", ts(5), "snap_b_x.json", price=5.0),
    row("beta", ts(5), "snap_b_y.json", price=6.0),            # tie on time, greater file wins
    row("gamma", None, "snap_g_1.json", price=None),
    row("gamma", ts(1), "snap_g_0.json", price=float("nan"), change=float("nan"), cap=float("nan")),
    row(None, ts(4), "snap_n_1.json", symbol=None),
    row(None, None, "snap_n_0.json"),
    row("delta", None, "snap_d_1.json", rank=None),
]


def history_df(spark, rows=ROWS):
    return spark.createDataFrame(rows, PER_ASSET_SCHEMA)


def brute_latest(rows):
    best = {}
    for r in rows:
        key = r[0]
        rank = (r[14] is not None, r[14] or dt.datetime.min, r[13] or "")
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return [v[1] for v in best.values()]


def test_latest_per_key_matches_rule(spark):
    got = latest.latest_assets(history_df(spark)).collect()
    assert_same_rows(got, brute_latest(ROWS))
    by_id = {r.id: r for r in got}
    assert by_id["alpha"].price_usd == 3.0
    assert by_id["beta"].source_file == "snap_b_y.json"
    assert by_id["gamma"].ingestion_timestamp is not None
    assert by_id[None].source_file == "snap_n_1.json"


def test_latest_ignores_input_order(spark):
    a = latest.latest_assets(history_df(spark, ROWS)).collect()
    b = latest.latest_assets(history_df(spark, list(reversed(ROWS))).repartition(3)).collect()
    assert_same_rows(a, b)


def test_gold_latest_columns_and_classes(spark):
    df = views.gold_latest(history_df(spark))
    assert df.columns[:3] == ["cod_id", "ranking", "cod_symbol"]
    assert df.columns[-3:] == ["dt_referencia", "status_preco", "classificacao_market_cap"]
    rows = {r.cod_id: r for r in df.collect()}
    assert rows["gamma"].status_preco == "STABLE"
    assert rows["gamma"].classificacao_market_cap == "SMALL CAP"
    assert math.isnan(rows["gamma"].preco_usd)
    assert rows["alpha"].status_preco == "UP" and rows["alpha"].classificacao_market_cap == "MID CAP"
    assert rows["alpha"].dt_referencia == dt.date(2026, 3, 3)


def test_history_view_keeps_every_row(spark):
    df = views.history_view(history_df(spark))
    assert df.count() == len(ROWS)
    nulls = df.filter(F.col("dt_hr_ingestao").isNull()).select("dt_referencia").collect()
    assert all(r.dt_referencia is None for r in nulls)


def test_quality_summary_rules(spark):
    r = quality.quality_summary(history_df(spark)).first()
    latest_rows = brute_latest(ROWS)
    assert r.total_linhas == len(latest_rows) == 5
    assert r.total_ativos == 4
    assert r.price_usd_nulo == sum(1 for x in latest_rows if x[8] is None)
    assert r.symbol_nulo == 1


def test_quality_summary_on_empty_table(spark):
    r = quality.quality_summary(history_df(spark, [])).first()
    assert tuple(r) == (0, 0, 0, 0)


def test_suspicious_values_on_empty_and_odd_rows(spark):
    assert tuple(quality.suspicious_values(history_df(spark, [])).first()) == (0,) * 6
    odd = [row("a", ts(1), "f1", price=0.0), row("b", ts(1), "f2", price=float("nan")),
           row("c", ts(1), "f3", cap=-1.0, rank=0)]
    r = quality.suspicious_values(history_df(spark, odd)).first()
    assert r.n_price_not_positive == 1 and r.n_negative_market_cap == 1 and r.n_rank_below_one == 1


def test_ranked_listing_order(spark):
    got = quality.ranked_listing(history_df(spark)).collect()
    ranks = [r["rank"] for r in got]
    assert ranks[0] is None
    assert ranks[1:] == sorted(ranks[1:])


def test_preview_order(spark):
    got = quality.preview(history_df(spark), 5).collect()
    keys = [(r.ingestion_timestamp, r.source_file) for r in got]
    assert keys == sorted(keys)
    assert all(k[0] is not None for k in keys)


def test_duplicate_keys_and_snapshots(spark):
    dk = {r.id: r.qtd for r in quality.duplicate_keys(history_df(spark)).collect()}
    assert dk == {"alpha": 4, "beta": 2, "gamma": 2, None: 2}
    ds = {(r.id, r.ingestion_timestamp): r.qtd for r in quality.duplicate_snapshots(history_df(spark)).collect()}
    assert ds == {("alpha", ts(3)): 2, ("beta", ts(5)): 2}


def test_column_profile(spark):
    got = {r.column_name: (r.data_type, r.row_count, r.non_null_count)
           for r in quality.column_profile(history_df(spark)).collect()}
    assert got["id"] == ("string", len(ROWS), len(ROWS) - 2)
    assert got["price_usd"] == ("double", len(ROWS), len(ROWS) - 1)
    assert got["ingestion_timestamp"][0] == "timestamp"
    assert list(got) == PER_ASSET_COLUMNS


def test_view_validation(spark):
    r = quality.view_validation(history_df(spark)).first()
    assert (r.history_rows, r.history_ids, r.latest_rows, r.history_view_rows) == (11, 5, 5, 11)
    assert r.latest_ok and r.history_ok


def test_daily_asset_series_rule(spark):
    got = reports.daily_asset_series(history_df(spark)).collect()
    by = {(r.cod_id, r.dt_referencia): r for r in got}
    assert by[("alpha", dt.date(2026, 3, 3))].n_snapshots == 2
    assert ("gamma", None) not in by and (None, dt.date(2026, 3, 4)) not in by


def test_published_sql_views_equal_dataframe_views(spark, scratch):
    hist = history_df(spark)
    hist.write.parquet(f"{scratch}/h")
    rel = f"parquet.`{scratch}/h`"
    assert_same_rows(spark.sql(history_view_sql(rel)).collect(), views.history_view(hist).collect())
    assert_same_rows(spark.sql(latest_view_sql(rel)).collect(), views.gold_latest(hist).collect())


def test_bulk_view_sql_equals_dataframe(spark, tables):
    bulk = spark.read.parquet(f"{tables}/bulk_history.parquet")
    rel = f"parquet.`{tables}/bulk_history.parquet`"
    assert_same_rows(spark.sql(bulk_history_view_sql(rel)).collect(), views.history_view_bulk(bulk).collect())


def test_business_aliases_follow_the_stored_map(spark, tables):
    df = history.business_aliases(spark, tables)
    assert df.columns == ["cod_id", "ranking", "cod_symbol", "nome_crypto", "suprimento", "max_suprimento",
                          "cap_mercado_usd", "volume_usd_24hrs", "preco_usd", "percent_mudanca_24hrs",
                          "maior_alta_24hrs", "endereco_eletronico", "cod_id_crypto", "arquivo_ref",
                          "dt_hr_ingestao"]


def test_schema_validation_flags_type_changes(spark, tables):
    rows = quality_jobs.schema_validation(spark, tables).collect()
    assert len(rows) == 30 and all(r.ok for r in rows)
    aliases = spark.read.parquet(f"{tables}/column_aliases.parquet")
    wrong = spark.read.parquet(f"{tables}/asset_history.parquet").withColumn("rank", F.col("rank").cast("string"))
    res = quality.schema_validation(spark, aliases, {"per_asset": wrong}).filter("profile = 'per_asset'")
    bad = [r.storage_name for r in res.filter("NOT ok").collect()]
    assert bad == ["rank"]


def test_approx_distinct_within_five_percent(spark, tables):
    hist = spark.read.parquet(f"{tables}/asset_history.parquet")
    approx = {r.dt_referencia: r.n_assets_approx for r in reports.approx_distinct_assets_daily(hist).collect()}
    exact = {r.d: r.n for r in hist.filter(F.col("ingestion_timestamp").isNotNull())
             .groupBy(F.to_date("ingestion_timestamp").alias("d")).agg(F.count_distinct("id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n + 1e-9


def test_published_latest_view_equals_dataframe_on_odd_tables(spark, odd_tables):
    rel = f"parquet.`{odd_tables}/asset_history.parquet`"
    hist = spark.read.parquet(f"{odd_tables}/asset_history.parquet")
    assert_same_rows(spark.sql(latest_view_sql(rel)).collect(), views.gold_latest(hist).collect())
