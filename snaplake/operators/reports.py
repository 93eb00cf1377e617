"""Reports over history tables and landed responses.

Each report is one aggregation with map-side partial aggregation, so a hot
asset or a hot day costs one partial row per map partition in the shuffle.
Response reports compute their narrow per-row facts first and deduplicate
copies of a response afterwards, so bodies never cross a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions import json_text as J
from snaplake.functions.classes import market_cap_band, price_status, utc_date, utc_wall_clock
from snaplake.functions.names import lower_name_col, snake_case_col
from snaplake.operators.asof import asof_latest
from snaplake.operators.latest import latest_assets, latest_bulk
from snaplake.schemas import MARKET_CAP_BAND, PRICE_STATUS, REFERENCE_DATE
from snaplake.sources.requests import kept_keys
from snaplake.sources.responses import BULK, PER_ASSET, classify, profile_of

# ------------------------------------------------------------ history reports


def class_counts(history: DataFrame, label) -> DataFrame:
    """Row count per value of a derived class."""
    return history.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))


def price_status_counts(history: DataFrame) -> DataFrame:
    return class_counts(history, price_status("change_percent24_hr").alias(PRICE_STATUS))


def market_cap_band_counts(history: DataFrame) -> DataFrame:
    return class_counts(history, market_cap_band("market_cap_usd").alias(MARKET_CAP_BAND))


def reference_dates(history: DataFrame) -> DataFrame:
    """Each distinct ingestion time with its UTC calendar date."""
    return (history.select("ingestion_timestamp").distinct()
            .select("ingestion_timestamp", utc_date("ingestion_timestamp").alias(REFERENCE_DATE)))


def daily_status_counts(history: DataFrame) -> DataFrame:
    return history.groupBy(
        utc_date("ingestion_timestamp").alias(REFERENCE_DATE),
        price_status("change_percent24_hr").alias(PRICE_STATUS),
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def daily_band_counts(history: DataFrame) -> DataFrame:
    """Rows and distinct assets per UTC day and market-cap band."""
    return history.groupBy(
        utc_date("ingestion_timestamp").alias(REFERENCE_DATE),
        market_cap_band("market_cap_usd").alias(MARKET_CAP_BAND),
    ).agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_assets"))


def approx_distinct_assets_daily(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct assets per UTC day.  Each estimate is
    a fixed-size sketch per day, merged across partitions, so the cost does
    not grow with the number of assets."""
    return (
        history.filter(F.col("ingestion_timestamp").isNotNull())
        .groupBy(utc_date("ingestion_timestamp").alias(REFERENCE_DATE))
        .agg(F.approx_count_distinct("id", rsd).cast("double").alias("n_assets_approx"))
    )


def daily_asset_series(history: DataFrame) -> DataFrame:
    """Per asset and UTC day, the day's last snapshot and the day's row count.

    One aggregation: ``max`` over a struct led by (time, source file) picks the
    last snapshot, and partial aggregation keeps a hot asset to one row per
    map partition."""
    last = F.max(F.struct(
        F.col("ingestion_timestamp").alias("ts"), F.col("source_file").alias("sf"),
        F.col("price_usd").alias("p"), F.col("volume_usd24_hr").alias("v"),
        F.col("market_cap_usd").alias("c"),
    ))
    return (
        history.filter(F.col("id").isNotNull() & F.col("ingestion_timestamp").isNotNull())
        .groupBy(F.col("id").alias("cod_id"), utc_date("ingestion_timestamp").alias(REFERENCE_DATE))
        .agg(last.alias("last"), F.count(F.lit(1)).alias("n_snapshots"))
        .select("cod_id", REFERENCE_DATE,
                F.col("last.ts").alias("dt_hr_ingestao"),
                F.col("last.p").alias("preco_usd"),
                F.col("last.v").alias("volume_usd_24hrs"),
                F.col("last.c").alias("cap_mercado_usd"),
                "n_snapshots")
    )


def cross_path_reconciliation(asset_history: DataFrame, bulk_history: DataFrame) -> DataFrame:
    """Latest state per id in both histories, for ids present in both.  Both
    sides hold one row per asset, so the join is between two small tables."""
    a = latest_assets(asset_history.filter(F.col("id").isNotNull())
                      .select("id", "ingestion_timestamp", "source_file", "price_usd")).select(
        "id", F.col("ingestion_timestamp").alias("a_ts"), F.col("price_usd").alias("a_price"))
    b = latest_bulk(bulk_history.filter(F.col("id").isNotNull())
                    .select("id", "ingestion_timestamp", "priceusd")).select(
        "id", F.col("ingestion_timestamp").alias("b_ts"), F.col("priceusd").alias("b_price"))
    newer = (
        F.when(F.col("a_ts").isNull() & F.col("b_ts").isNull(), F.lit("same"))
        .when(F.col("b_ts").isNull() | (F.col("a_ts") > F.col("b_ts")), F.lit(PER_ASSET))
        .when(F.col("a_ts").isNull() | (F.col("a_ts") < F.col("b_ts")), F.lit(BULK))
        .otherwise(F.lit("same"))
    )
    return a.join(b, "id").select("id", "a_ts", "b_ts", "a_price", "b_price", newer.alias("newer"))


# ----------------------------------------------------------- response reports


def response_reasons(responses: DataFrame) -> DataFrame:
    """One row per response_id: ``response_id, run_id, request_key, status, reason``."""
    return classify(responses, "run_id", "request_key", "status")


def response_status_report(responses: DataFrame) -> DataFrame:
    """Responses per UTC fetch day, profile and reason."""
    per = classify(responses, "request_key", "fetched_at")
    return per.groupBy(
        utc_date("fetched_at").alias("fetch_date"),
        profile_of("request_key").alias("profile"),
        "reason",
    ).agg(F.count(F.lit(1)).alias("n_responses"))


def _response_facts(responses: DataFrame) -> DataFrame:
    """Per distinct response: run, whether accepted, and its record count."""
    body = J.Body("body")
    return responses.select(
        "response_id", "run_id",
        (body.reason("status") == J.OK).alias("ok"),
        body.n_records.alias("n_data"),
    ).dropDuplicates(["response_id"])


def require_records(responses: DataFrame) -> DataFrame:
    """Runs with at least one rejected response, with their counts."""
    return (
        _response_facts(responses).groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("n_responses"),
             F.count_if(~F.col("ok")).alias("n_rejected"))
        .filter(F.col("n_rejected") > 0)
    )


def run_load_report(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Per fetch run: keys requested, calls landed, accepted, rejected, records."""
    per_run = _response_facts(responses).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(F.col("ok")).alias("n_ok"),
        F.count_if(~F.col("ok")).alias("n_rejected"),
        F.sum(F.when(F.col("ok"), F.col("n_data")).otherwise(F.lit(0))).alias("n_records"),
    )
    n_keys = F.when(F.col("profile") == PER_ASSET, F.size(kept_keys("asset_ids"))).otherwise(F.lit(1))
    counts = ["n_responses", "n_ok", "n_rejected", "n_records"]
    return (
        runs.select("run_id", "profile", n_keys.cast("long").alias("n_keys"))
        .join(per_run, "run_id", "left")
        .select("run_id", "profile", "n_keys",
                *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    )


def raw_json_scan(responses: DataFrame) -> DataFrame:
    """Per response: whether the body is one JSON object, its record count and
    its envelope timestamp."""
    body = J.Body("body")
    parse_ok = F.coalesce(body.n_members >= 0, F.lit(False))
    return responses.select(
        "response_id",
        parse_ok.alias("parse_ok"),
        F.when(parse_ok, body.n_records).cast("int").alias("n_records"),
        F.when(parse_ok, body.timestamp).alias("envelope_ts"),
    ).dropDuplicates(["response_id"])


def record_key_inventory(records: DataFrame) -> DataFrame:
    """Per record field name: records carrying it, records where it is JSON
    null, and distinct responses carrying it."""
    entries = records.select("response_id", F.explode("rec").alias("key_name", "value"))
    return entries.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count_distinct("response_id").alias("n_responses"),
    )


def field_name_map(records: DataFrame, rule: str) -> DataFrame:
    """Distinct record field names with their column name under ``rule``
    (``snake`` or ``lower``) and whether another name maps to the same one."""
    names = records.select(F.explode(F.map_keys("rec")).alias("source_name")).distinct()
    target = "snake_name" if rule == "snake" else "lower_name"
    fn = snake_case_col if rule == "snake" else lower_name_col
    mapped = names.select("source_name", fn(F.col("source_name")).alias(target))
    clashes = mapped.groupBy(target).agg(F.count(F.lit(1)).alias("n"))
    return (mapped.join(clashes, target)
            .select("source_name", target, (F.col("n") > 1).alias("collides")))


# ------------------------------------------------------------ coverage reports


def snapshot_gaps(history: DataFrame, min_gap_hours: float = 6.0) -> DataFrame:
    """Stretches longer than ``min_gap_hours`` without any snapshot of an asset.

    One row per pair of consecutive distinct snapshot times of an id that lie
    more than ``min_gap_hours`` apart: ``id, gap_start, gap_end, gap_hours``.

    Times are cut into buckets ``min_gap_hours`` wide.  Two times in one bucket
    are less than a bucket apart, so only the step from one non-empty bucket's
    last time to the next non-empty bucket's first time can be a gap.  Each id
    is therefore reduced to one (first, last) row per bucket by partial
    aggregation before any shuffle, and the ordered pass runs over buckets,
    not rows: a hot asset costs as many rows as its time span has buckets.
    """
    width = int(round(min_gap_hours * 3_600_000_000))
    if width <= 0:
        raise ValueError("min_gap_hours must be positive")
    micros = F.unix_micros("ingestion_timestamp")
    buckets = (
        history.filter(F.col("id").isNotNull() & F.col("ingestion_timestamp").isNotNull())
        .groupBy("id", F.floor(micros / F.lit(width)).alias("bucket"))
        .agg(F.min("ingestion_timestamp").alias("first_ts"), F.max("ingestion_timestamp").alias("last_ts"))
    )
    w = Window.partitionBy("id").orderBy("bucket")
    steps = buckets.select("id", F.lag("last_ts").over(w).alias("gap_start"), F.col("first_ts").alias("gap_end"))
    hours = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(3_600_000_000.0)
    return (steps.filter(F.col("gap_start").isNotNull())
            .select("id", "gap_start", "gap_end", hours.alias("gap_hours"))
            .filter(F.col("gap_hours") > F.lit(float(min_gap_hours))))


def rank_changes(history: DataFrame, min_move: int = 2) -> DataFrame:
    """Assets whose rank moved by more than ``min_move`` places within a UTC
    day, from the day's first snapshot to its last (rows with a rank only).
    One aggregation: ``min``/``max`` over structs led by (time, source file)."""
    snap = F.struct(F.col("ingestion_timestamp").alias("ts"), F.col("source_file").alias("sf"),
                    F.col("rank").alias("r"))
    daily = (
        history.filter(F.col("id").isNotNull() & F.col("ingestion_timestamp").isNotNull()
                       & F.col("rank").isNotNull())
        .groupBy(F.col("id").alias("cod_id"), utc_date("ingestion_timestamp").alias(REFERENCE_DATE))
        .agg(F.min(snap).alias("first"), F.max(snap).alias("last"), F.count(F.lit(1)).alias("n_snapshots"))
    )
    return daily.select(
        "cod_id", REFERENCE_DATE,
        F.col("first.r").alias("first_rank"), F.col("last.r").alias("last_rank"),
        (F.col("last.r") - F.col("first.r")).alias("rank_move"), "n_snapshots",
    ).filter(F.abs(F.col("rank_move")) > F.lit(min_move))


def price_change_check(history: DataFrame, horizon_hours: float = 24.0, tolerance_pct: float = 1.0,
                       bucket_hours: float = 1.0) -> DataFrame:
    """Reported 24-hour change against the change computed from the history.

    For every snapshot with an id, a time and a price, the reference is the
    asset's latest snapshot with a positive price at or before
    ``horizon_hours`` earlier (ties on time to the greatest source file).
    Snapshots with a reference give one row: the two prices and times, the
    computed change in percent, the reported ``change_percent24_hr``, their
    difference and whether it is within ``tolerance_pct`` points.
    """
    def valid(c: str):
        return F.col(c).isNotNull() & ~F.isnan(F.col(c))

    probes = history.filter(F.col("id").isNotNull() & F.col("ingestion_timestamp").isNotNull()
                            & valid("price_usd")).select(
        "id", "ingestion_timestamp", "source_file", "price_usd", "change_percent24_hr")
    refs = history.filter(F.col("id").isNotNull() & F.col("ingestion_timestamp").isNotNull()
                          & valid("price_usd") & (F.col("price_usd") > 0)).select(
        "id", F.col("ingestion_timestamp").alias("ref_ts"), F.col("source_file").alias("ref_sf"),
        F.col("price_usd").alias("ref_price"))
    horizon_us = int(round(horizon_hours * 3_600_000_000))
    matched = asof_latest(
        probes, refs, key="id",
        probe_time_us=F.unix_micros("ingestion_timestamp") - F.lit(horizon_us),
        ref_time="ref_ts", ref_order=["ref_sf"], ref_values=["ref_price"],
        bucket_us=int(round(bucket_hours * 3_600_000_000)),
    ).filter(F.col("ref").isNotNull())
    computed = (F.col("price_usd") / F.col("ref.ref_price") - F.lit(1.0)) * F.lit(100.0)
    return matched.select(
        F.col("id").alias("cod_id"),
        F.col("ingestion_timestamp").alias("dt_hr_ingestao"),
        F.col("source_file").alias("arquivo_ref"),
        F.col("price_usd").alias("preco_usd"),
        F.col("ref.ref_ts").alias("ref_dt_hr_ingestao"),
        F.col("ref.ref_price").alias("ref_preco_usd"),
        computed.alias("computed_change_pct"),
        F.col("change_percent24_hr").alias("percent_mudanca_24hrs"),
    ).withColumn("diff_pct", F.col("percent_mudanca_24hrs") - F.col("computed_change_pct")).withColumn(
        "consistent", F.coalesce(F.abs(F.col("diff_pct")) <= F.lit(tolerance_pct), F.lit(False)))


# ------------------------------------------------------------ dashboard series


def _valid(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def _snapshot(value: str) -> Column:
    """A snapshot ordered by time, then source file, then the value."""
    return F.struct(F.col("ingestion_timestamp").alias("ts"), F.col("source_file").alias("sf"),
                    F.col(value).alias("v"))


def hourly_price_ohlc(history: DataFrame) -> DataFrame:
    """Hourly price candles per asset: open, high, low and close price and the
    number of snapshots in each UTC hour.  One aggregation with map-side
    partial aggregation; open and close are the first and last snapshots by
    (time, source file)."""
    wall = utc_wall_clock("ingestion_timestamp")
    return (
        history.filter(F.col("id").isNotNull() & F.col("ingestion_timestamp").isNotNull() & _valid("price_usd"))
        .groupBy(F.col("id").alias("cod_id"), utc_date("ingestion_timestamp").alias(REFERENCE_DATE),
                 F.hour(wall).cast("int").alias("reference_hour"))
        .agg(F.min(_snapshot("price_usd")).alias("first"), F.max(_snapshot("price_usd")).alias("last"),
             F.max("price_usd").alias("high_price"), F.min("price_usd").alias("low_price"),
             F.count(F.lit(1)).alias("n_snapshots"))
        .select("cod_id", REFERENCE_DATE, "reference_hour", F.col("first.v").alias("open_price"),
                "high_price", "low_price", F.col("last.v").alias("close_price"), "n_snapshots")
    )


def _daily_last(history: DataFrame, value: str, keep) -> DataFrame:
    """Each asset's last snapshot of each UTC day among rows where ``keep`` holds."""
    return (
        history.filter(F.col("id").isNotNull() & F.col("ingestion_timestamp").isNotNull() & keep)
        .groupBy(F.col("id").alias("cod_id"), utc_date("ingestion_timestamp").alias(REFERENCE_DATE))
        .agg(F.max(_snapshot(value)).alias("last"))
    )


def market_share_daily(history: DataFrame) -> DataFrame:
    """Each asset's share of the day's total market capitalisation, from its
    last snapshot of the UTC day with a positive market cap.  The per-day
    window runs over one row per asset and day."""
    last = _daily_last(history, "market_cap_usd", _valid("market_cap_usd") & (F.col("market_cap_usd") > 0))
    day = Window.partitionBy(REFERENCE_DATE)
    return last.select(
        REFERENCE_DATE, "cod_id", F.col("last.v").alias("cap_mercado_usd"),
        (F.col("last.v") / F.sum(F.col("last.v")).over(day)).alias("market_share"),
    )


def top_movers_daily(history: DataFrame, top: int = 5) -> DataFrame:
    """Per UTC day, the ``top`` assets with the largest rise and the ``top``
    with the largest fall of the 24-hour change, judged by each asset's last
    snapshot of the day with a change; ties go to the smaller id."""
    last = _daily_last(history, "change_percent24_hr", _valid("change_percent24_hr"))
    change = F.col("last.v")
    movers = last.select(
        REFERENCE_DATE, "cod_id", change.alias("percent_mudanca_24hrs"),
        F.when(change > 0, F.lit("UP")).when(change < 0, F.lit("DOWN")).alias("direction"),
    ).filter(F.col("direction").isNotNull())
    order = Window.partitionBy(REFERENCE_DATE, "direction").orderBy(
        F.abs(F.col("percent_mudanca_24hrs")).desc(), F.col("cod_id").asc())
    return (movers.withColumn("posicao", F.row_number().over(order))
            .filter(F.col("posicao") <= top)
            .select(REFERENCE_DATE, "direction", F.col("posicao").cast("int").alias("posicao"), "cod_id",
                    "percent_mudanca_24hrs"))


def refetch_requests(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Configured requests without an accepted response: never landed, or only rejected ones.

    A per-asset run asks for each of its keys once, any other run makes a single
    request.  A per-asset run without keys is listed with the reason ``no_keys``."""
    keys, single = F.array_distinct(kept_keys("asset_ids")), F.array(F.lit(None).cast("string"))
    no_keys = (F.col("profile") == PER_ASSET) & (F.size(keys) == 0)
    wanted = F.when((F.col("profile") == PER_ASSET) & ~no_keys, keys).otherwise(single)
    requests = runs.select("run_id", "profile", no_keys.alias("no_keys"), F.explode(wanted).alias("request_key"))
    answers = classify(responses, "run_id", "request_key").groupBy(
        F.col("run_id").alias("of_run"), F.col("request_key").alias("of_key")).agg(
        F.count(F.lit(1)).alias("n_responses"), F.bool_or(F.col("reason") == J.OK).alias("accepted"))
    same = (F.col("run_id") == F.col("of_run")) & F.col("request_key").eqNullSafe(F.col("of_key")) & ~F.col("no_keys")
    missing = requests.join(answers, same, "left").where("NOT coalesce(accepted, false)")
    reason = F.when(F.col("no_keys"), "no_keys").when(F.col("n_responses") > 0, "rejected").otherwise("never_landed")
    return missing.select("run_id", "profile", "request_key", F.coalesce("n_responses", F.lit(0)).alias("n_attempts"),
                          reason.alias("reason"))
