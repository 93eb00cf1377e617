"""Physical plans: partial top-1 before the shuffle, no shuffle in plain views,
filters and column pruning in the scan, no Python in the hot path."""

import pytest

from snaplake.plans import history, quality, responses


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df):
    df.collect()  # adaptive plans settle after execution
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_is_a_partial_top1_around_one_shuffle(spark, tables):
    p = plan(history.gold_latest(spark, tables))
    assert p.count("WindowGroupLimit") >= 2  # one partial before the exchange, one final after
    assert p.count("Exchange hashpartitioning") == 1


def test_plain_views_do_not_shuffle(spark, tables):
    for job in (history.history_view, history.history_view_bulk, history.history_time_grains):
        assert "Exchange" not in plan(job(spark, tables))


def test_filters_and_pruning_reach_the_scan(spark, tables):
    p = plan(history.asset_price_series(spark, tables))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,zorvane)]" in p
    q = plan(quality.quality_summary(spark, tables))
    schema = q[q.index("ReadSchema: "):].split("\n")[0]
    assert "supply" not in schema and "vwap24_hr" not in schema


@pytest.mark.parametrize("job", [
    history.gold_latest, history.daily_asset_series, quality.view_validation,
    responses.explode_records, responses.skip_failed_responses, responses.run_load_report,
    responses.flatten_nested, responses.coerce_double,
])
def test_no_python_in_the_plan(spark, tables, job):
    p = plan(job(spark, tables))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in p


def test_reports_aggregate_before_shuffling(spark, tables):
    p = plan(responses.response_status_report(spark, tables))
    assert "partial_count" in p


def test_snapshot_gaps_pre_aggregates_before_the_window(spark, tables):
    p = plan(history.snapshot_gaps(spark, tables))
    assert "partial_min" in p and "partial_max" in p
    # the window sits above the aggregation, so it orders buckets, not rows
    assert p.index("Window") < p.index("partial_min")


def test_asof_window_runs_per_key_and_bucket(spark, tables):
    p = plan(history.price_change_check(spark, tables))
    assert "partial_max" in p  # bucket-level reference rows are aggregated map-side
    assert "hashpartitioning(__k" in p and "__b" in p[p.index("hashpartitioning(__k"):][:80]
