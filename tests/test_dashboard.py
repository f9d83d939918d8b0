"""Dashboard jobs against their SQL statements, on the test tables."""

from __future__ import annotations

import pytest

from roadflow.plans import dashboard as D
from roadflow.plans.star import star
from tests.compare import check_against_sql

CASES = [
    (D.build_analysis_frame, D.ANALYSIS_FRAME_SQL),
    (D.filtered_selection, D.FILTERED_SELECTION_SQL),
    (D.dashboard_kpis, D.DASHBOARD_KPIS_SQL),
    (D.kpis_without_fan_out, D.KPIS_WITHOUT_FAN_OUT_SQL),
    (D.weighted_kpis, D.WEIGHTED_KPIS_SQL),
    (D.filter_options, D.FILTER_OPTIONS_SQL),
    (D.date_bounds, D.DATE_BOUNDS_SQL),
    (D.hourly_travel_time, D.HOURLY_TRAVEL_TIME_SQL),
    (D.hourly_volume, D.HOURLY_VOLUME_SQL),
    (D.peak_hour_by_route, D.PEAK_HOUR_BY_ROUTE_SQL),
    (D.weekday_volume, D.WEEKDAY_VOLUME_SQL),
    (D.travel_time_histogram, D.TRAVEL_TIME_HISTOGRAM_SQL),
    (D.junction_pair_counts, D.JUNCTION_PAIR_COUNTS_SQL),
    (D.top_junction_pairs, D.TOP_JUNCTION_PAIRS_SQL),
    (D.top_start_junctions, D.TOP_START_JUNCTIONS_SQL),
    (D.top_end_junctions, D.TOP_END_JUNCTIONS_SQL),
    (D.route_stats, D.ROUTE_STATS_SQL),
    (D.slowest_routes, D.SLOWEST_ROUTES_SQL),
    (D.top_routes, D.TOP_ROUTES_SQL),
    (D.daily_top_routes, D.DAILY_TOP_ROUTES_SQL),
    (D.daily_route_trend, D.DAILY_ROUTE_TREND_SQL),
    (D.preview_rows, D.PREVIEW_ROWS_SQL),
    (D.default_routes, D.DEFAULT_ROUTES_SQL),
    (D.daily_travel_time_for_routes, D.DAILY_TRAVEL_TIME_FOR_ROUTES_SQL),
    (D.route_volume, D.ROUTE_VOLUME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_mid, job, sql):
    check_against_sql(job(spark, sf_mid), sf_mid, sql, rel=1e-9)


@pytest.mark.parametrize("query", ["filtered_selection", "build_analysis_frame"])
def test_a_row_is_worked_out_before_it_is_copied_for_each_link(spark, sf_small, query):
    assert "Generate inline" in getattr(D, query)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", ["build_analysis_frame", "filtered_selection", "dashboard_kpis"])
def test_dates_known_to_be_there_are_not_tested_for_each_observation(spark, sf_small, query):
    plan = getattr(D, query)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "RLIKE(timestamp" in plan and "isnotnull(concat(" not in plan


@pytest.mark.parametrize("check_sizes", [True, False], ids=["broadcast", "shuffled"])
def test_every_row_of_the_dated_fact_has_a_date_and_time(spark, sf_small, check_sizes):
    rows = star(spark, sf_small, check_sizes).dated_fact.select("date", "time").distinct().collect()
    assert rows and all(row.date and row.time for row in rows)
