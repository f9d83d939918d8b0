"""Hand-written rows covering the model rules and their boundaries.

All rows are made up for the test: a handful of junctions, route links and
observations chosen to hit every rule (duplicate keys, namesakes, bounds,
NULLs, malformed stamps)."""

from __future__ import annotations

import pytest

from roadflow.operators import kpis as K
from roadflow.operators import quality as Q
from roadflow.operators.frame import apply_filters
from roadflow.plans.star import star_from_raw
from roadflow.schemas import JUNCTIONS, ROUTES, TRIPS_RAW
from roadflow.operators import frame as FR
from roadflow.operators import dimensions as D
from tests.compare import assert_same_rows, spark_rows

JUNCTION_ROWS = [
    (1, 315000.0, 234000.0, "Alpha"),
    (2, 315100.5, 234100.0, "Bravo"),
    (3, None, 234200.0, "Charlie"),
    (4, 315300.0, 234300.0, None),
    (5, 315400.0, 234400.0, "Alpha"),
    (None, 1.0, 1.0, "Ghost"),
]

ROUTE_ROWS = [
    (1, 1, 1, 1, 2, "POINT(0 0)"),
    (1, 1, 1, 1, 2, "POINT(0 0)"),
    (1, 1, 2, 2, 1, None),
    (1, 2, 3, 2, 3, "string"),
    (2, 1, 4, 3, 4, "POINT(1 1)"),
    (2, 1, 4, 3, 4, "POINT(2 2)"),
    (3, 1, 9, 4, 99, "POINT(3 3)"),
    (None, 1, 1, 1, 2, "POINT(4 4)"),
]

TRIP_ROWS = [
    ("20151119-0608", 1, 1, 1, 100.0, 100.0, 1, 2),
    ("20151119-0608", 1, 1, 1, 300.0, 400.0, 5, 2),
    ("20151119-0608", 1, 1, 1, 301.0, -5.0, 1, 2),
    ("20151119-0700", 1, 1, 2, 600.0, 600.0, 2, 1),
    ("20151119-0700", 1, 1, 2, 601.0, 601.0, 2, 1),
    ("20151119-0700", 1, 1, 2, -1.0, 0.0, 2, 1),
    ("20151119-0700", 1, 1, 2, None, 5.0, 2, 1),
    ("20151120-2059", 2, 1, 4, 50.0, 70.0, 3, 4),
    ("20151120-2100", 7, 1, 1, 0.0, 0.0, 98, 1),
    ("bad", 1, 1, 1, 10.0, 10.0, 1, 2),
    (None, 1, 1, 1, 10.0, 10.0, 1, 2),
]

FACT = [
    ("2015-11-19", "06:08:00", 1, 2, 200.0, 300.0, 100.0, 500.0, "Short Trip", "Alpha", "Bravo"),
    ("2015-11-19", "06:08:00", 1, 1, 301.0, 301.0, 301.0, None, "Long Trip", "Alpha", "Bravo"),
    ("2015-11-19", "07:00:00", 1, 1, 600.0, 600.0, 600.0, 600.0, "Long Trip", "Bravo", "Alpha"),
    ("2015-11-20", "20:59:00", 2, 2, 50.0, 50.0, 50.0, 140.0, "Short Trip", "Charlie", None),
    ("2015-11-20", "21:00:00", 7, 1, 0.0, 0.0, 0.0, 0.0, "Short Trip", None, "Alpha"),
    (None, None, 1, 1, 10.0, 10.0, 10.0, 10.0, "Short Trip", "Alpha", "Bravo"),
]


@pytest.fixture(scope="module")
def models(spark):
    trips = spark.createDataFrame(TRIP_ROWS, TRIPS_RAW)
    routes = spark.createDataFrame(ROUTE_ROWS, ROUTES)
    junctions = spark.createDataFrame(JUNCTION_ROWS, JUNCTIONS)
    return star_from_raw(trips, routes, junctions)


def test_model_row_counts(models):
    assert models.stg_trips.count() == 10
    assert models.dim_routes.count() == 6
    assert models.dim_junctions.count() == 5
    assert models.dim_time.count() == 5


def test_fact_rows(models):
    assert_same_rows(spark_rows(models.fact), FACT)


def test_full_location_text(models):
    got = {r.junction_id: r.full_location for r in models.dim_junctions.collect()}
    assert got == {
        1: "Alpha, 315000, 234000",
        2: "Bravo, 315100.5, 234100",
        3: "Unknown Location",
        4: None,
        5: "Alpha, 315400, 234400",
    }


def test_direction_names(models):
    names = {(r.route, r.direction): r.direction_name for r in models.dim_routes.collect()}
    assert names[(1, 1)] == "North" and names[(1, 2)] == "South" and names[(1, 3)] == "East"
    assert names[(2, 4)] == "West" and names[(3, 9)] == "Unknown"


def _frames(models):
    attrs = D.route_attributes(models.dim_routes)
    return FR.analysis_frame(models.fact, attrs), FR.compact_frame(models.fact, attrs)


def test_frame_rows_and_default_hours(models):
    frame, compact = _frames(models)
    assert frame.count() == 11
    assert apply_filters(frame).count() == 10
    assert compact.agg({"copies": "sum"}).first()[0] == 11


def test_kpis_with_and_without_fan_out(models):
    frame, compact = _frames(models)
    for sel in (apply_filters(frame), apply_filters(compact)):
        row = K.kpis(sel).first()
        assert row.total_trips == 10
        assert round(row.average_travel_time, 1) == 335.3
        assert (row.peak_hour, row.busiest_route) == (6, 1)
    plain = apply_filters(FR.compact_frame(models.fact, None))
    row = K.kpis(plain).first()
    assert (row.total_trips, row.average_travel_time, row.peak_hour, row.busiest_route) == (4, 287.75, 6, 1)


def test_empty_selection_kpis(models):
    frame, compact = _frames(models)
    row = K.kpis(apply_filters(compact, hour_lo=23, hour_hi=1)).first()
    assert (row.total_trips, row.average_travel_time, row.peak_hour, row.busiest_route) == (0, None, None, None)
    labels = K.kpi_labels(K.kpis(apply_filters(compact))).first()
    assert (labels.total_trips_label, labels.average_label, labels.peak_hour_label,
            labels.busiest_route_label) == ("10", "335.3 sec", "6:00", "Route 1")


def test_quality_failures(models):
    report = Q.quality_report(models.trips_raw, models.routes, models.junctions)
    failing = {(r.table_name, r.column_name, r.check_name): (r.failures, r.status)
               for r in report.collect() if r.failures}
    assert failing == {
        ("trips_raw", "timestamp", "not_null"): (1, "error"),
        ("trips_raw", "stt", "not_null"): (1, "error"),
        ("routes", "route", "not_null"): (1, "error"),
        ("routes", "wkt", "not_null"): (1, "error"),
        ("trips_raw", "tcs1", "relationships"): (1, "warn"),
        ("routes", "tcs2", "relationships"): (1, "warn"),
        ("routes", "wkt", "accepted_values"): (5, "warn"),
    }
    assert report.count() == 19


def test_results_do_not_depend_on_session_time_zone(spark, models):
    before = spark_rows(models.fact)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Dublin")
    try:
        trips = spark.createDataFrame([("20160327-0130", 1, 1, 1, 100.0, 1.0, 1, 2)], TRIPS_RAW)
        dims = D.dim_time(trips.withColumnRenamed("timestamp", "trip_timestamp")).first()
        assert (dims.date, dims.time) == ("2016-03-27", "01:30:00")
        assert spark_rows(models.fact) == before or sorted(spark_rows(models.fact), key=str) == sorted(before, key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
