"""Link speeds, journeys, changes and forecasts against SQL, and the laws they keep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.functions.geometry import is_line, line_length
from roadflow.operators import link_times as LT
from roadflow.operators import staging as ST
from roadflow.operators.forecast import forecast
from roadflow.plans import links as L
from roadflow.sources import tables as T
from tests.compare import check_against_sql, duck, spark_rows


@pytest.mark.parametrize("job, sql", [
    (L.link_speeds, L.LINK_SPEEDS_SQL),
    (L.route_journey_times, L.ROUTE_JOURNEY_TIMES_SQL),
    (L.travel_time_before_after, L.TRAVEL_TIME_BEFORE_AFTER_SQL),
])
def test_jobs_equal_sql(spark, odd_dir, sf_mid, job, sql):
    check_against_sql(job(spark, odd_dir), odd_dir, sql)
    check_against_sql(job(spark, sf_mid), sf_mid, sql)


def test_lines_and_what_only_looks_like_one(spark):
    texts = {  # made-up geometry
        "LINESTRING(0 0, 3 4)": 5.0,
        "  linestring ( 0   0 ,\t3 4 , 3 -1.5 )\n": 10.5,
        "LINESTRING(0.1 0.7, 12.3 4.9, 5.5 -8.25)": None,
        "LINESTRING(" + ", ".join(f"{i} 0" for i in range(50_000)) + ")": 49_999.0,
    }
    bad = ["LINESTRING(1 2)", "LINESTRING(1 2, 3)", "LINESTRING(1 2 3, 4 5 6)", "LINESTRING(1e3 2, 3 4)", "LINESTRING()",
           "LINESTRING(1 2, 3 4", "LINESTRING(1. 2, 3 4)", "LINESTRING(1 2,, 3 4)", "POINT(1 2)", "MLINESTRING(1 2, 3 4)", "", None]
    rows = spark.createDataFrame([(t,) for t in [*texts, *bad]], "wkt string")
    found = {r.wkt: (r.ok, r.length) for r in rows.select("wkt", is_line("wkt").alias("ok"), line_length("wkt").alias("length")).collect()}
    for text, length in texts.items():
        assert found[text][0] and (length is None or found[text][1] == pytest.approx(length))
        inner = text[text.index("(") + 1:text.rindex(")")]
        back = f"LINESTRING({','.join(reversed(inner.split(',')))})"
        [(reverse,)] = spark.createDataFrame([(back,)], "wkt string").select(line_length("wkt")).collect()
        assert reverse == found[text][1]
    assert all(found[text] == (False, None) for text in bad)


def _observations(spark, *rows):
    """Made-up observations: (stamp, route, link, travel time), all northbound."""
    return ST.stg_trips(spark.createDataFrame(
        [(stamp, route, link, 1, float(stt), None, None, None) for stamp, route, link, stt in rows], schemas.TRIPS_RAW))


def test_traffic_that_only_moves_is_no_change(spark):
    rows = [("20310501-0800", 1, 1, 10)] * 5 + [("20310501-1200", 1, 2, 100)] + \
           [("20310520-0800", 1, 1, 10)] + [("20310520-1200", 1, 2, 100)] * 7 + [("20310520-1300", 1, 2, 500)]
    [row] = LT.before_and_after(_observations(spark, *rows), "2031-05-16").collect()
    assert (row.cells, row.after_rows, row.change_ratio) == (2, 8, 1.0)


def test_a_journey_needs_all_links(spark):
    links = spark.createDataFrame([(1, 1, 1), (1, 2, 1), (1, 2, 1), (1, 3, None)], "route int, link int, direction int")
    trips = _observations(spark, ("20310501-0800", 1, 1, 10), ("20310502-0830", 1, 1, 20), ("20310501-0801", 1, 2, 7),
                          ("20310501-0900", 1, 1, 5))
    got = {r.hour: (r.links, r.observed_links, r.journey_time) for r in LT.journey_times(trips, links).collect()}
    assert got == {8: (2, 2, 22.0), 9: (2, 1, None)}


def test_forecast_beats_the_link_mean(spark, sf_mid):
    rows = spark_rows(L.link_travel_time_forecast(spark, sf_mid))
    known = duck(sf_mid).execute(f"""
        WITH t AS ({L.OBSERVED_LINKS_SQL}), past AS (SELECT * FROM t WHERE moment < DATE '{L.FORECAST_FROM}')
        SELECT route, link, direction, CAST(moment AS DATE), hour, count(*), avg(stt),
               coalesce((SELECT avg(stt) FROM past p WHERE (p.route, p.link, p.direction) = (t.route, t.link, t.direction)),
                        (SELECT avg(stt) FROM past))
        FROM t WHERE moment >= DATE '{L.FORECAST_FROM}' GROUP BY ALL""").fetchall()
    assert sorted(r[:6] for r in rows) == sorted(r[:6] for r in known)
    error = sum(r[5] * abs(r[7] - r[6]) for r in rows)
    assert error <= 0.9 * sum(r[5] * abs(r[7] - r[6]) for r in known)


def test_later_travel_times_change_no_forecast(spark, sf_small):
    trips = T.trips_raw(spark, sf_small)
    later = F.col("timestamp") >= "20310525"
    changed = trips.withColumn("stt", F.when(later & (F.col("stt") > 0), 599.0).otherwise(F.col("stt")))

    def predicted(rows):
        found = forecast(ST.stg_trips(rows), "2031-05-25").where("observed_stt is not null")
        return {tuple(r)[:5]: r.predicted_stt for r in found.collect()}

    before, after = predicted(trips), predicted(changed)
    shared = before.keys() & after.keys()
    assert len(shared) > 1000 and all(before[key] == pytest.approx(after[key], rel=1e-12) for key in shared)


def test_forecast_without_a_past(spark):
    [row] = forecast(_observations(spark, ("20310601-0800", 1, 1, 10)), "2031-05-25").collect()
    assert row.predicted_stt == 300.0
    assert forecast(_observations(spark).limit(0), "2031-05-25").count() == 0
