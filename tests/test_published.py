"""The dashboard from published tables, and travel-time profiles."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadflow.plans import dashboard as D
from roadflow.plans import network as N
from roadflow.plans import published as P
from roadflow.sources import storage
from tests.compare import check_against_sql


def test_results_come_from_the_published_tables(spark, sf_small, scratch):
    root = scratch + "/published"
    found = P.dashboard_from_published_tables(spark, sf_small, root=root)
    assert not [path for path in P.published_selection(spark, root).inputFiles() if "trips_raw" in path]
    cells = {(r.result_name, r.row_key, r.column_name): r.text if r.number is None else r.number for r in found.collect()}
    assert {name for name, _, _ in cells} == set(P.RESULTS)
    assert {int(key): value for (name, key, _), value in cells.items() if name == "hourly_volume"} == {
        r.hour: r.trip_count for r in D.hourly_volume(spark, sf_small).collect()}
    for row in D.top_junction_pairs(spark, sf_small).collect():
        assert cells["top_junction_pairs", str(row["rank"]), "junction_start"] == row.junction_start
        assert cells["top_junction_pairs", str(row["rank"]), "rows"] == row.rows
    assert cells["dashboard_kpis", "", "total_trips"] == D.dashboard_kpis(spark, sf_small).first().total_trips


def test_a_refresh_stores_every_result(spark, sf_small, scratch):
    root = scratch + "/refreshed"
    counts = {r.result_name: r.row_count for r in D.dashboard_refresh(spark, sf_small, root=root, route=46).collect()}
    stored = {name: storage.read_current(spark, storage.table_location(spark, f"refresh_{name}", root))
              for name in counts if name != "export"}
    assert len(stored) == 12 and all(counts[name] == result.count() for name, result in stored.items())
    for name, single in (("kpis", D.dashboard_kpis), ("hourly_volume", D.hourly_volume), ("slowest_routes", D.slowest_routes)):
        assert sorted(map(str, stored[name].collect())) == sorted(map(str, single(spark, sf_small, route=46).collect()))


def test_link_profile_matches_sql(spark, odd_dir):
    check_against_sql(N.route_link_travel_time_profile(spark, odd_dir), odd_dir, N.ROUTE_LINK_TRAVEL_TIME_PROFILE_SQL)


def test_refresh_exports_the_selection_in_parts(spark, sf_small, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        exported = D.dashboard_results(spark, sf_small, export_folder=str(tmp_path), route=46)["export"]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(exported.inputFiles()) > 1
    assert all(name.endswith(".csv.gz") for name in exported.inputFiles())
    wanted = D.selection(spark, sf_small, route=46)
    assert exported.count() == wanted.count() > 0
    assert exported.exceptAll(wanted).count() == 0


def test_rows_without_a_proper_time_are_left_out(spark, sf_small, scratch):
    root = scratch + "/foreign"
    P.publish_models(spark, sf_small, root)
    location = storage.table_location(spark, "fact_trips", root)
    fact = storage.read_current(spark, location).where("date IS NOT NULL").limit(3).checkpoint()
    storage.publish(fact.withColumn("time", F.explode(F.array(*map(F.lit, ["08:15:30", "8:15", "", "25:00:00"])))), location)
    found = P.published_selection(spark, root).select("time", "hour").distinct().collect()
    assert [tuple(r) for r in found] == [("08:15:30", 8)]
