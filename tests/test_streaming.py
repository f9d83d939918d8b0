"""Streaming jobs: the final state equals the batch result, and a restart
resumes without loss or double counting."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roadflow.operators import incremental as INC
from roadflow.plans import checks as K
from roadflow.plans import dashboard as D
from roadflow.plans import landing as L
from roadflow.plans import star as S
from roadflow.sources import tables as T
from roadflow.streaming import delays as SD
from roadflow.streaming import fact as SF
from roadflow.streaming import landing as SL
from roadflow.streaming import quality as SQ
from tests.compare import assert_same_rows, check_against_sql, spark_rows


def _split_feed(spark, df, folder, parts):
    """Write ``df`` as ``parts`` parquet files in arrival order (a test feed)."""
    ordered = df.withColumn("_pos", F.monotonically_increasing_id())
    bounds = ordered.approxQuantile("_pos", [i / parts for i in range(1, parts)], 0.0)
    edges = [float("-inf"), *bounds, float("inf")]
    for i in range(parts):
        piece = ordered.where((F.col("_pos") > edges[i]) & (F.col("_pos") <= edges[i + 1])).drop("_pos")
        piece.coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))
    return sorted(os.path.join(folder, f"part-{i:03d}") for i in range(parts))


def _stage(src_parts, dest, upto, name):
    import glob
    import shutil

    os.makedirs(dest, exist_ok=True)
    for i, part in enumerate(src_parts[:upto]):
        for f in glob.glob(os.path.join(part, "*.parquet")):
            folder = os.path.join(dest, f"{name}.parquet")
            os.makedirs(folder, exist_ok=True)
            target = os.path.join(folder, f"{i:03d}.parquet")
            if not os.path.exists(target):
                shutil.copy(f, target)


def test_streaming_fact_with_restart(spark, sf_small, scratch):
    trips = T.trips_raw(spark, sf_small)
    parts = _split_feed(spark, trips, scratch + "/feed-trips", 4)
    source = scratch + "/stream-src"
    work = scratch + "/stream-fact"
    routes, junctions = T.routes(spark, sf_small), T.junctions(spark, sf_small)
    _stage(parts, source, 2, "trips_raw")
    SF.run_fact_stream(SF.trips_stream(spark, source), routes, junctions, work + "/state", work + "/ckpt",
                       kpi_location=work + "/kpis")
    _stage(parts, source, 4, "trips_raw")
    SF.run_fact_stream(SF.trips_stream(spark, source), routes, junctions, work + "/state", work + "/ckpt",
                       kpi_location=work + "/kpis")
    got = spark_rows(SF.current_fact(spark, work + "/state"))
    assert_same_rows(got, spark_rows(S.star(spark, sf_small).fact), rel=1e-9)
    from roadflow.sources import storage
    kpis = spark_rows(storage.read_current(spark, work + "/kpis"))
    assert_same_rows(kpis, spark_rows(D.dashboard_kpis(spark, sf_small)), rel=1e-9)


@pytest.mark.parametrize("module, query, table", [
    (SF, "streaming_fact_trips", "trips_raw"),
    (SF, "streaming_dashboard_kpis", "trips_raw"),
    (SQ, "streaming_quality_counts", "trips_raw"),
    (SD, "streaming_link_delays", "trip_arrivals"),
    (SL, "streaming_landing_clean", "landing_lines"),
])
def test_many_small_files_are_caught_up_with_in_one_batch(spark, sf_small, scratch, monkeypatch, module, query, table):
    source, work = f"{scratch}/small-files-{query}", f"{scratch}/few-batches-{query}"
    for name in {"trips_raw", "routes", "junctions", table}:
        T.read_table(spark, sf_small, name).repartition(5 if name == table else 1).write.parquet(f"{source}/{name}.parquet")
    monkeypatch.setattr(module, "scratch_path", lambda spark, label: work)
    got = spark_rows(getattr(module, query)(spark, source))
    assert_same_rows(got, spark_rows(getattr(module, query)(spark, sf_small)))
    assert [name for name in os.listdir(work + "/checkpoint/commits") if name.isdigit()] == ["0"]


def test_replayed_batch_is_not_merged_twice(spark, sf_small, scratch):
    work = scratch + "/replay"
    merger = SF.FactMerger(T.routes(spark, sf_small), T.junctions(spark, sf_small), work + "/state")
    trips = T.trips_raw(spark, sf_small)
    merger(trips, 0)
    merger(trips, 0)
    got = spark_rows(SF.current_fact(spark, work + "/state"))
    assert_same_rows(got, spark_rows(S.star(spark, sf_small).fact), rel=1e-9)


def test_streaming_quality_counts(spark, sf_small):
    got = spark_rows(SQ.streaming_quality_counts(spark, sf_small))
    want = [r for r in spark_rows(K.quality_report(spark, sf_small)) if r[0] == "trips_raw"]
    assert_same_rows(got, want)


def test_streaming_landing_headers_after_data(spark, odd_dir, scratch):
    lines = T.landing_lines(spark, odd_dir)
    # Deliver every file's data lines first and the header lines in a later batch.
    data = lines.where("line_no >= 2")
    heads = lines.where("line_no = 1")
    feed = scratch + "/feed-lines"
    data.coalesce(1).write.parquet(feed + "/a")
    heads.coalesce(1).write.parquet(feed + "/b")
    source = scratch + "/lines-src"
    _stage([feed + "/a", feed + "/b"], source, 2, "landing_lines")
    cleaner = SL.run_landing_stream(SL.lines_stream(spark, source), scratch + "/lines-out", scratch + "/lines-ckpt")
    assert_same_rows(spark_rows(cleaner.kept(spark)), spark_rows(L.clean(lines).kept))
    assert_same_rows(spark_rows(cleaner.rejected(spark)), spark_rows(L.clean(lines).rejected))


def test_incremental_merge_equals_rebuild(spark, sf_small, scratch):
    from roadflow.plans.incremental import merge_observations

    trips = T.trips_raw(spark, sf_small).withColumn("_h", F.xxhash64("timestamp", "route", "stt"))
    first, second = trips.where("_h >= 0").drop("_h"), trips.where("_h < 0").drop("_h")
    location = scratch + "/merge-state"
    merge_observations(spark, sf_small, first, location, batch_id=0)
    merged = merge_observations(spark, sf_small, second, location, batch_id=1)
    assert_same_rows(spark_rows(merged), spark_rows(S.star(spark, sf_small).fact), rel=1e-9)


def _state_rows(spark, *rows):
    """Made-up partial states: (route, trips, travel time of each)."""
    return spark.createDataFrame(
        [(None, None, route, "Short Trip", "a", "b", n, n * stt, stt, stt, None) for route, n, stt in rows],
        INC.STATE_SCHEMA)


def test_merge_stopped_inside_its_write_loses_and_doubles_nothing(spark, scratch):
    location = scratch + "/stopped"
    INC.merge_into_store(_state_rows(spark, (1, 2, 10.0), (2, 1, 5.0)), location, 0)
    new = _state_rows(spark, (1, 1, 40.0), (3, 4, 7.0)).repartition(2, "route")
    failing = new.withColumn("trip_count", F.when(F.col("route") == 3, F.raise_error(F.lit("stopped")).cast("bigint"))
                             .otherwise(F.col("trip_count")))
    with pytest.raises(Exception, match="stopped"):
        INC.merge_into_store(failing, location, 1)
    assert os.listdir(location + "/run-0-1-1") == []
    before = {r.route: r.trip_count for r in INC.read_store(spark, location).collect()}
    assert before == {1: 2, 2: 1}
    assert INC.merge_into_store(new, location, 1)
    assert not INC.merge_into_store(new, location, 1)
    fact = INC.state_to_fact(INC.read_store(spark, location)).collect()
    assert {r.route: (r.trip_count, r.avg_travel_time) for r in fact} == {1: (3, 20.0), 2: (1, 5.0), 3: (4, 7.0)}


def test_many_batches_are_folded_into_few_runs(spark, scratch):
    location = scratch + "/folded"
    batches = INC.FOLD * 2 + 1
    for batch in range(batches):
        INC.merge_into_store(_state_rows(spark, (1, 1, float(batch))), location, batch)
    assert not INC.merge_into_store(_state_rows(spark, (1, 1, 0.0)), location, 3)
    assert [run[:3] for run in INC.current_runs(spark, location)] == [
        (1, INC.FOLD, 2 * INC.FOLD - 1), (1, 0, INC.FOLD - 1), (0, 2 * INC.FOLD, 2 * INC.FOLD)]
    [row] = INC.read_store(spark, location).collect()
    assert (row.trip_count, row.stt_sum, row.max_travel_time) == (batches, sum(range(batches)), batches - 1)


def test_link_delays_do_not_depend_on_batches_or_restarts(spark, sf_small, scratch):
    check_against_sql(SD.streaming_link_delays(spark, sf_small), sf_small, SD.LINK_DELAYS_SQL)
    parts = _split_feed(spark, T.trip_arrivals(spark, sf_small), scratch + "/feed-arrivals", 10)
    source, location = scratch + "/arrivals-src", scratch + "/stream-delays"
    for upto in (3, 10):
        _stage(parts, source, upto, "trip_arrivals")
        SD.run_delay_stream(SD.arrivals_stream(spark, source), T.trips_raw(spark, sf_small), location)
    check_against_sql(SD.current_delays(spark, location), sf_small, SD.LINK_DELAYS_SQL)
    assert len(INC.current_runs(spark, location + "/delays")) == 3  # eight batches folded into one run, and two more


def test_link_delays_stopped_inside_a_batch(spark, sf_small, scratch, monkeypatch):
    source, location = scratch + "/stopped-src", scratch + "/stopped-delays"
    parts = _split_feed(spark, T.trip_arrivals(spark, sf_small), scratch + "/feed-stopped", 3)
    _stage(parts, source, 3, "trip_arrivals")

    def add_then_stop(partial, where, batch_id, layout):
        INC.merge_into_store(partial, where, batch_id, layout)
        if batch_id == 1:
            raise RuntimeError("stopped after the write, before the stream noted it")

    with monkeypatch.context() as patched:
        patched.setattr(SD, "merge_into_store", add_then_stop)
        with pytest.raises(Exception, match="stopped after the write"):
            SD.run_delay_stream(SD.arrivals_stream(spark, source), T.trips_raw(spark, sf_small), location)
    SD.run_delay_stream(SD.arrivals_stream(spark, source), T.trips_raw(spark, sf_small), location)
    check_against_sql(SD.current_delays(spark, location), sf_small, SD.LINK_DELAYS_SQL)
