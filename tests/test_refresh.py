"""Model building, the full refresh, partitioned publish and CSV export."""

from __future__ import annotations

from roadflow.plans import dashboard as D
from roadflow.plans import refresh as R
from roadflow.plans import star as S
from roadflow.sources import storage
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows


def test_transform_models_counts_match_sql(spark, odd_dir, scratch):
    got = dict(spark_rows(R.transform_models(spark, odd_dir, root=scratch + "/transform")))
    con = duck(odd_dir)
    for name, sql in [("stg_trips_raw", S.STG_TRIPS_SQL), ("stg_routes", S.STG_ROUTES_SQL),
                      ("stg_junctions", S.STG_JUNCTIONS_SQL), ("dim_routes", S.DIM_ROUTES_SQL),
                      ("dim_junctions", S.DIM_JUNCTIONS_SQL), ("dim_time", S.DIM_TIME_SQL),
                      ("fact_trips", S.FACT_TRIPS_SQL)]:
        assert got[name] == len(duck_rows(con, sql)), name


def test_transform_models_rerun_gives_same_fact(spark, sf_small, scratch):
    root = scratch + "/rerun-models"
    R.transform_models(spark, sf_small, root=root)
    first = spark_rows(storage.read_current(spark, storage.table_location(spark, "fact_trips", root)))
    R.transform_models(spark, sf_small, root=root)
    second = spark_rows(storage.read_current(spark, storage.table_location(spark, "fact_trips", root)))
    assert_same_rows(first, second)


def test_full_refresh_twice_and_after_a_stop(spark, odd_dir, scratch):
    root = scratch + "/refresh"
    first = sorted(spark_rows(R.full_refresh(spark, odd_dir, root=root)))
    statuses = {name: status for name, _, status in first}
    assert sorted(statuses.values()) == ["built"] * 7 + ["loaded"] * 3
    assert len(first) == 10

    class Stop(Exception):
        pass

    def stop_at_dim_time(step):
        if step == "model:dim_time":
            raise Stop(step)

    try:
        R.full_refresh(spark, odd_dir, root=root, on_step=stop_at_dim_time)
    except Stop:
        pass
    again = sorted(spark_rows(R.full_refresh(spark, odd_dir, root=root)))
    assert again == first


def test_publish_partitioned_fact_round_trip(spark, sf_small, scratch):
    back = R.publish_partitioned_fact(spark, sf_small, root=scratch + "/partitioned")
    assert [f.dataType.simpleString() for f in back.schema.fields][:2] == ["string", "string"]
    assert_same_rows(spark_rows(back), spark_rows(S.star(spark, sf_small).fact))


def test_export_round_trip(spark, sf_small, scratch):
    back = D.export_selection_csv(spark, sf_small, as_of="2031-06-01", folder=scratch + "/exports")
    assert_same_rows(spark_rows(back), spark_rows(D.selection(spark, sf_small)))


def test_export_of_no_rows_has_a_header(spark, sf_small, scratch):
    back = D.export_selection_csv(spark, sf_small, as_of="2031-06-01", folder=scratch + "/export-none", hour_lo=9, hour_hi=8)
    [name] = back.inputFiles()
    assert [r.value for r in spark.read.text(name).collect()] == [",".join(back.columns)]
    assert back.isEmpty()
