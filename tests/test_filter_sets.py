"""Filter-set batch jobs against a direct join of every set to the frame."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadflow.operators import filter_sets as FS
from roadflow.plans import filter_sets as P
from roadflow.plans.dashboard import frame
from roadflow.sources import tables as T
from tests.compare import check_against_sql


def test_kpis_per_filter_set(spark, sf_mid):
    check_against_sql(P.kpis_per_filter_set(spark, sf_mid), sf_mid, P.KPIS_PER_FILTER_SET_SQL, rel=1e-9)


def test_slowest_routes_per_filter_set(spark, sf_mid):
    check_against_sql(P.slowest_routes_per_filter_set(spark, sf_mid), sf_mid,
                      P.SLOWEST_ROUTES_PER_FILTER_SET_SQL, rel=1e-9)


def test_kpis_per_filter_set_odd(spark, odd_dir):
    check_against_sql(P.kpis_per_filter_set(spark, odd_dir), odd_dir, P.KPIS_PER_FILTER_SET_SQL, rel=1e-9)


def test_slowest_routes_per_filter_set_odd(spark, odd_dir):
    check_against_sql(P.slowest_routes_per_filter_set(spark, odd_dir), odd_dir, P.SLOWEST_ROUTES_PER_FILTER_SET_SQL, rel=1e-9)


def test_a_stray_date_adds_one_day_and_equal_selections_are_looked_up_once(spark, sf_small):
    rows = frame(spark, sf_small, compact=True).where("route < 5").checkpoint()
    days = rows.select("date").distinct().count()
    stray = rows.limit(1).withColumn("date", F.lit("0001-01-01").cast("date"))
    sets = T.filter_sets(spark, sf_small)
    numbers = FS.day_numbers(rows.unionByName(stray), sets)
    assert numbers.agg(F.max("day")).first()[0] == days + 1
    copies = sets.unionByName(sets.withColumn("set_id", -F.col("set_id") - 1))
    bounds = FS.set_bounds(copies, numbers)
    assert bounds.count() == 2 * FS.set_bounds(sets, numbers).count() > 0
    assert bounds.select(*FS.SELECTION).distinct().count() == FS.set_bounds(sets, numbers).select(*FS.SELECTION).distinct().count()
    found = {r.set_id: r[1:] for r in FS.kpis_per_set(rows, copies).collect()}
    assert len(found) == copies.count() and all(found[i] == found[-i - 1] for i in found)
