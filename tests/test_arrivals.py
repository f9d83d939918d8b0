"""Lateness of arrival batches and last earlier readings, against SQL and small made-up deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.operators import arrivals as AR
from roadflow.plans import arrivals as A
from roadflow.sources import tables as T
from tests.compare import check_against_sql


def _delivery(spark, *rows):
    """Made-up deliveries: (batch, stamp, link, travel time)."""
    return spark.createDataFrame([(batch, stamp, 1, link, 1, stt, None, None, None) for batch, stamp, link, stt in rows],
                                 schemas.TRIP_ARRIVALS)


def test_lateness_equals_sql(spark, odd_dir, sf_mid):
    check_against_sql(A.late_observation_report(spark, odd_dir), odd_dir, A.LATE_OBSERVATION_REPORT_SQL)
    check_against_sql(A.late_observation_report(spark, sf_mid), sf_mid, A.LATE_OBSERVATION_REPORT_SQL)


def test_every_batch_is_reported(spark):
    found = AR.lateness(_delivery(
        spark, (1, "20310503-0000", 1, 1.0), (1, "20310503-0000", 1, 1.0), (1, "20310502-0001", 1, 1.0),
        (1, "20310502-0000", 1, None), (2, "bad", 1, 1.0), (2, None, 1, 1.0), (3, "20310501-0100", 1, 1.0)))
    newest = {1: dt.datetime(2031, 5, 3), 2: None, 3: dt.datetime(2031, 5, 1, 1)}
    assert sorted(map(tuple, found.collect()), key=str) == [
        (1, newest[1], 0, 1), (1, newest[1], 1, 1), (2, None, None, 0), (3, newest[3], None, 0)]


def test_last_reading_equals_sql(spark, odd_dir, sf_mid):
    check_against_sql(A.arrivals_with_last_reading(spark, odd_dir), odd_dir, A.ARRIVALS_WITH_LAST_READING_SQL)
    check_against_sql(A.arrivals_with_last_reading(spark, sf_mid), sf_mid, A.ARRIVALS_WITH_LAST_READING_SQL)


def test_a_reading_is_carried_over_days_but_not_from_the_same_minute(spark):
    past = _delivery(spark, (0, "20310101-1200", 1, 10.0), (0, "20310101-1200", 1, 20.0), (0, "20310501-0800", 1, 99.0),
                     (0, "20310101-1300", 2, 5.0)).drop("batch_id")
    new = _delivery(spark, (1, "20310501-0800", 1, 30.0), (1, "20310501-0801", 1, 31.0), (1, "20310101-1200", 1, 32.0),
                    (1, "20310501-0800", 1, 700.0))
    got = {r.stt: (r.last_time, r.last_stt) for r in AR.with_last_reading(new, past).collect()}
    assert got == {30.0: (dt.datetime(2031, 1, 1, 12), 15.0), 31.0: (dt.datetime(2031, 5, 1, 8), 99.0), 32.0: (None, None)}


def test_empty_tables(spark, sf_small):
    none = T.trip_arrivals(spark, sf_small).where(F.lit(False))
    assert AR.lateness(none).count() == 0
    assert AR.with_last_reading(none, T.trips_raw(spark, sf_small)).count() == 0
