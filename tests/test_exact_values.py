"""Values that keep all their digits: printed coordinates and filter-set means."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from roadflow.functions.values import coordinate_text
from roadflow.operators import filter_sets as FS


def test_coordinate_text_keeps_every_digit(spark):
    values = [715000.0, 730498.9, 234000.25, 315000.12345678901, 1e30, 12345678.5, 1e7, 1.5e-7, -0.001, -98765432.1,
              0.0, 100.0, 1.7976931348623157e308, 2.5e-300]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", coordinate_text("v").alias("t")).collect()
    for row in rows:
        plain = format(Decimal(repr(row.v)), "f")
        assert row.t == (plain.rstrip("0").rstrip(".") if "." in plain else plain)
    assert spark.range(1).select(coordinate_text(F.lit(None).cast("double")).alias("t")).first().t is None


def test_filter_set_means_are_not_cut(spark):
    times = [100 / 3, 200 / 3, 1 / 7]
    frame = spark.createDataFrame([(1, "Short Trip", "2031-05-01", 8, t, 1) for t in times],
                                  "route int, trip_type string, date string, hour int, avg_travel_time double, "
                                  "trip_count bigint").withColumn("date", F.col("date").cast("date"))
    sets = spark.createDataFrame([(1, None, None, 0, 23, "All", None)],
                                 "set_id bigint, start_date string, end_date string, hour_lo int, hour_hi int, "
                                 "trip_type string, route int")
    want = sum(times) / 3
    assert abs(FS.kpis_per_set(frame, sets).first().average_travel_time - want) < 1e-13
    assert abs(FS.slowest_routes_per_set(frame, sets).first().avg_travel_time - want) < 1e-13
