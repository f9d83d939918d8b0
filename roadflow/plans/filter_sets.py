"""Batch jobs over the saved dashboard filter sets.

The ``*_SQL`` constants state the same results in plain SQL, joining every
set to the frame directly (see ``tests/``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import filter_sets as FS
from roadflow.plans.dashboard import FRAME_CTES_SQL, frame
from roadflow.sources import tables as T


def kpis_per_filter_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four headline figures for every saved filter set."""
    return FS.kpis_per_set(frame(spark, tables_dir, compact=True), T.filter_sets(spark, tables_dir))


def slowest_routes_per_filter_set(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k slowest routes of every saved filter set's selection."""
    return FS.slowest_routes_per_set(frame(spark, tables_dir, compact=True), T.filter_sets(spark, tables_dir), k)


_SETS_CTES_SQL = "WITH " + FRAME_CTES_SQL + """,
fs AS (
  SELECT set_id, coalesce(try_cast(start_date AS DATE), (SELECT min(date) FROM analysis_frame)) AS s,
         coalesce(try_cast(end_date AS DATE), (SELECT max(date) FROM analysis_frame)) AS e,
         hour_lo, hour_hi, trip_type, route
  FROM filter_sets),
set_rows AS (
  SELECT fs.set_id, f.* FROM fs JOIN analysis_frame f
    ON f.date BETWEEN fs.s AND fs.e AND f.hour BETWEEN fs.hour_lo AND fs.hour_hi
   AND (fs.trip_type = 'All' OR f.trip_type = fs.trip_type)
   AND (fs.route IS NULL OR f.route = fs.route)),
per_route AS (
  SELECT set_id, route, count(*) AS n, avg(avg_travel_time) AS avg_travel_time, sum(trip_count) AS trip_count
  FROM set_rows WHERE route IS NOT NULL GROUP BY set_id, route)
"""

KPIS_PER_FILTER_SET_SQL = _SETS_CTES_SQL + """
SELECT f.set_id, CAST(coalesce(t.n, 0) AS BIGINT) AS total_trips, t.a AS average_travel_time,
       CAST(p.hour AS INTEGER) AS peak_hour, CAST(b.route AS INTEGER) AS busiest_route
FROM filter_sets f
LEFT JOIN (SELECT set_id, count(*) AS n, avg(avg_travel_time) AS a FROM set_rows GROUP BY set_id) t
  ON t.set_id = f.set_id
LEFT JOIN (SELECT set_id, hour FROM (
             SELECT set_id, hour, row_number() OVER (PARTITION BY set_id ORDER BY sum(trip_count) DESC, hour) AS rn
             FROM set_rows GROUP BY set_id, hour) WHERE rn = 1) p ON p.set_id = f.set_id
LEFT JOIN (SELECT set_id, route FROM (
             SELECT set_id, route, row_number() OVER (PARTITION BY set_id ORDER BY n DESC, route) AS rn
             FROM per_route) WHERE rn = 1) b ON b.set_id = f.set_id
"""

SLOWEST_ROUTES_PER_FILTER_SET_SQL = _SETS_CTES_SQL + """
SELECT set_id, CAST(rn AS INTEGER) AS rank, route, avg_travel_time, CAST(trip_count AS BIGINT) AS trip_count
FROM (SELECT *, row_number() OVER (PARTITION BY set_id ORDER BY avg_travel_time DESC, route) AS rn FROM per_route)
WHERE rn <= 10
"""
