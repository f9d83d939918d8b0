"""Jobs on route links and road sections: speeds, journeys, changes, forecasts, congestion.

The ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import congestion as CG
from roadflow.operators import dimensions as D
from roadflow.operators import link_times as LT
from roadflow.operators import staging as ST
from roadflow.operators.forecast import forecast
from roadflow.plans.star import STG_ROUTES_SQL, STG_TRIPS_SQL
from roadflow.session import checkpoint_dir
from roadflow.sources import tables as T

CHANGE_DATE = "2031-05-16"
FORECAST_FROM = "2031-05-25"


def link_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, mean travel time and average speed of every route link."""
    return LT.link_speeds(ST.stg_trips(T.trips_raw(spark, tables_dir)), ST.stg_routes(T.routes(spark, tables_dir)))


def route_journey_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end time of every route and direction by hour of day."""
    return LT.journey_times(ST.stg_trips(T.trips_raw(spark, tables_dir)),
                            D.dim_routes(ST.stg_routes(T.routes(spark, tables_dir))))


def travel_time_before_after(spark: SparkSession, tables_dir: str, change_date: str = CHANGE_DATE) -> DataFrame:
    """How each route's travel times changed on a date, like compared with like."""
    return LT.before_and_after(ST.stg_trips(T.trips_raw(spark, tables_dir)), change_date)


def link_travel_time_forecast(spark: SparkSession, tables_dir: str, from_date: str = FORECAST_FROM) -> DataFrame:
    """Predicted beside observed travel times of every link, date and hour from ``from_date`` on."""
    return forecast(ST.stg_trips(T.trips_raw(spark, tables_dir)), from_date)


def congestion_episodes(spark: SparkSession, tables_dir: str, factor: float = 1.5, hold: int = 60) -> DataFrame:
    """When each road section was congested, from when to when."""
    return CG.dated(CG.episodes(ST.stg_trips(T.trips_raw(spark, tables_dir)), factor, hold))


def congestion_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Congestion episodes on adjoining sections that last at the same time."""
    checkpoint_dir(spark)
    return CG.spread(CG.episodes(ST.stg_trips(T.trips_raw(spark, tables_dir))).checkpoint())


OBSERVED_LINKS_SQL = f"""
SELECT *, try_strptime(trip_timestamp, '%Y%m%d-%H%M') AS moment, CAST(substr(trip_timestamp, 10, 2) AS INTEGER) AS hour
FROM ({STG_TRIPS_SQL})
WHERE regexp_full_match(trip_timestamp, '[0-9]{{8}}-[0-9]{{4}}') AND try_strptime(trip_timestamp, '%Y%m%d-%H%M') IS NOT NULL
  AND route IS NOT NULL AND link IS NOT NULL AND direction IS NOT NULL AND stt IS NOT NULL
"""

_NUMBER = r"-?[0-9]+(\.[0-9]+)?"
LINK_SPEEDS_SQL = rf"""
WITH lines AS (
  SELECT DISTINCT route, link, direction, wkt FROM ({STG_ROUTES_SQL})
  WHERE direction IS NOT NULL
    AND regexp_full_match(wkt, '\s*LINESTRING\s*\(\s*{_NUMBER}\s+{_NUMBER}\s*(,\s*{_NUMBER}\s+{_NUMBER}\s*)+\)\s*', 'i')),
points AS (SELECT *, CAST(regexp_extract_all(wkt, '{_NUMBER}') AS DOUBLE[]) AS c FROM lines),
lengths AS (
  SELECT route, link, direction, wkt, list_sum(list_transform(range(1, len(c) - 2, 2),
           lambda i: sqrt((c[i + 2] - c[i]) ** 2 + (c[i + 3] - c[i + 1]) ** 2))) AS length_m
  FROM points),
means AS (SELECT route, link, direction, avg(stt) AS mean_stt FROM ({STG_TRIPS_SQL}) GROUP BY ALL)
SELECT l.*, mean_stt, 3.6 * length_m / nullif(mean_stt, 0) AS speed_kmh
FROM lengths l LEFT JOIN means m ON m.route = l.route AND m.link = l.link AND m.direction = l.direction
"""

ROUTE_JOURNEY_TIMES_SQL = f"""
WITH links AS (SELECT DISTINCT route, link, direction FROM ({STG_ROUTES_SQL}) WHERE direction IS NOT NULL),
lengths AS (SELECT route, direction, count(*) AS links FROM links GROUP BY ALL),
times AS (SELECT route, link, direction, hour, avg(stt) AS link_time FROM ({OBSERVED_LINKS_SQL})
          SEMI JOIN links USING (route, link, direction) GROUP BY ALL)
SELECT route, direction, hour, links, count(*) AS observed_links,
       CASE WHEN count(*) = links THEN sum(link_time) END AS journey_time
FROM times JOIN lengths USING (route, direction) GROUP BY route, direction, hour, links
"""

TRAVEL_TIME_BEFORE_AFTER_SQL = f"""
WITH cells AS (
  SELECT route, link, direction, hour,
         count(*) FILTER (moment >= DATE '{CHANGE_DATE}') AS n, avg(stt) FILTER (moment >= DATE '{CHANGE_DATE}') AS later,
         avg(stt) FILTER (moment < DATE '{CHANGE_DATE}') AS earlier
  FROM ({OBSERVED_LINKS_SQL}) GROUP BY ALL)
SELECT route, count(*) AS cells, CAST(sum(n) AS BIGINT) AS after_rows, sum(earlier * n) / sum(n) AS before_stt,
       sum(later * n) / sum(n) AS after_stt, sum(later * n) / nullif(sum(earlier * n), 0) AS change_ratio
FROM cells WHERE later IS NOT NULL AND earlier IS NOT NULL GROUP BY route
"""
