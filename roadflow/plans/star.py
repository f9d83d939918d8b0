"""The star schema: staging views, three dimensions and the fact table.

``star(spark, tables_dir)`` builds every model lazily from the raw tables;
the ``build_*`` jobs publish one model each (views for staging, replaced
tables for the marts) and return it. The ``*_SQL`` constants state the same
models in plain SQL over the raw tables, as an independent check of the
DataFrame code (see ``tests/``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadflow import schemas
from roadflow.operators import dimensions as D
from roadflow.operators import fact as FT
from roadflow.operators import staging as ST
from roadflow.operators.sizing import all_at_most
from roadflow.sources import storage
from roadflow.sources import tables as T


@dataclass
class Star:
    """Every model of the star schema, as lazy DataFrames."""

    trips_raw: DataFrame
    routes: DataFrame
    junctions: DataFrame
    stg_trips: DataFrame
    stg_routes: DataFrame
    stg_junctions: DataFrame
    dim_routes: DataFrame
    dim_junctions: DataFrame
    dim_time: DataFrame
    fact: DataFrame
    dims_broadcast: bool = False

    @property
    def dated_fact(self) -> DataFrame:
        """The fact rows with a date, all that the analysis frame holds."""
        return FT.fact_trips(self.stg_trips, self.dim_routes, self.dim_junctions, self.dims_broadcast, dated=True)


def star_from_raw(trips_raw: DataFrame, routes: DataFrame, junctions: DataFrame, check_sizes: bool = True) -> Star:
    """Build the models from the three raw tables.

    With ``check_sizes``, one small job proves the route and junction lists
    hold at most ``BROADCAST_MAX_ROWS`` rows; every dimension derived from
    them is then no larger and is broadcast to the observation scan.
    """
    dims_broadcast = check_sizes and all_at_most([routes, junctions])
    stg_trips = ST.stg_trips(trips_raw)
    stg_routes = ST.stg_routes(routes)
    stg_junctions = ST.stg_junctions(junctions)
    dim_routes = D.dim_routes(stg_routes)
    dim_junctions = D.dim_junctions(stg_junctions)
    dim_time = D.dim_time(stg_trips)
    fact = FT.fact_trips(stg_trips, dim_routes, dim_junctions, broadcast_dims=dims_broadcast)
    return Star(trips_raw, routes, junctions, stg_trips, stg_routes, stg_junctions, dim_routes, dim_junctions,
                dim_time, fact, dims_broadcast)


def star(spark: SparkSession, tables_dir: str, check_sizes: bool = True) -> Star:
    """Build the models from the raw tables in ``tables_dir``."""
    return star_from_raw(T.trips_raw(spark, tables_dir), T.routes(spark, tables_dir), T.junctions(spark, tables_dir),
                         check_sizes=check_sizes)


# Staging view names and mart table names.
STAGING_VIEWS = {"stg_trips_raw": "stg_trips", "stg_routes": "stg_routes", "stg_junctions": "stg_junctions"}
MART_TABLES = {"dim_routes": "dim_routes", "dim_junctions": "dim_junctions", "dim_time": "dim_time",
               "fact_trips": "fact"}


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a staging model as a temporary view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_mart(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Replace mart table ``name`` with ``df`` and return the published table."""
    location = storage.table_location(df.sparkSession, name, root)
    return storage.publish_and_read(df, location)


def build_stg_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view of observations (``stg_trips_raw``)."""
    return publish_view(ST.stg_trips(T.trips_raw(spark, tables_dir)), "stg_trips_raw")


def build_stg_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view of route links (``stg_routes``)."""
    return publish_view(ST.stg_routes(T.routes(spark, tables_dir)), "stg_routes")


def build_stg_junctions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view of junctions (``stg_junctions``)."""
    return publish_view(ST.stg_junctions(T.junctions(spark, tables_dir)), "stg_junctions")


def build_dim_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route dimension, published as table ``dim_routes``."""
    return publish_mart(D.dim_routes(ST.stg_routes(T.routes(spark, tables_dir))), "dim_routes")


def build_dim_junctions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Junction dimension, published as table ``dim_junctions``."""
    return publish_mart(D.dim_junctions(ST.stg_junctions(T.junctions(spark, tables_dir))), "dim_junctions")


def build_dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time dimension, published as table ``dim_time``."""
    return publish_mart(D.dim_time(ST.stg_trips(T.trips_raw(spark, tables_dir))), "dim_time")


def build_fact_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact table, published as table ``fact_trips``."""
    return publish_mart(star(spark, tables_dir).fact, "fact_trips")


def stamp_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw stamp text with its parsed timestamp and parts."""
    return D.stamp_parts(T.trips_raw(spark, tables_dir))


def route_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (route, link, direction_name) of the route dimension."""
    return D.route_attributes(star(spark, tables_dir).dim_routes)


# ---------------------------------------------------------------------------
# The models in plain SQL over the raw tables trips_raw, routes, junctions.
# Each constant is a list of named common table expressions; the queries
# below select from them.

STAR_CTES_SQL = r"""
stg_trips_raw AS (
  SELECT "timestamp" AS trip_timestamp, route, link, direction,
         CASE WHEN stt BETWEEN 0 AND 600 THEN stt END AS stt,
         CASE WHEN acc_stt >= 0 THEN acc_stt END AS acc_stt,
         tcs1, tcs2
  FROM trips_raw WHERE "timestamp" IS NOT NULL),
stg_routes AS (
  SELECT route, link, direction, tcs1, tcs2, wkt, coalesce(wkt, 'UNKNOWN') AS wkt_clean
  FROM routes WHERE route IS NOT NULL AND link IS NOT NULL),
stg_junctions AS (
  SELECT SiteID AS junction_id, X AS x_coord, Y AS y_coord, Location AS junction_name
  FROM junctions WHERE SiteID IS NOT NULL),
dim_routes AS (
  SELECT DISTINCT route, link, direction, tcs1, tcs2, wkt_clean,
         CASE direction WHEN 1 THEN 'North' WHEN 2 THEN 'South' WHEN 3 THEN 'East' WHEN 4 THEN 'West'
              ELSE 'Unknown' END AS direction_name
  FROM stg_routes),
dim_junctions AS (
  SELECT junction_id, x_coord, y_coord, junction_name,
         CASE WHEN x_coord IS NULL OR y_coord IS NULL THEN 'Unknown Location'
              ELSE junction_name || ', '
                   || regexp_replace(regexp_replace(CAST(CAST(x_coord AS DECIMAL(38,10)) AS VARCHAR),
                                                    '(\.[0-9]*?)0+$', '\1'), '\.$', '')
                   || ', '
                   || regexp_replace(regexp_replace(CAST(CAST(y_coord AS DECIMAL(38,10)) AS VARCHAR),
                                                    '(\.[0-9]*?)0+$', '\1'), '\.$', '')
         END AS full_location
  FROM stg_junctions),
dim_time AS (
  SELECT trip_timestamp,
         CASE WHEN p IS NOT NULL THEN substr(trip_timestamp, 1, 4) || '-' || substr(trip_timestamp, 5, 2) || '-'
              || substr(trip_timestamp, 7, 2) END AS date,
         CASE WHEN p IS NOT NULL THEN substr(trip_timestamp, 10, 2) || ':' || substr(trip_timestamp, 12, 2)
              || ':00' END AS time,
         CASE WHEN p IS NOT NULL THEN substr(trip_timestamp, 1, 4) END AS year_segment
  FROM (SELECT trip_timestamp,
               CASE WHEN regexp_full_match(trip_timestamp, '[0-9]{8}-[0-9]{4}')
                    THEN try_strptime(trip_timestamp, '%Y%m%d-%H%M') END AS p
        FROM (SELECT DISTINCT trip_timestamp FROM stg_trips_raw))),
observed AS (
  SELECT trip_timestamp, route, link, direction, tcs1, tcs2, stt > 300 AS is_long, count(*) AS rows_seen,
         sum(stt) AS seconds, min(stt) AS fastest, max(stt) AS slowest, sum(acc_stt) AS accumulated
  FROM stg_trips_raw WHERE stt IS NOT NULL GROUP BY ALL),
link_entries AS (
  SELECT route, link, direction, count(*) AS entries FROM dim_routes GROUP BY ALL),
weighted AS (
  SELECT observed.*, coalesce(entries, 1) AS times FROM observed LEFT JOIN link_entries USING (route, link, direction)),
fact_trips AS (
  SELECT "date", "time", route, CAST(sum(rows_seen * times) AS BIGINT) AS trip_count,
         sum(seconds * times) / sum(rows_seen * times) AS avg_travel_time,
         max(slowest) AS max_travel_time, min(fastest) AS min_travel_time,
         sum(accumulated * times) AS total_accumulated_stt,
         if(is_long, 'Long Trip', 'Short Trip') AS trip_type,
         origin.junction_name AS junction_start, destination.junction_name AS junction_end
  FROM weighted
  LEFT JOIN dim_time USING (trip_timestamp)
  LEFT JOIN dim_junctions AS origin ON origin.junction_id = tcs1
  LEFT JOIN dim_junctions AS destination ON destination.junction_id = tcs2
  GROUP BY ALL)
"""


def _with(select: str) -> str:
    return "WITH " + STAR_CTES_SQL + select


STG_TRIPS_SQL = _with("SELECT * FROM stg_trips_raw")
STG_ROUTES_SQL = _with("SELECT * FROM stg_routes")
STG_JUNCTIONS_SQL = _with("SELECT * FROM stg_junctions")
DIM_ROUTES_SQL = _with("SELECT * FROM dim_routes")
DIM_JUNCTIONS_SQL = _with("SELECT * FROM dim_junctions")
DIM_TIME_SQL = _with("SELECT * FROM dim_time")
FACT_TRIPS_SQL = _with("SELECT * FROM fact_trips")
ROUTE_ATTRIBUTES_SQL = _with("SELECT DISTINCT route, link, direction_name FROM dim_routes")
STAMP_PARTS_SQL = r"""
SELECT "timestamp",
       CASE WHEN regexp_full_match("timestamp", '[0-9]{8}-[0-9]{4}')
            THEN try_strptime("timestamp", '%Y%m%d-%H%M') END AS parsed,
       CASE WHEN regexp_full_match("timestamp", '[0-9]{8}-[0-9]{4}')
                 AND try_strptime("timestamp", '%Y%m%d-%H%M') IS NOT NULL
            THEN substr("timestamp", 1, 4) || '-' || substr("timestamp", 5, 2) || '-' || substr("timestamp", 7, 2)
       END AS parts_date,
       CASE WHEN regexp_full_match("timestamp", '[0-9]{8}-[0-9]{4}')
                 AND try_strptime("timestamp", '%Y%m%d-%H%M') IS NOT NULL
            THEN substr("timestamp", 10, 2) || ':' || substr("timestamp", 12, 2) || ':00' END AS parts_time,
       CASE WHEN regexp_full_match("timestamp", '[0-9]{8}-[0-9]{4}')
                 AND try_strptime("timestamp", '%Y%m%d-%H%M') IS NOT NULL
            THEN substr("timestamp", 1, 4) END AS parts_year_segment
FROM (SELECT DISTINCT "timestamp" FROM trips_raw WHERE "timestamp" IS NOT NULL)
"""
