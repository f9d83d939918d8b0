"""Data-quality and audit jobs over the raw tables and the models.

The ``*_SQL`` constants state the same results in plain SQL over the raw
tables (see ``tests/``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import audits as A
from roadflow.operators import quality as Q
from roadflow.operators.sizing import all_at_most
from roadflow.plans.star import STAR_CTES_SQL, star
from roadflow.sources import tables as T


def _raw(spark: SparkSession, tables_dir: str):
    trips = T.trips_raw(spark, tables_dir)
    routes = T.routes(spark, tables_dir)
    junctions = T.junctions(spark, tables_dir)
    return trips, routes, junctions


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 19 declared checks with failures, severity and status."""
    trips, routes, junctions = _raw(spark, tables_dir)
    return Q.quality_report(trips, routes, junctions, broadcast_ids=all_at_most([junctions]))


def orphan_site_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site ids referenced by trips or routes but missing from the junctions."""
    trips, routes, junctions = _raw(spark, tables_dir)
    return Q.orphan_site_references({"trips_raw": trips, "routes": routes}, junctions,
                                    broadcast_ids=all_at_most([junctions]))


def wkt_rejected_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route geometry texts failing the accepted-values check, with row counts."""
    return Q.rejected_values(T.routes(spark, tables_dir), "wkt").select("wkt", "rows")


def stamp_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.stamp_parse_audit(T.trips_raw(spark, tables_dir))


def travel_time_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.travel_time_outliers(T.trips_raw(spark, tables_dir))


def duplicate_route_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.duplicate_route_keys(star(spark, tables_dir, check_sizes=False).dim_routes)


def duplicate_junction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.duplicate_junction_ids(star(spark, tables_dir, check_sizes=False).dim_junctions)


def junction_namesakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.junction_namesakes(star(spark, tables_dir, check_sizes=False).dim_junctions)


def repeated_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.repeated_observations(T.trips_raw(spark, tables_dir))


def fact_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = star(spark, tables_dir)
    return A.fact_reconciliation(models.stg_trips, models.fact)


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables.

QUALITY_REPORT_SQL = r"""
WITH ids AS (SELECT DISTINCT SiteID FROM junctions WHERE SiteID IS NOT NULL),
t AS (
  SELECT count(*) FILTER (WHERE "timestamp" IS NULL) AS n_timestamp,
         count(*) FILTER (WHERE route IS NULL) AS n_route,
         count(*) FILTER (WHERE link IS NULL) AS n_link,
         count(*) FILTER (WHERE direction IS NULL) AS n_direction,
         count(*) FILTER (WHERE stt IS NULL) AS n_stt,
         count(*) FILTER (WHERE acc_stt IS NULL) AS n_acc_stt,
         count(*) FILTER (WHERE tcs1 IS NULL) AS n_tcs1,
         count(*) FILTER (WHERE tcs2 IS NULL) AS n_tcs2,
         count(*) FILTER (WHERE tcs1 IS NOT NULL AND tcs1 NOT IN (SELECT SiteID FROM ids)) AS o_tcs1,
         count(*) FILTER (WHERE tcs2 IS NOT NULL AND tcs2 NOT IN (SELECT SiteID FROM ids)) AS o_tcs2
  FROM trips_raw),
r AS (
  SELECT count(*) FILTER (WHERE route IS NULL) AS n_route,
         count(*) FILTER (WHERE link IS NULL) AS n_link,
         count(*) FILTER (WHERE direction IS NULL) AS n_direction,
         count(*) FILTER (WHERE tcs1 IS NULL) AS n_tcs1,
         count(*) FILTER (WHERE tcs2 IS NULL) AS n_tcs2,
         count(*) FILTER (WHERE wkt IS NULL) AS n_wkt,
         count(*) FILTER (WHERE tcs1 IS NOT NULL AND tcs1 NOT IN (SELECT SiteID FROM ids)) AS o_tcs1,
         count(*) FILTER (WHERE tcs2 IS NOT NULL AND tcs2 NOT IN (SELECT SiteID FROM ids)) AS o_tcs2,
         count(DISTINCT wkt) FILTER (WHERE wkt IS NOT NULL AND wkt <> 'string') AS a_wkt
  FROM routes),
checks AS (
  SELECT 'trips_raw' AS table_name, 'timestamp' AS column_name, 'not_null' AS check_name, 'error' AS severity,
         n_timestamp AS failures FROM t
  UNION ALL SELECT 'trips_raw', 'route', 'not_null', 'error', n_route FROM t
  UNION ALL SELECT 'trips_raw', 'link', 'not_null', 'error', n_link FROM t
  UNION ALL SELECT 'trips_raw', 'direction', 'not_null', 'error', n_direction FROM t
  UNION ALL SELECT 'trips_raw', 'stt', 'not_null', 'error', n_stt FROM t
  UNION ALL SELECT 'trips_raw', 'acc_stt', 'not_null', 'error', n_acc_stt FROM t
  UNION ALL SELECT 'trips_raw', 'tcs1', 'not_null', 'error', n_tcs1 FROM t
  UNION ALL SELECT 'trips_raw', 'tcs2', 'not_null', 'error', n_tcs2 FROM t
  UNION ALL SELECT 'trips_raw', 'tcs1', 'relationships', 'warn', o_tcs1 FROM t
  UNION ALL SELECT 'trips_raw', 'tcs2', 'relationships', 'warn', o_tcs2 FROM t
  UNION ALL SELECT 'routes', 'route', 'not_null', 'error', n_route FROM r
  UNION ALL SELECT 'routes', 'link', 'not_null', 'error', n_link FROM r
  UNION ALL SELECT 'routes', 'direction', 'not_null', 'error', n_direction FROM r
  UNION ALL SELECT 'routes', 'tcs1', 'not_null', 'error', n_tcs1 FROM r
  UNION ALL SELECT 'routes', 'tcs2', 'not_null', 'error', n_tcs2 FROM r
  UNION ALL SELECT 'routes', 'wkt', 'not_null', 'error', n_wkt FROM r
  UNION ALL SELECT 'routes', 'tcs1', 'relationships', 'warn', o_tcs1 FROM r
  UNION ALL SELECT 'routes', 'tcs2', 'relationships', 'warn', o_tcs2 FROM r
  UNION ALL SELECT 'routes', 'wkt', 'accepted_values', 'warn', a_wkt FROM r)
SELECT table_name, column_name, check_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM checks
"""

ORPHAN_SITE_REFERENCES_SQL = r"""
WITH ids AS (SELECT DISTINCT SiteID FROM junctions WHERE SiteID IS NOT NULL),
refs AS (
  SELECT 'trips_raw' AS table_name, 'tcs1' AS column_name, tcs1 AS site_id FROM trips_raw
  UNION ALL SELECT 'trips_raw', 'tcs2', tcs2 FROM trips_raw
  UNION ALL SELECT 'routes', 'tcs1', tcs1 FROM routes
  UNION ALL SELECT 'routes', 'tcs2', tcs2 FROM routes)
SELECT table_name, column_name, site_id, CAST(count(*) AS BIGINT) AS rows
FROM refs WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT SiteID FROM ids)
GROUP BY table_name, column_name, site_id
"""

WKT_REJECTED_VALUES_SQL = """
SELECT wkt, CAST(count(*) AS BIGINT) AS rows FROM routes
WHERE wkt IS NOT NULL AND wkt <> 'string' GROUP BY wkt
"""

STAMP_PARSE_AUDIT_SQL = r"""
WITH o AS (
  SELECT CASE WHEN "timestamp" IS NULL THEN 'null'
              WHEN "timestamp" = '' THEN 'empty'
              WHEN NOT regexp_full_match("timestamp", '[0-9]{8}-[0-9]{4}') THEN 'wrong_shape'
              WHEN try_strptime("timestamp", '%Y%m%d-%H%M') IS NULL THEN 'impossible'
              ELSE 'valid' END AS outcome
  FROM trips_raw)
SELECT k.outcome, CAST(count(o.outcome) AS BIGINT) AS rows
FROM (VALUES ('null'), ('empty'), ('wrong_shape'), ('impossible'), ('valid')) k(outcome)
LEFT JOIN o ON o.outcome = k.outcome
GROUP BY k.outcome
"""

TRAVEL_TIME_OUTLIERS_SQL = """
WITH r AS (SELECT stt, acc_stt FROM trips_raw WHERE "timestamp" IS NOT NULL)
SELECT 'stt' AS column_name, 'null' AS outcome, CAST(count(*) FILTER (WHERE stt IS NULL) AS BIGINT) AS rows FROM r
UNION ALL SELECT 'stt', 'below_zero', count(*) FILTER (WHERE stt < 0) FROM r
UNION ALL SELECT 'stt', 'above_600', count(*) FILTER (WHERE stt > 600) FROM r
UNION ALL SELECT 'stt', 'kept', count(*) FILTER (WHERE stt BETWEEN 0 AND 600) FROM r
UNION ALL SELECT 'acc_stt', 'null', count(*) FILTER (WHERE acc_stt IS NULL) FROM r
UNION ALL SELECT 'acc_stt', 'below_zero', count(*) FILTER (WHERE acc_stt < 0) FROM r
UNION ALL SELECT 'acc_stt', 'kept', count(*) FILTER (WHERE acc_stt >= 0) FROM r
"""

DUPLICATE_ROUTE_KEYS_SQL = "WITH " + STAR_CTES_SQL + """
SELECT route, link, direction, CAST(count(*) AS BIGINT) AS dim_rows FROM dim_routes
WHERE direction IS NOT NULL GROUP BY route, link, direction HAVING count(*) >= 2
"""

DUPLICATE_JUNCTION_IDS_SQL = "WITH " + STAR_CTES_SQL + """
SELECT junction_id, CAST(count(*) AS BIGINT) AS dim_rows, CAST(count(DISTINCT junction_name) AS BIGINT) AS names
FROM dim_junctions GROUP BY junction_id HAVING count(*) >= 2
"""

JUNCTION_NAMESAKES_SQL = "WITH " + STAR_CTES_SQL + """
SELECT junction_name, CAST(count(DISTINCT junction_id) AS BIGINT) AS sites FROM dim_junctions
WHERE junction_name IS NOT NULL GROUP BY junction_name HAVING count(DISTINCT junction_id) >= 2
"""

REPEATED_OBSERVATIONS_SQL = """
SELECT "timestamp", route, link, direction, stt, acc_stt, tcs1, tcs2, CAST(count(*) AS BIGINT) AS copies
FROM trips_raw GROUP BY ALL HAVING count(*) >= 2
"""

FACT_RECONCILIATION_SQL = "WITH " + STAR_CTES_SQL + """,
o AS (SELECT route, count(*) AS observations FROM stg_trips_raw WHERE stt IS NOT NULL GROUP BY route),
f AS (SELECT route, sum(trip_count) AS fact_trips FROM fact_trips GROUP BY route)
SELECT coalesce(o.route, f.route) AS route, CAST(coalesce(o.observations, 0) AS BIGINT) AS observations,
       CAST(coalesce(f.fact_trips, 0) AS BIGINT) AS fact_trips,
       CAST(coalesce(f.fact_trips, 0) - coalesce(o.observations, 0) AS BIGINT) AS extra
FROM o FULL OUTER JOIN f ON o.route IS NOT DISTINCT FROM f.route
"""
