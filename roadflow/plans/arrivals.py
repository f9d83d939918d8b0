"""Jobs on newly delivered observations (table ``trip_arrivals``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import arrivals as AR
from roadflow.sources import tables as T


def late_observation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival batch, how many observations came how many days late."""
    return AR.lateness(T.trip_arrivals(spark, tables_dir))


def arrivals_with_last_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered observation beside the last earlier reading of its link."""
    return AR.with_last_reading(T.trip_arrivals(spark, tables_dir), T.trips_raw(spark, tables_dir))


_VALID = """regexp_full_match("timestamp", '[0-9]{8}-[0-9]{4}') AND try_strptime("timestamp", '%Y%m%d-%H%M') IS NOT NULL"""

LATE_OBSERVATION_REPORT_SQL = f"""
WITH stamped AS (SELECT batch_id, CASE WHEN {_VALID} THEN try_strptime("timestamp", '%Y%m%d-%H%M') END AS stamp FROM trip_arrivals),
newest AS (SELECT batch_id, max(stamp) AS newest_stamp FROM stamped GROUP BY ALL),
late AS (SELECT batch_id, CAST(date_diff('minute', stamp, newest_stamp) // 1440 AS INTEGER) AS days_late, count(*) AS observations
         FROM stamped JOIN newest USING (batch_id) WHERE stamp < newest_stamp GROUP BY ALL)
SELECT batch_id, newest_stamp, days_late, coalesce(observations, 0) AS observations FROM newest LEFT JOIN late USING (batch_id)
"""


def _readings_sql(table: str) -> str:
    return f"""
SELECT *, try_strptime("timestamp", '%Y%m%d-%H%M') AS stamp FROM {table}
WHERE {_VALID} AND stt BETWEEN 0 AND 600 AND route IS NOT NULL AND link IS NOT NULL AND direction IS NOT NULL
"""


ARRIVALS_WITH_LAST_READING_SQL = f"""
WITH past AS (SELECT route, link, direction, stamp AS last_time, avg(stt) AS last_stt
              FROM ({_readings_sql("trips_raw")}) GROUP BY ALL)
SELECT batch_id, a.route, a.link, a.direction, a.stamp AS trip_time, a.stt, last_time, last_stt
FROM ({_readings_sql("trip_arrivals")}) a ASOF LEFT JOIN past p
  ON p.route = a.route AND p.link = a.link AND p.direction = a.direction AND a.stamp > p.last_time
"""
