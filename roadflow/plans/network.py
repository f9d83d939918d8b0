"""Approximate aggregates and road-network jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import approx as AP
from roadflow.operators import graph as G
from roadflow.operators import profiles as PR
from roadflow.operators import staging as ST
from roadflow.plans.dashboard import compact_selection
from roadflow.plans.star import STG_TRIPS_SQL, star
from roadflow.sources import tables as T


def approx_travel_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route: observations, approximate median and 90th percentile of stt."""
    return AP.travel_time_quantiles(ST.stg_trips(T.trips_raw(spark, tables_dir)))


def route_link_travel_time_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route link, direction and hour: exact mean and 90th percentile of stt."""
    return PR.link_profile(ST.stg_trips(T.trips_raw(spark, tables_dir)))


def approx_observed_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route: approximate number of distinct valid minutes observed."""
    return AP.observed_minutes(T.trips_raw(spark, tables_dir))


def approx_junction_pair_counts(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """The most frequent directed junction pairs of the selection, bounded error."""
    return AP.frequent_pairs(compact_selection(spark, tables_dir, **filters))


def junction_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected parts of the junction network formed by route links."""
    edges = G.undirected_edges(star(spark, tables_dir, check_sizes=False).dim_routes)
    return G.component_table(G.connected_components(edges))


def shortest_travel_times(spark: SparkSession, tables_dir: str, source: int | None = None) -> DataFrame:
    """Fastest typical travel time from ``source`` to every reachable junction.
    Without a source, the smallest junction id with an outgoing link is used."""
    edges = G.travel_edges(ST.stg_trips(T.trips_raw(spark, tables_dir)))
    start = source if source is not None else edges.agg(F.min("src")).first()[0]
    return G.shortest_times(edges, start)


ROUTE_LINK_TRAVEL_TIME_PROFILE_SQL = f"""
SELECT route, link, direction, CAST(substr(trip_timestamp, 10, 2) AS INTEGER) AS hour, count(*) AS observations,
       avg(stt) AS mean_stt, quantile_disc(stt, 0.9) AS p90_stt
FROM ({STG_TRIPS_SQL})
WHERE regexp_full_match(trip_timestamp, '[0-9]{{8}}-[0-9]{{4}}') AND try_strptime(trip_timestamp, '%Y%m%d-%H%M') IS NOT NULL
  AND route IS NOT NULL AND link IS NOT NULL AND direction IS NOT NULL AND stt IS NOT NULL
GROUP BY ALL
"""
