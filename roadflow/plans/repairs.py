"""Jobs for the upkeep of data and roads: repaired observations, ways round closures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import staging as ST
from roadflow.operators.detours import detours, sections
from roadflow.operators.repairs import listed_links, repair
from roadflow.sources import tables as T


def repair_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All observations, one wrong or missing column restored from the route list."""
    links = listed_links(T.routes(spark, tables_dir), T.junctions(spark, tables_dir))
    return repair(T.trips_raw(spark, tables_dir), links)


def road_closure_detours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long the fastest way round takes when a road section is closed."""
    return detours(sections(ST.stg_trips(T.trips_raw(spark, tables_dir)), ST.stg_junctions(T.junctions(spark, tables_dir))))
