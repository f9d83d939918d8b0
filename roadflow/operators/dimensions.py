"""Dimension models: routes, junctions and observed stamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions import stamps as S
from roadflow.functions import values as V


def dim_routes(stg_routes: DataFrame) -> DataFrame:
    """Distinct staged route links with a direction name.

    Distinct runs over the whole output row, not over the join key, so two
    rows with the same (route, link, direction) but another geometry or
    junction both stay: they multiply trips in the fact table, by design of
    the model.
    """
    return stg_routes.select(
        "route", "link", "direction", "tcs1", "tcs2", "wkt_clean",
        V.direction_name("direction").alias("direction_name"),
    ).distinct()


def dim_junctions(stg_junctions: DataFrame) -> DataFrame:
    """Staged junctions plus a printable ``full_location``."""
    return stg_junctions.select(
        "junction_id", "x_coord", "y_coord", "junction_name",
        V.full_location("junction_name", "x_coord", "y_coord").alias("full_location"),
    )


def dim_time(stg_trips: DataFrame) -> DataFrame:
    """Each distinct observed stamp text with its date, time and year parts.

    The distinct runs first, on the stamp text alone, so the parse runs once
    per distinct stamp rather than once per observation.
    """
    distinct = stg_trips.select("trip_timestamp").distinct()
    valid = S.valid_stamp("trip_timestamp")
    return distinct.select(
        "trip_timestamp",
        S.stamp_date("trip_timestamp", valid).alias("date"),
        S.stamp_time("trip_timestamp", valid).alias("time"),
        S.stamp_year("trip_timestamp", valid).alias("year_segment"),
    )


def route_attributes(dim_routes: DataFrame) -> DataFrame:
    """Distinct (route, link, direction_name): the attributes the analysis
    frame attaches to each fact row of a route."""
    return dim_routes.select("route", "link", "direction_name").distinct()


def stamp_parts(trips_raw: DataFrame) -> DataFrame:
    """Every distinct non-NULL raw stamp with its parsed timestamp and parts."""
    distinct = trips_raw.where(F.col("timestamp").isNotNull()).select("timestamp").distinct()
    return distinct.select(
        "timestamp",
        S.parse_stamp("timestamp").alias("parsed"),
        S.stamp_parts("timestamp").alias("parts"),
    )
