"""Staging models: typed, lightly cleaned views over the raw tables.

Staging never drops a row for a bad value: it only removes rows missing the
key they are identified by, and nulls values that are out of range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions import values as V


def stg_trips(trips_raw: DataFrame) -> DataFrame:
    """Observations with a stamp: the stamp column becomes ``trip_timestamp``
    (text unchanged, empty and malformed stamps included); ``stt`` outside
    0-600 s and negative ``acc_stt`` become NULL; repeated rows stay."""
    return trips_raw.where(F.col("timestamp").isNotNull()).select(
        F.col("timestamp").alias("trip_timestamp"),
        "route",
        "link",
        "direction",
        V.null_outside("stt").alias("stt"),
        V.null_negative("acc_stt").alias("acc_stt"),
        "tcs1",
        "tcs2",
    )


def stg_routes(routes: DataFrame) -> DataFrame:
    """Route links with both ``route`` and ``link``; ``wkt_clean`` is the
    geometry text or UNKNOWN when it is NULL (an empty text stays)."""
    return routes.where(F.col("route").isNotNull() & F.col("link").isNotNull()).select(
        "route", "link", "direction", "tcs1", "tcs2", "wkt", V.default_geometry("wkt").alias("wkt_clean")
    )


def stg_junctions(junctions: DataFrame) -> DataFrame:
    """Junctions with a site id, renamed; repeated rows and ids stay."""
    return junctions.where(F.col("SiteID").isNotNull()).select(
        F.col("SiteID").alias("junction_id"),
        F.col("X").alias("x_coord"),
        F.col("Y").alias("y_coord"),
        F.col("Location").alias("junction_name"),
    )
