"""The fact model: per-minute journey statistics.

Plan shape: the staged observations are filtered (``stt`` present), joined
to the route and junction dimensions with broadcast hash joins (the
dimensions are fixed-size lists, and their size is checked before they are
broadcast), partially aggregated in the same stage on compact keys, shuffled
once on the grain and finally aggregated; the text columns are decoded on
the aggregated rows. The observations are never shuffled whole.

Date and time come straight from the stamp text. Joining back to the time
dimension on the parsed date and time, as a warehouse model would, yields the
same rows (a valid stamp maps to exactly one (date, time), an invalid one to
NULLs that match nothing), so that join is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions import stamps as S
from roadflow.functions import values as V
from roadflow.operators.sizing import maybe_broadcast

FACT_GRAIN = ("date", "time", "route", "trip_type", "junction_start", "junction_end")
FACT_COLUMNS = (
    "date", "time", "route", "trip_count", "avg_travel_time", "max_travel_time", "min_travel_time",
    "total_accumulated_stt", "trip_type", "junction_start", "junction_end",
)


def enriched_trips(stg_trips: DataFrame, dim_routes: DataFrame, dim_junctions: DataFrame,
                   broadcast_dims: bool = False) -> DataFrame:
    """Observations with a travel time, joined to their route link and both
    junctions, with trip type, date and time.

    Every matching dimension row yields one copy of the observation, so a
    route link or junction id listed twice doubles its trips; a missing or
    NULL key keeps one copy with NULL attributes.

    ``broadcast_dims`` is set by a caller that has checked the dimension
    sizes; without it the planner picks the join strategy by its own size
    estimate.
    """
    def size(df: DataFrame) -> DataFrame:
        return maybe_broadcast(df, broadcast_dims)

    links = size(dim_routes.select(
        F.col("route").alias("r_route"), F.col("link").alias("r_link"), F.col("direction").alias("r_direction")
    ))
    names = dim_junctions.select("junction_id", "junction_name")
    starts = size(names.select(F.col("junction_id").alias("s_id"), F.col("junction_name").alias("junction_start")))
    ends = size(names.select(F.col("junction_id").alias("e_id"), F.col("junction_name").alias("junction_end")))

    trips = stg_trips.where(F.col("stt").isNotNull())
    joined = (
        trips.join(
            links,
            (trips.route == links.r_route) & (trips.link == links.r_link) & (trips.direction == links.r_direction),
            "left",
        )
        .join(starts, F.col("tcs1") == F.col("s_id"), "left")
        .join(ends, F.col("tcs2") == F.col("e_id"), "left")
    )
    valid = S.valid_stamp("trip_timestamp")
    return joined.select(
        S.stamp_date("trip_timestamp", valid).alias("date"),
        S.stamp_time("trip_timestamp", valid).alias("time"),
        "route", "link", "direction", "stt", "acc_stt", "tcs1", "tcs2",
        V.trip_type("stt").alias("trip_type"),
        "junction_start", "junction_end",
    )


def aggregate_trips(enriched: DataFrame) -> DataFrame:
    """Group enriched observations by the fact grain. NULL keys form groups;
    ``total_accumulated_stt`` is NULL when no copy has one."""
    return enriched.groupBy(*FACT_GRAIN).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("stt").alias("avg_travel_time"),
        F.max("stt").alias("max_travel_time"),
        F.min("stt").alias("min_travel_time"),
        F.sum("acc_stt").alias("total_accumulated_stt"),
    ).select(*FACT_COLUMNS)


def name_dictionary(dim_junctions: DataFrame) -> DataFrame:
    """Distinct non-NULL junction names numbered 1, 2, ... (``name_key``).

    The numbering runs over the distinct names of the junction list, a
    bounded dimension whose size the caller has checked."""
    names = dim_junctions.where(F.col("junction_name").isNotNull()).select("junction_name").distinct()
    return names.select("junction_name", F.row_number().over(Window.orderBy("junction_name")).alias("name_key"))


def grouped_trips(stg_trips: DataFrame, dim_routes: DataFrame, dim_junctions: DataFrame,
                  measures: list, dated: bool = False) -> DataFrame:
    """Observations with a travel time aggregated on the fact grain with
    ``measures``, grouped on compact keys.

    The keys are the valid stamp text (it maps one-to-one to a date and
    minute), the route, a long-trip flag and dictionary numbers of the
    junction names; the text columns are decoded on the aggregated rows, so
    the per-observation work is a few integer joins and the shuffle carries
    short rows. ``dated`` says that every stamp is known to be valid: the key is
    then the stamp itself, which keeps the validity test out of every later date
    or hour condition that Catalyst pushes down to the scan. The dimensions must
    be proven small: all four joins are broadcast.
    """
    dictionary = F.broadcast(name_dictionary(dim_junctions))
    keyed = dim_junctions.select("junction_id", "junction_name").join(dictionary, "junction_name", "left")
    links = F.broadcast(dim_routes.select(
        F.col("route").alias("r_route"), F.col("link").alias("r_link"), F.col("direction").alias("r_direction")
    ))
    starts = F.broadcast(keyed.select(F.col("junction_id").alias("s_id"), F.col("name_key").alias("start_key")))
    ends = F.broadcast(keyed.select(F.col("junction_id").alias("e_id"), F.col("name_key").alias("end_key")))
    trips = stg_trips.where(F.col("stt").isNotNull())
    joined = (
        trips.join(
            links,
            (trips.route == links.r_route) & (trips.link == links.r_link) & (trips.direction == links.r_direction),
            "left",
        )
        .join(starts, F.col("tcs1") == F.col("s_id"), "left")
        .join(ends, F.col("tcs2") == F.col("e_id"), "left")
    )
    keys = ["route", (F.col("stt") > V.LONG_TRIP_SECONDS).alias("long_trip"), "start_key", "end_key"]
    stamp = F.col("trip_timestamp")
    grouped = joined.groupBy(
        (stamp if dated else F.when(S.valid_stamp(stamp), stamp)).alias("stamp"), *keys).agg(*measures)
    start_names = dictionary.select(F.col("name_key").alias("sk"), F.col("junction_name").alias("junction_start"))
    end_names = dictionary.select(F.col("name_key").alias("ek"), F.col("junction_name").alias("junction_end"))
    decoded = grouped.join(start_names, F.col("start_key") == F.col("sk"), "left").join(
        end_names, F.col("end_key") == F.col("ek"), "left"
    )
    # The stamp key is NULL for undated groups and NULL propagates through
    # the substrings, so no validity test is repeated here.
    stamp_key = F.col("stamp")
    date = F.concat(F.substring(stamp_key, 1, 4), F.lit("-"), F.substring(stamp_key, 5, 2), F.lit("-"),
                    F.substring(stamp_key, 7, 2))
    time = F.concat(F.substring(stamp_key, 10, 2), F.lit(":"), F.substring(stamp_key, 12, 2), F.lit(":00"))
    return decoded.select(
        date.alias("date"), time.alias("time"), "route",
        F.when(F.col("long_trip"), F.lit(V.LONG_TRIP)).otherwise(F.lit(V.SHORT_TRIP)).alias("trip_type"),
        "junction_start", "junction_end",
        *[c for c in grouped.columns if c not in ("stamp", "route", "long_trip", "start_key", "end_key")],
    )


FACT_MEASURES = (
    ("trip_count", lambda: F.count(F.lit(1))),
    ("avg_travel_time", lambda: F.avg("stt")),
    ("max_travel_time", lambda: F.max("stt")),
    ("min_travel_time", lambda: F.min("stt")),
    ("total_accumulated_stt", lambda: F.sum("acc_stt")),
)


def fact_trips(stg_trips: DataFrame, dim_routes: DataFrame, dim_junctions: DataFrame,
               broadcast_dims: bool = False, dated: bool = False) -> DataFrame:
    """Fact table: one row per (date, time, route, trip type, start name, end name).
    ``dated`` leaves out observations without a valid stamp.

    With dimensions proven small (``broadcast_dims``) the grain is grouped on
    compact keys (``grouped_trips``); otherwise the text keys are grouped
    directly after joins the planner chooses.
    """
    if dated:
        stg_trips = stg_trips.where(S.valid_stamp("trip_timestamp"))
    if not broadcast_dims:
        return aggregate_trips(enriched_trips(stg_trips, dim_routes, dim_junctions, broadcast_dims))
    measures = [make().alias(name) for name, make in FACT_MEASURES]
    return grouped_trips(stg_trips, dim_routes, dim_junctions, measures, dated).select(*FACT_COLUMNS)
