"""The dashboard's analysis frame and its four filters.

The frame is the dated fact rows with hour and weekday, fanned out to every
distinct (link, direction name) of their route. The fan-out is the
dashboard's own behaviour and is kept on purpose: counts and sums over the
frame include the copies (``fan_out=False`` turns it off).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions import values as V
from roadflow.operators.sizing import maybe_broadcast

FRAME_COLUMNS = (
    "route", "date", "time", "avg_travel_time", "trip_count", "trip_type", "junction_start",
    "junction_end", "hour", "day_of_week", "link", "direction_name",
)

# Default hour range of the dashboard: 06:00 to 20:59.
DEFAULT_HOUR_LO = 6
DEFAULT_HOUR_HI = 20
# Filter value that turns a trip-type or route filter off.
ALL = "All"


def dated_fact(fact: DataFrame, dated: bool = False) -> DataFrame:
    """Fact rows with a date and time, typed and with hour and weekday.

    ``dated`` says that every row is known to have both. They are then not tested:
    Spark would push the test down to the observations and build both texts for each.
    """
    rows = fact if dated else fact.where(F.col("date").isNotNull() & F.col("time").isNotNull())
    date = F.col("date").try_cast("date")
    # The fact's time text is always HH:MM:00, so its hour is its first two digits.
    hour = F.substring("time", 1, 2).try_cast("int")
    return rows.select(
        "route",
        date.alias("date"),
        "time",
        "avg_travel_time",
        "trip_count",
        "trip_type",
        "junction_start",
        "junction_end",
        hour.alias("hour"),
        V.weekday_name(date).alias("day_of_week"),
    )


def analysis_frame(fact: DataFrame, route_attributes: DataFrame | None, fan_out: bool = True,
                   broadcast_attributes: bool = False, dated: bool = False) -> DataFrame:
    """Dated fact rows fanned out per (link, direction_name) of their route.

    A route with no attributes (or a NULL route) keeps one row with NULL
    ``link`` and ``direction_name``. The attributes are one row per route
    link, a bounded list; ``broadcast_attributes`` is set by a caller that
    has checked its size, ``dated`` by one whose fact rows all have a date and time.
    """
    rows = dated_fact(fact, dated)
    if not fan_out or route_attributes is None:
        return rows.select(
            *rows.columns,
            F.lit(None).cast("int").alias("link"),
            F.lit(None).cast("string").alias("direction_name"),
        )
    return with_links(rows, route_attributes, broadcast_attributes)


def with_links(rows: DataFrame, route_attributes: DataFrame, broadcast_attributes: bool = False) -> DataFrame:
    """``rows`` repeated for every (link, direction_name) of their route.

    A small list is gathered by route and exploded: Spark then works out a row's
    date, weekday and texts once, where a join does so for each of its copies.
    """
    attrs = route_attributes.select(F.col("route").alias("a_route"), "link", "direction_name")
    if not broadcast_attributes:
        return rows.join(attrs, F.col("route") == F.col("a_route"), "left").select(*FRAME_COLUMNS)
    lists = attrs.groupBy("a_route").agg(F.collect_list(F.struct("link", "direction_name")).alias("links"))
    joined = rows.join(F.broadcast(lists), F.col("route") == F.col("a_route"), "left")
    return joined.select(*rows.columns, F.inline_outer("links")).select(*FRAME_COLUMNS)


def compact_frame(fact: DataFrame, route_attributes: DataFrame | None, broadcast_attributes: bool = False,
                  dated: bool = False) -> DataFrame:
    """The analysis frame without repeating rows: each dated fact row once,
    with ``copies`` = how many frame rows it stands for (the number of
    distinct (link, direction_name) of its route, at least 1).

    Every count, sum and mean over the frame equals the same aggregate over
    this compact form weighted by ``copies``, at a fraction of the rows (a
    route has about twenty links). The per-route counts are one row per
    route and are broadcast after the caller's size check. ``dated`` is as
    in ``analysis_frame``.
    """
    rows = dated_fact(fact, dated)
    if route_attributes is None:
        return rows.withColumn("copies", F.lit(1).cast("bigint"))
    per_route = route_attributes.groupBy(F.col("route").alias("c_route")).agg(F.count(F.lit(1)).alias("n"))
    per_route = maybe_broadcast(per_route, broadcast_attributes)
    joined = rows.join(per_route, rows.route == per_route.c_route, "left")
    return joined.select(*rows.columns, F.coalesce(F.col("n"), F.lit(1)).cast("bigint").alias("copies"))


def expand(compact: DataFrame, route_attributes: DataFrame, broadcast_attributes: bool = False) -> DataFrame:
    """The frame rows a compact frame stands for."""
    return with_links(compact.drop("copies"), route_attributes, broadcast_attributes)


def copies(df: DataFrame) -> Column:
    """Frame rows each row stands for: ``copies`` of a compact frame, else 1."""
    return F.col("copies") if "copies" in df.columns else F.lit(1).cast("bigint")


def _as_date(value: object) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, (_dt.date, _dt.datetime)):
        return F.lit(value.isoformat()[:10]).cast("date")
    return F.lit(str(value)).try_cast("date")


def selection_condition(start_date: object = None, end_date: object = None,
                        hour_lo: int | Column = DEFAULT_HOUR_LO, hour_hi: int | Column = DEFAULT_HOUR_HI,
                        trip_type: object = ALL, route: object = ALL) -> Column:
    """The dashboard's filter as one boolean Column.

    ``start_date``/``end_date`` of None mean the frame's first/last date, which
    no row lies outside of, so they add no condition. ``trip_type`` and
    ``route`` of ``All`` (or None) keep everything. An empty range (start
    after end, or ``hour_lo > hour_hi``) keeps nothing.
    """
    cond = F.col("hour").between(hour_lo, hour_hi)
    if start_date is not None:
        cond = cond & (F.col("date") >= _as_date(start_date))
    if end_date is not None:
        cond = cond & (F.col("date") <= _as_date(end_date))
    if trip_type is not None and not (isinstance(trip_type, str) and trip_type == ALL):
        cond = cond & (F.col("trip_type") == trip_type)
    if route is not None and not (isinstance(route, str) and route == ALL):
        cond = cond & (F.col("route") == route)
    return cond


def apply_filters(frame: DataFrame, start_date: object = None, end_date: object = None,
                  hour_lo: int = DEFAULT_HOUR_LO, hour_hi: int = DEFAULT_HOUR_HI,
                  trip_type: object = ALL, route: object = ALL) -> DataFrame:
    """Rows of the frame inside the date range, hour range, trip type and route."""
    return frame.where(selection_condition(start_date, end_date, hour_lo, hour_hi, trip_type, route))
