"""Headline figures and slowest routes for many saved filter sets at once.

A filter set keeps the frame rows inside a date range, an hour range, a trip
type (or all) and a route (or all). Joining every set to the frame by those
ranges would cost sets x rows. Instead the frame is summarised once:

1. cells: per (route, trip type, date, hour) the row count, the sum and count
   of ``avg_travel_time`` and the summed ``trip_count``, rolled up from that
   finest level to the all-routes and all-types totals;
2. a dense (scope, type key, day, hour) grid of running totals: over days
   for each hour, and over days and hours together. Only days with rows count,
   so a single stray date long ago adds one day, not the years since.

A set's day x hour rectangle is then four signed corners of the two-way
running totals, and its volume in one hour is the running total at its last
day minus the one the day before its first day: equi-join lookups on the
grid, with narrow rows. Sets that keep all routes look up every route scope
(for the busiest and slowest routes) and the all-routes scope (for totals
and the peak hour); a set with one route looks up that route only. The grid
is bounded by routes x types x days x 24, whatever the number of
observations. Sets that select the same rows are looked up once, so the
lookups grow with different selections x routes.

Travel-time sums are kept as decimals with 18 places, so differences of
running totals are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.operators.frame import copies
from roadflow.session import checkpoint_dir

ALL_TYPES = "All"
HOURS = range(24)
SUM_TYPE = "decimal(38,18)"
# A travel time (600 seconds at most) times its copies: the widest types whose
# product Spark still types with all 18 decimals.
MEAN_TYPE, COPIES_TYPE = "decimal(21,18)", "decimal(16,0)"
MEASURES = ("n", "s", "c", "v")  # rows, sum of avg_travel_time, its count, summed trip_count


def cells(frame: DataFrame) -> DataFrame:
    """Per scope (a route, or every route), type key (a type, or All), date
    and hour (over frame rows, or a compact frame weighted by ``copies``): rows ``n``,
    ``s`` = sum and ``c`` = count of avg_travel_time, ``v`` = summed
    trip_count. A scope is (all_routes, route_key), route_key being 0 for the
    all-routes scope, so later joins never meet a NULL key.

    The frame is aggregated once, at the finest level (route, type, date,
    hour); the all-types and all-routes levels are rolled up from those
    cells, which are far fewer than the frame rows.
    """
    att = F.col("avg_travel_time")
    w = copies(frame)
    finest = frame.groupBy("route", "trip_type", "date", "hour").agg(
        F.sum(w).alias("n"),
        F.sum(att.cast(MEAN_TYPE) * w.cast(COPIES_TYPE)).alias("s"),
        F.sum(F.when(att.isNotNull(), w)).alias("c"),
        F.sum(F.col("trip_count") * w).alias("v"),
    )
    checkpoint_dir(frame.sparkSession)
    finest = finest.checkpoint()
    measures = [F.sum(m).alias(m) for m in MEASURES]
    by_route = finest.where(F.col("route").isNotNull())
    levels = [
        by_route.where(F.col("trip_type").isNotNull()).select(
            F.lit(False).alias("all_routes"), F.col("route").alias("route_key"), F.col("trip_type").alias("tkey"),
            "date", "hour", *MEASURES),
        by_route.groupBy("route", "date", "hour").agg(*measures).select(
            F.lit(False).alias("all_routes"), F.col("route").alias("route_key"), F.lit(ALL_TYPES).alias("tkey"),
            "date", "hour", *MEASURES),
        finest.where(F.col("trip_type").isNotNull()).groupBy("trip_type", "date", "hour").agg(*measures).select(
            F.lit(True).alias("all_routes"), F.lit(0).alias("route_key"), F.col("trip_type").alias("tkey"),
            "date", "hour", *MEASURES),
        finest.groupBy("date", "hour").agg(*measures).select(
            F.lit(True).alias("all_routes"), F.lit(0).alias("route_key"), F.lit(ALL_TYPES).alias("tkey"),
            "date", "hour", *MEASURES),
    ]
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out


def summarise(frame: DataFrame) -> DataFrame:
    """The cells of the frame, checkpointed to the shared checkpoint folder.

    The cells are bounded by scopes x types x days x 24 whatever the number
    of observations; materialising them once means the frame (and the fact
    behind it) is computed a single time for the day axis, the running
    totals and the scope lists.
    """
    return cells(frame).checkpoint()


def day_numbers(summary: DataFrame, sets: DataFrame) -> DataFrame:
    """For every date of the frame and every bound of a set, ``day``: how many
    observed days there are up to it, and whether it is ``observed`` itself (1 or 0).

    The running count goes over distinct dates, which the calendar bounds."""
    observed = summary.where(F.col("date").isNotNull()).select("date", F.lit(1).alias("observed"))
    asked = sets.select(F.explode(F.array(_bound("start_date"), _bound("end_date"))).alias("date"), F.lit(0).alias("observed"))
    dates = observed.unionByName(asked.where(F.col("date").isNotNull())).groupBy("date").agg(
        F.max("observed").alias("observed"))
    return dates.withColumn("day", F.sum("observed").over(Window.orderBy("date")).cast("int"))


def _bound(column: str) -> Column:
    return F.col(column).try_cast("date")


def grid(summary: DataFrame, numbers: DataFrame) -> DataFrame:
    """Running totals on a dense (scope, type key, day index, hour) grid.

    ``c_*``: totals over days up to and including the day, for that hour
    (a day range of one hour is ``c`` at its last day minus ``c`` the day
    before its first). ``p_*``: totals over days up to the day and hours up
    to the hour (a day x hour rectangle is four signed corners). The grid
    holds scopes x types x days x 24 rows whatever the number of
    observations.
    """
    indexed = summary.join(numbers.select("date", F.col("day").alias("di")), "date")
    days = numbers.agg(F.max("day")).scalar()
    keys = summary.select("all_routes", "route_key", "tkey").distinct()
    spine = keys.select(
        "*",
        F.explode(F.sequence(F.lit(1), days)).alias("di"),
    ).select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    scope = ["all_routes", "route_key", "tkey"]
    dense = spine.join(indexed.drop("date"), [*scope, "di", "hour"], "left")
    zero = {"n": F.lit(0).cast("bigint"), "s": F.lit(0).cast(SUM_TYPE), "c": F.lit(0).cast("bigint"),
            "v": F.lit(0).cast("bigint")}
    filled = dense.select(*scope, "di", "hour", *[F.coalesce(F.col(m), zero[m]).alias(m) for m in MEASURES])
    over_days = Window.partitionBy(*scope, "hour").orderBy("di").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    by_day = filled.select(*scope, "di", "hour", *[F.sum(m).over(over_days).alias(f"c_{m}") for m in MEASURES])
    over_hours = Window.partitionBy(*scope, "di").orderBy("hour").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return by_day.select(
        *scope, "di", "hour", *[f"c_{m}" for m in MEASURES],
        *[F.sum(f"c_{m}").over(over_hours).alias(f"p_{m}") for m in MEASURES],
    )


SELECTION = ("all_routes", "route_key", "tkey", "lo_di", "hi_di", "h_lo", "h_hi")


def set_bounds(sets: DataFrame, numbers: DataFrame) -> DataFrame:
    """The sets that select anything, with their scope, the numbers of the day
    before their first (``lo_di``) and of their last day (``hi_di``), and clamped
    hours."""
    first = numbers.select(F.col("date").alias("first"), (F.col("day") - F.col("observed")).alias("before"))
    last = numbers.select(F.col("date").alias("last"), F.col("day").alias("until"))
    days = F.coalesce(numbers.agg(F.max("day")).scalar(), F.lit(0))
    dated = sets.join(first, _bound("start_date") == F.col("first"), "left").join(
        last, _bound("end_date") == F.col("last"), "left")
    return dated.select(
        "set_id", F.col("route").isNull().alias("all_routes"), F.coalesce("route", F.lit(0)).alias("route_key"),
        F.col("trip_type").alias("tkey"), F.coalesce("before", F.lit(0)).alias("lo_di"), F.coalesce("until", days).alias("hi_di"),
        F.greatest("hour_lo", F.lit(0)).alias("h_lo"), F.least("hour_hi", F.lit(23)).alias("h_hi"),
    ).where("lo_di < hi_di AND h_lo <= h_hi")


def _per_route(selections: DataFrame, cube: DataFrame) -> DataFrame:
    """(selection, route) pairs: the selection's own route, or every route."""
    routes = cube.where(~F.col("all_routes")).select("tkey", F.col("route_key").alias("one_route")).distinct()
    return selections.join(routes, "tkey").where(F.col("all_routes") | (F.col("route_key") == F.col("one_route"))).select(
        "selection", F.lit(False).alias("all_routes"), F.col("one_route").alias("route_key"), "tkey",
        "lo_di", "hi_di", "h_lo", "h_hi")


def _signed_sum(measure: str) -> Column:
    """Sum of a measure by ``sign``. Multiplying by the sign would cost a
    decimal its last places."""
    return F.sum(F.when(F.col("sign") > 0, F.col(measure)).otherwise(-F.col(measure)))


def rectangle_sums(selections: DataFrame, cube: DataFrame) -> DataFrame:
    """Per (selection, route): the four measures over the selection's days x
    hours, from four signed corners of the two-way running totals."""
    corners = _per_route(selections, cube).select(
        "selection", "all_routes", "route_key", "tkey",
        F.explode(F.array(
            F.struct(F.col("hi_di").alias("di"), F.col("h_hi").alias("hour"), F.lit(1).alias("sign")),
            F.struct(F.col("lo_di").alias("di"), F.col("h_hi").alias("hour"), F.lit(-1).alias("sign")),
            F.struct(F.col("hi_di").alias("di"), (F.col("h_lo") - 1).alias("hour"), F.lit(-1).alias("sign")),
            F.struct(F.col("lo_di").alias("di"), (F.col("h_lo") - 1).alias("hour"), F.lit(1).alias("sign")),
        )).alias("k"),
    ).select("selection", "all_routes", "route_key", "tkey", "k.di", "k.hour", "k.sign")
    # Corners before the first day or hour are zero and have no grid row.
    joined = corners.join(cube.select("all_routes", "route_key", "tkey", "di", "hour",
                                      *[f"p_{m}" for m in MEASURES]),
                          ["all_routes", "route_key", "tkey", "di", "hour"], "inner")
    return joined.groupBy("selection", F.col("route_key").alias("route")).agg(
        *[_signed_sum(f"p_{m}").alias(m) for m in MEASURES]
    )


def hour_sums(selections: DataFrame, cube: DataFrame) -> DataFrame:
    """Per (selection, hour of its range): the measures over the selection's
    days, on its own scope."""
    hours = selections.select("*", F.explode(F.sequence("h_lo", "h_hi")).alias("hour"))
    ends = hours.select(
        "selection", "all_routes", "route_key", "tkey", "hour",
        F.explode(F.array(
            F.struct(F.col("hi_di").alias("di"), F.lit(1).alias("sign")),
            F.struct(F.col("lo_di").alias("di"), F.lit(-1).alias("sign")),
        )).alias("k"),
    ).select("selection", "all_routes", "route_key", "tkey", "hour", "k.di", "k.sign")
    joined = ends.join(cube.select("all_routes", "route_key", "tkey", "di", "hour",
                                   *[f"c_{m}" for m in MEASURES]),
                       ["all_routes", "route_key", "tkey", "di", "hour"], "inner")
    return joined.groupBy("selection", "hour").agg(
        *[_signed_sum(f"c_{m}").alias(m) for m in MEASURES]
    )


def _prepare(frame: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The different selections, which selection each set makes, and the grid."""
    summary = summarise(frame)
    numbers = day_numbers(summary, sets).checkpoint()
    bounds = set_bounds(sets, numbers)
    selections = bounds.groupBy(*SELECTION).agg(F.min("set_id").alias("selection")).checkpoint()
    members = bounds.join(selections, list(SELECTION)).select("set_id", "selection")
    return selections, members, grid(summary, numbers).checkpoint()


def kpis_per_set(frame: DataFrame, sets: DataFrame) -> DataFrame:
    """One row per filter set: set_id, total_trips, average_travel_time,
    peak_hour, busiest_route (0 and NULLs for an empty selection)."""
    selections, members, cube = _prepare(frame, sets)
    figures = hour_sums(selections, cube).groupBy("selection").agg(
        F.sum("n").alias("total_trips"),
        F.try_divide(F.sum("s").cast("double"), F.sum("c")).alias("average_travel_time"),
        F.min_by("hour", F.when(F.col("n") > 0, F.struct((-F.col("v")).alias("k"), F.col("hour")))).alias("peak_hour"),
    )
    busiest = route_measures(selections, cube).groupBy("selection").agg(
        F.min_by("route", F.struct((-F.col("rows")).alias("k"), F.col("route"))).alias("busiest_route")
    )
    found = members.join(figures.join(busiest, "selection", "left"), "selection")
    return sets.select("set_id").join(found, "set_id", "left").select(
        "set_id",
        F.coalesce("total_trips", F.lit(0)).cast("bigint").alias("total_trips"),
        F.when(F.col("total_trips") > 0, F.col("average_travel_time")).alias("average_travel_time"),
        F.when(F.col("total_trips") > 0, F.col("peak_hour")).cast("int").alias("peak_hour"),
        F.col("busiest_route").cast("int").alias("busiest_route"),
    )


def route_measures(selections: DataFrame, cube: DataFrame) -> DataFrame:
    """Per (selection, route with rows in it): rows, mean of avg_travel_time
    and summed trip_count."""
    return rectangle_sums(selections, cube).select(
        "selection", "route",
        F.col("n").alias("rows"),
        F.try_divide(F.col("s").cast("double"), F.col("c")).alias("avg_travel_time"),
        F.col("v").cast("bigint").alias("trip_count"),
    ).where(F.col("rows") > 0)


def slowest_routes_per_set(frame: DataFrame, sets: DataFrame, k: int = 10) -> DataFrame:
    """Per filter set, the k routes with the highest mean travel time in its
    selection (ties by ascending route); the ranking window holds one
    selection's routes at a time."""
    selections, members, cube = _prepare(frame, sets)
    order = Window.partitionBy("selection").orderBy(F.desc("avg_travel_time"), F.asc("route"))
    ranked = route_measures(selections, cube).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return members.join(ranked, "selection").select(
        "set_id", F.col("rank").cast("int").alias("rank"), F.col("route").cast("int").alias("route"),
        "avg_travel_time", "trip_count")
