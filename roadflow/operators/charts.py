"""Datasets behind the dashboard's charts, tables and pickers.

Each function takes the selection (``sel``, the filtered analysis frame) or
the plain fact table and returns a small, lazily evaluated DataFrame.
Aggregations run partial-then-final, so a hot route or hour never lands in a
single task whole. Top-k lists use a global sort with a limit, which Spark
runs as a distributed top-k (each task keeps its best k); the rank is added
afterwards over those k rows only.

Functions over the selection accept either frame rows or a compact frame
(``frame.compact_frame``), whose rows count ``copies`` times: counts become
sums of ``copies``, sums are weighted by it, and means are weighted means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions import values as V
from roadflow.operators.frame import FRAME_COLUMNS, copies

HISTOGRAM_BINS = 50


def _ranked(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows of ``df`` by ``order`` with a 1-based ``name`` column."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name), *df.columns)


def _rows(sel: DataFrame) -> Column:
    return F.sum(copies(sel))


def _mean(sel: DataFrame, column: str = "avg_travel_time") -> Column:
    w = copies(sel)
    value = F.col(column)
    return F.try_divide(F.sum(value * w), F.sum(F.when(value.isNotNull(), w)))


def _volume(sel: DataFrame) -> Column:
    return F.sum(F.col("trip_count") * copies(sel)).cast("bigint")


def hourly_travel_time(sel: DataFrame) -> DataFrame:
    """Plain mean of ``avg_travel_time`` per hour with rows."""
    return sel.groupBy("hour").agg(_mean(sel).alias("avg_travel_time"))


def hourly_volume(sel: DataFrame) -> DataFrame:
    """Summed ``trip_count`` per hour with rows."""
    return sel.groupBy("hour").agg(_volume(sel).alias("trip_count"))


def peak_hour_by_route(sel: DataFrame) -> DataFrame:
    """Per route, the hour with the largest summed trip_count (the earliest on a tie) and that sum."""
    hours = sel.where(F.col("route").isNotNull()).groupBy("route", "hour").agg(_volume(sel).alias("trip_count"))
    peak = F.max_by(F.struct("hour", "trip_count"), F.struct("trip_count", -F.col("hour")))
    return hours.groupBy("route").agg(peak.alias("p")).select(
        "route", F.col("p.hour").alias("peak_hour"), "p.trip_count")


def weekday_volume(sel: DataFrame) -> DataFrame:
    """Summed ``trip_count`` per weekday: always seven rows, Monday first,
    0 for a weekday without rows."""
    spark = sel.sparkSession
    days = spark.createDataFrame(
        [(name, number) for number, name in enumerate(V.WEEKDAYS, start=1)], "day_of_week string, day_number int"
    )
    sums = sel.groupBy(F.col("day_of_week").alias("d")).agg(_volume(sel).alias("s"))
    return (
        days.join(F.broadcast(sums), days.day_of_week == sums.d, "left")
        .select("day_of_week", "day_number", F.coalesce(F.col("s"), F.lit(0)).cast("bigint").alias("trip_count"))
        .orderBy("day_number")
    )


def travel_time_histogram(sel: DataFrame, bins: int = HISTOGRAM_BINS, column: str = "avg_travel_time") -> DataFrame:
    """Equal-width histogram of ``column``: ``bins`` bins from the minimum to
    the maximum, the last one closed; all rows in bin 1 when they are equal.

    The selection is first reduced to (value, rows) pairs with a partial
    aggregate and checkpointed: there are far fewer distinct values than
    rows, the selection is computed once, and the bounds (scalar subqueries)
    and the binning read the small pairs table.
    """
    from roadflow.session import checkpoint_dir

    values = sel.where(F.col(column).isNotNull()).groupBy(column).agg(F.sum(copies(sel)).alias("w"))
    checkpoint_dir(sel.sparkSession)
    values = values.checkpoint()
    lo = values.agg(F.min(column)).scalar()
    hi = values.agg(F.max(column)).scalar()
    width = (hi - lo) / F.lit(float(bins))
    raw_bin = F.floor((F.col(column) - lo) / width).cast("int") + 1
    bin_no = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins)))
    counted = values.select(bin_no.alias("bin"), "w").groupBy("bin").agg(F.sum("w").alias("rows"))
    return counted.select(
        F.col("bin").cast("int").alias("bin"),
        (lo + (F.col("bin") - 1) * width).alias("bin_lo"),
        (lo + F.col("bin") * width).alias("bin_hi"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def sample_rows(df: DataFrame, n: int, seed: int | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows drawn uniformly without
    replacement.

    Every row gets an independent uniform key and the n smallest keys win.
    To keep the final top-n small, rows are first kept only when their key
    is below ``p``, chosen so that the kept rows exceed n by ten standard
    deviations; the n smallest keys are then certainly among them. Should
    fewer than n rows pass (practically never), every row is used, so the
    sample is always exact and uniform. The final merge sees about n rows,
    not n rows from every task.
    """
    keyed = df.withColumn("_u", F.rand(seed) if seed is not None else F.rand())
    total = df.count()
    if total <= n:
        return df
    share = (n + 10.0 * (n ** 0.5) + 100.0) / total
    if share < 1.0:
        from roadflow.session import checkpoint_dir

        checkpoint_dir(df.sparkSession)
        candidates = keyed.where(F.col("_u") < share).checkpoint()
        if candidates.count() >= n:
            keyed = candidates
    return keyed.orderBy("_u").limit(n).drop("_u")


def sampled_travel_time_histogram(sel: DataFrame, n: int = 100_000, bins: int = HISTOGRAM_BINS,
                                  seed: int | None = None) -> DataFrame:
    """The histogram over a uniform sample of at most ``n`` rows."""
    return travel_time_histogram(sample_rows(sel, n, seed), bins)


def junction_pair_counts(sel: DataFrame) -> DataFrame:
    """Rows per directed (junction_start, junction_end), both non-NULL."""
    return (
        sel.where(F.col("junction_start").isNotNull() & F.col("junction_end").isNotNull())
        .groupBy("junction_start", "junction_end")
        .agg(_rows(sel).cast("bigint").alias("rows"))
    )


def top_junction_pairs(sel: DataFrame, k: int = 10) -> DataFrame:
    counts = junction_pair_counts(sel)
    return _ranked(counts, [F.desc("rows"), F.asc("junction_start"), F.asc("junction_end")], k)


def _top_by_rows(sel: DataFrame, column: str, k: int, count_name: str) -> DataFrame:
    counts = sel.where(F.col(column).isNotNull()).groupBy(column).agg(_rows(sel).cast("bigint").alias(count_name))
    return _ranked(counts, [F.desc(count_name), F.asc(column)], k)


def top_start_junctions(sel: DataFrame, k: int = 10) -> DataFrame:
    """Start junctions with the most rows (a row count, not summed trips)."""
    return _top_by_rows(sel, "junction_start", k, "trip_count")


def top_end_junctions(sel: DataFrame, k: int = 10) -> DataFrame:
    """End junctions with the most rows (a row count, not summed trips)."""
    return _top_by_rows(sel, "junction_end", k, "trip_count")


def route_stats(sel: DataFrame) -> DataFrame:
    """Per non-NULL route: plain mean of ``avg_travel_time`` and summed ``trip_count``."""
    return (
        sel.where(F.col("route").isNotNull())
        .groupBy("route")
        .agg(_mean(sel).alias("avg_travel_time"), _volume(sel).alias("trip_count"))
    )


def slowest_routes(sel: DataFrame, k: int = 10) -> DataFrame:
    """The k routes with the highest mean travel time, ties by ascending route."""
    return _ranked(route_stats(sel), [F.desc("avg_travel_time"), F.asc("route")], k)


def top_routes(sel: DataFrame, k: int = 3) -> DataFrame:
    """The k routes with the most rows, ties by ascending route."""
    return _top_by_rows(sel, "route", k, "rows")


def daily_top_routes(sel: DataFrame, k: int = 3) -> DataFrame:
    """Daily mean travel time of the k busiest routes of the selection.
    The top-k list has at most k rows, so it is broadcast for the semi join."""
    top = F.broadcast(top_routes(sel, k).select(F.col("route").alias("top_route")))
    kept = sel.join(top, sel.route == top.top_route, "left_semi")
    return kept.groupBy("date", "route").agg(_mean(sel).alias("avg_travel_time"))


def daily_route_trend(sel_for_route: DataFrame) -> DataFrame:
    """Daily mean travel time of a selection already narrowed to one route."""
    return sel_for_route.groupBy("date").agg(_mean(sel_for_route).alias("avg_travel_time"))


def filter_options(frame: DataFrame) -> DataFrame:
    """The trip-type and route choices, numbered from 1 in ascending order per
    kind. The distinct values are few (one per type and route), so the
    numbering window runs on the already-aggregated values."""
    types = frame.where(F.col("trip_type").isNotNull()).select(
        F.lit("trip_type").alias("option_kind"), F.col("trip_type").alias("value"),
        F.lit(None).cast("bigint").alias("number"),
    )
    routes = frame.where(F.col("route").isNotNull()).select(
        F.lit("route").alias("option_kind"), F.col("route").cast("string").alias("value"),
        F.col("route").cast("bigint").alias("number"),
    )
    options = types.unionByName(routes).distinct()
    order = Window.partitionBy("option_kind").orderBy(F.col("number").asc_nulls_first(), F.col("value"))
    return options.select("option_kind", "value", F.row_number().over(order).cast("int").alias("position"))


def date_bounds(frame: DataFrame) -> DataFrame:
    """First and last date of the frame (NULLs when it is empty)."""
    return frame.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def preview_rows(sel: DataFrame, n: int = 100, route_attributes: DataFrame | None = None,
                 broadcast_attributes: bool = False) -> DataFrame:
    """The first n rows of the selection in a total order over every column,
    ascending, NULLs first; identical rows both appear.

    With a compact selection and its route attributes, only the first n
    compact rows (in the same order, without the link columns) are expanded:
    every compact row stands for at least one frame row, so the first n
    frame rows come from them.
    """
    order = [F.col(c).asc_nulls_first() for c in FRAME_COLUMNS]
    if "copies" in sel.columns and route_attributes is not None:
        from roadflow.operators.frame import expand

        head = [F.col(c).asc_nulls_first() for c in FRAME_COLUMNS if c not in ("link", "direction_name")]
        sel = expand(sel.orderBy(*head).limit(n), route_attributes, broadcast_attributes)
    return _ranked(sel.select(*FRAME_COLUMNS), order, n, name="position")


def default_routes(trips: DataFrame, n: int = 3) -> DataFrame:
    """The n smallest distinct non-NULL routes of ``trips``."""
    routes = trips.where(F.col("route").isNotNull()).select("route").distinct()
    return _ranked(routes, [F.asc("route")], n, name="position")


def daily_travel_time_for_routes(fact: DataFrame, routes: list[int]) -> DataFrame:
    """Daily plain mean of ``avg_travel_time`` over the fact rows of the
    chosen routes, pooled across them; undated rows are ignored. The list is a
    filter that reaches the scan."""
    rows = fact.where(F.col("date").isNotNull() & F.col("route").isin(routes))
    return rows.groupBy("date").agg(F.avg("avg_travel_time").alias("avg_travel_time"))


def route_volume(fact: DataFrame, routes: list[int]) -> DataFrame:
    """Summed ``trip_count`` per chosen route over all its fact rows, undated ones included."""
    return fact.where(F.col("route").isin(routes)).groupBy("route").agg(F.sum("trip_count").cast("bigint").alias("trip_count"))


def fact_row_cap(fact: DataFrame, n: int = 200_000) -> DataFrame:
    """Any ``min(n, rows)`` fact rows, unchanged; which ones is left open."""
    return fact.limit(n)
