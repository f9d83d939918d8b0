"""The dashboard's four headline figures.

All four come out of one pass over the selection: a grouping-sets aggregate
computes the per-hour volumes, the per-route row counts and the overall
totals together (one partial aggregate, one shuffle of small partial
results), and a final global aggregate picks the peak hour and the busiest
route with ``min_by`` on an ordering that encodes the tie rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.frame import copies

KPI_COLUMNS = ("total_trips", "average_travel_time", "peak_hour", "busiest_route")


def kpis(sel: DataFrame, weighted: bool = False) -> DataFrame:
    """One row: total_trips, average_travel_time, peak_hour, busiest_route.

    Plain (``weighted=False``): total_trips counts rows, the average is the
    unweighted mean of ``avg_travel_time``, the peak hour has the largest
    summed ``trip_count`` (earliest wins a tie) and the busiest route the most
    rows (lowest wins a tie). Weighted: trips are summed ``trip_count``, the
    average is weighted by it, and the busiest route has the largest summed
    ``trip_count``. An empty selection gives 0 and NULLs.

    ``sel`` may be a compact frame (``frame.compact_frame``): each row then
    counts ``copies`` times.
    """
    w = copies(sel)
    tc = F.col("trip_count")
    att = F.col("avg_travel_time")
    cells = sel.groupingSets([["hour"], ["route"], []], "hour", "route").agg(
        F.sum(w).alias("n"),
        F.sum(tc * w).alias("volume"),
        F.sum(att * w).alias("att_sum"),
        F.sum(F.when(att.isNotNull(), w)).alias("att_n"),
        F.sum(att * tc * w).alias("att_weighted"),
        F.sum(F.when(att.isNotNull(), tc * w)).alias("att_weight"),
        F.grouping_id().alias("gid"),
    )
    # grouping_id bits: hour is the high bit, route the low bit.
    by_hour = F.col("gid") == 1
    by_route = (F.col("gid") == 2) & F.col("route").isNotNull()
    overall = F.col("gid") == 3
    route_size = F.col("volume") if weighted else F.col("n")
    if weighted:
        total = F.coalesce(F.max(F.when(overall, F.col("volume"))), F.lit(0)).cast("bigint")
        average = F.max(F.when(overall, F.try_divide(F.col("att_weighted"), F.col("att_weight"))))
    else:
        total = F.coalesce(F.max(F.when(overall, F.col("n"))), F.lit(0)).cast("bigint")
        average = F.max(F.when(overall, F.try_divide(F.col("att_sum"), F.col("att_n"))))
    peak = F.min_by(F.when(by_hour, F.col("hour")), F.when(by_hour, F.struct(-F.col("volume"), F.col("hour"))))
    busiest = F.min_by(F.when(by_route, F.col("route")), F.when(by_route, F.struct(-route_size, F.col("route"))))
    return cells.agg(
        total.alias("total_trips"),
        average.alias("average_travel_time"),
        peak.cast("int").alias("peak_hour"),
        busiest.cast("int").alias("busiest_route"),
    )


def kpi_labels(kpi_row: DataFrame) -> DataFrame:
    """The figures as the dashboard prints them: ``1,234``, ``187.3 sec``,
    ``8:00``, ``Route 46``; a NULL figure gives a NULL label."""
    avg = F.col("average_travel_time")
    return kpi_row.select(
        F.when(F.col("total_trips").isNotNull(), F.format_number(F.col("total_trips"), 0)).alias("total_trips_label"),
        F.when(avg.isNotNull(), F.concat(one_decimal_text("average_travel_time"), F.lit(" sec")))
        .alias("average_label"),
        F.when(F.col("peak_hour").isNotNull(), F.concat(F.col("peak_hour").cast("string"), F.lit(":00")))
        .alias("peak_hour_label"),
        F.when(F.col("busiest_route").isNotNull(), F.concat(F.lit("Route "), F.col("busiest_route").cast("string")))
        .alias("busiest_route_label"),
    )


# Exact one-decimal rounding of a double, ties to even on its binary value.
# The magnitude a is scaled by 2^k (exact for a double) into a 64-bit integer
# n with a = n / 2^k, so a * 10 = n * 10 / 2^k is split into an integer
# quotient and remainder without any rounding; the remainder against half of
# 2^k decides the rounding, and an exact half rounds to the even quotient.
# k = 53 - floor(log2(a)) leaves one spare bit, so n stays integral even when
# log2 is off by one at a power of two. Values below 2^-8 round to 0.0.
_ONE_DECIMAL_SQL = """
CASE
  WHEN {v} IS NULL OR isnan({v}) THEN NULL
  WHEN abs({v}) >= 1099511627776D THEN format_number({v}, 1)
  ELSE concat(
    CASE WHEN {v} < 0 THEN '-' ELSE '' END,
    CAST(q DIV 10 AS STRING), '.', CAST(q % 10 AS STRING))
END
"""


def one_decimal_text(column: str):
    """Text of a double column rounded to one decimal place, ties to even on
    the exact binary value (``0.25`` gives ``0.2``, ``0.35`` gives ``0.3``)."""
    v = f"`{column}`"
    a = f"abs({v})"
    k = f"(53 - CAST(floor(log2({a})) AS INT))"
    p = f"shiftleft(1L, {k})"
    t = f"(CAST({a} * pow(2D, {k}) AS BIGINT) * 10L)"
    q0 = f"({t} DIV {p})"
    r = f"({t} - {q0} * {p})"
    q = (
        f"(CASE WHEN {a} < 0.00390625D THEN 0L ELSE {q0} + "
        f"CASE WHEN 2L * {r} > {p} THEN 1L WHEN 2L * {r} < {p} THEN 0L ELSE {q0} % 2L END END)"
    )
    return F.expr(_ONE_DECIMAL_SQL.format(v=v).replace("q DIV", f"{q} DIV").replace("q %", f"{q} %"))
