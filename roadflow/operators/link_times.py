"""Travel times of route links: speeds, whole journeys, and before against after.

Every job here first sums the observations up per link (and hour of day). That
leaves at most one row per link and hour, whatever the number of observations,
and all joins come after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.geometry import is_line, line_length
from roadflow.functions.stamps import valid_stamp

LINK = ("route", "link", "direction")


def link_observations(stg_trips: DataFrame) -> DataFrame:
    """Staged observations that tell a link's travel time at a known moment:
    valid stamp, travel time, route, link and direction all present. Adds
    ``hour`` (0-23) and ``day``, the stamp's date as ``YYYYMMDD`` text."""
    stamp = F.col("trip_timestamp")
    return stg_trips.where(valid_stamp(stamp)).dropna(subset=[*LINK, "stt"]).select(
        "*", F.substring(stamp, 10, 2).cast("int").alias("hour"), F.substring(stamp, 1, 8).alias("day"))


def link_speeds(stg_trips: DataFrame, stg_routes: DataFrame) -> DataFrame:
    """Length, mean travel time and average speed of every distinct link with a
    direction and a well-formed line. Travel times count whatever their stamp;
    a link without any has no speed, nor has one with a mean of zero."""
    links = stg_routes.where(F.col("direction").isNotNull() & is_line("wkt")).select(*LINK, "wkt").distinct()
    means = stg_trips.where("stt is not null").groupBy(*LINK).agg(F.avg("stt").alias("mean_stt"))
    return links.withColumn("length_m", line_length("wkt")).join(means, [*LINK], "left").select(
        *LINK, "wkt", "length_m", "mean_stt",
        F.when(F.col("mean_stt") != 0, 3.6 * F.col("length_m") / F.col("mean_stt")).alias("speed_kmh"))


def journey_times(stg_trips: DataFrame, dim_routes: DataFrame) -> DataFrame:
    """Per route, direction and hour of day: the time over the whole route, as
    the sum of its links' mean times. It is NULL while a link lacks an
    observation at that hour; ``observed_links`` of ``links`` have one. An hour
    without any observed link has no row."""
    links = dim_routes.where("direction is not null").select(*LINK).distinct()
    lengths = links.groupBy("route", "direction").agg(F.count(F.lit(1)).alias("links"))
    times = link_observations(stg_trips).groupBy(*LINK, "hour").agg(F.avg("stt").alias("link_time"))
    hours = times.join(links, [*LINK]).groupBy("route", "direction", "hour").agg(
        F.count(F.lit(1)).alias("observed_links"), F.sum("link_time").alias("total"))
    return hours.join(lengths, ["route", "direction"]).select(
        "route", "direction", "hour", "links", "observed_links",
        F.when(F.col("observed_links") == F.col("links"), F.col("total")).alias("journey_time"))


def before_and_after(stg_trips: DataFrame, change_date: str) -> DataFrame:
    """How each route's travel times changed on ``change_date``
    (``YYYY-MM-DD``, the first day after the change).

    Links are compared with themselves at the same hour of day, and only where
    both periods have observations. The earlier means are weighted by the later
    traffic, so that traffic moving between links or hours is no change.
    """
    later = F.col("day") >= change_date.replace("-", "")
    cells = link_observations(stg_trips).groupBy(*LINK, "hour").agg(
        F.count_if(~later).alias("n_before"), F.avg(F.when(~later, F.col("stt"))).alias("mean_before"),
        F.count_if(later).alias("n_after"), F.avg(F.when(later, F.col("stt"))).alias("mean_after"),
    ).where("n_before > 0 and n_after > 0")

    def weighted(mean: str) -> F.Column:
        return F.sum(F.col(mean) * F.col("n_after")) / F.sum("n_after")

    return cells.groupBy("route").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("n_after").alias("after_rows"),
        weighted("mean_before").alias("before_stt"), weighted("mean_after").alias("after_stt"),
    ).withColumn("change_ratio", F.when(F.col("before_stt") != 0, F.col("after_stt") / F.col("before_stt")))
