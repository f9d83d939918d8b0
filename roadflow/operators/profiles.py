"""Travel-time profiles by hour of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.stamps import valid_stamp

LINK_HOUR = ("route", "link", "direction", "hour")


def link_profile(stg_trips: DataFrame) -> DataFrame:
    """Per route, link, direction and hour: observations, mean travel time and
    the smallest observed one that at least 90 % of the observations keep to.

    Equal travel times are counted before the ranking, so a busy link's
    ranking holds distinct travel times, not observations. Rows without a
    valid stamp or with a missing key or travel time are left out.
    """
    rows = stg_trips.where(valid_stamp("trip_timestamp")).dropna(subset=["route", "link", "direction", "stt"])
    hour = F.substring("trip_timestamp", 10, 2).cast("int")
    counted = rows.groupBy("route", "link", "direction", hour.alias("hour"), "stt").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*LINK_HOUR)
    ranked = counted.select("*", F.sum("n").over(group).alias("total"), F.sum("n").over(group.orderBy("stt")).alias("upto"))
    return ranked.groupBy(*LINK_HOUR).agg(
        F.sum("n").alias("observations"),
        (F.sum(F.col("stt") * F.col("n")) / F.sum("n")).alias("mean_stt"),
        F.min(F.when(F.col("upto") * 10 >= F.col("total") * 9, F.col("stt"))).alias("p90_stt"),
    )
