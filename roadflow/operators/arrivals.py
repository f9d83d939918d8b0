"""Newly delivered observations: how late they are, and what their link last showed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.stamps import MINUTES_A_DAY, minute_time, stamp_minute
from roadflow.functions.values import null_outside
from roadflow.operators.link_times import LINK


def lateness(arrivals: DataFrame) -> DataFrame:
    """Per arrival batch and whole days of delay behind the batch's newest
    stamp, the number of late observations.

    A batch without late observations has one row with 0 of them and no
    ``days_late``. Observations are counted per batch and minute before batches
    are looked at whole, so a large batch never lies in one task.
    """
    counted = arrivals.groupBy("batch_id", stamp_minute("timestamp").alias("minute")).agg(F.count(F.lit(1)).alias("n"))
    newest = counted.groupBy("batch_id").agg(F.max("minute").alias("newest"))
    late = counted.join(newest, "batch_id").where("minute < newest").groupBy(
        "batch_id", F.floor((F.col("newest") - F.col("minute")) / MINUTES_A_DAY).cast("int").alias("days_late"),
    ).agg(F.sum("n").alias("observations"))
    return newest.join(late, "batch_id", "left").select(
        "batch_id", minute_time("newest").alias("newest_stamp"), "days_late",
        F.coalesce("observations", F.lit(0)).cast("bigint").alias("observations"))


def link_readings(observations: DataFrame) -> DataFrame:
    """Raw observations that count as a reading of a link: valid stamp, travel
    time within bounds, route, link and direction present. Adds ``minute``."""
    return observations.withColumns({"minute": stamp_minute("timestamp"), "stt": null_outside("stt")}) \
        .dropna(subset=[*LINK, "minute", "stt"])


def with_last_reading(arrivals: DataFrame, past: DataFrame) -> DataFrame:
    """Every reading in ``arrivals`` beside the last earlier one of the same
    link in ``past`` (the mean, if that minute has several).

    An as-of join in two levels. Past readings and the minutes asked for are
    merged into one row per link and minute and sorted within each day of a
    link, where a row takes over the last reading before it. Days then pass on
    their last reading, one small row each, to the first rows of later days. So
    the busiest link is spread over as many tasks as it has days.
    """
    asked = link_readings(arrivals)
    moments = link_readings(past).select(*LINK, "minute", "stt", F.lit(False).alias("asked")).unionByName(
        asked.select(*LINK, "minute", F.lit(None).cast("double").alias("stt"), F.lit(True).alias("asked"))
    ).groupBy(*LINK, "minute").agg(F.avg("stt").alias("mean_stt"), F.bool_or("asked").alias("asked")).select(
        *LINK, "minute", "asked", F.floor(F.col("minute") / MINUTES_A_DAY).alias("day"),
        F.when(F.col("mean_stt").isNotNull(), F.struct("minute", "mean_stt")).alias("reading"))

    def before(*scope: str, order: str) -> Window:
        return Window.partitionBy(*scope).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    same_day = moments.withColumn("last", F.last("reading", ignorenulls=True).over(before(*LINK, "day", order="minute")))
    carried = moments.groupBy(*LINK, "day").agg(F.max("reading").alias("reading")).select(
        *LINK, "day", F.last("reading", ignorenulls=True).over(before(*LINK, order="day")).alias("carried"))
    found = same_day.where("asked").join(carried, [*LINK, "day"]).select(
        *LINK, "minute", F.coalesce("last", "carried").alias("last"))
    return asked.join(found, [*LINK, "minute"]).select(
        "batch_id", *LINK, minute_time("minute").alias("trip_time"), "stt",
        minute_time("last.minute").alias("last_time"), F.col("last.mean_stt").alias("last_stt"))
