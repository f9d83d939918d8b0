"""Forecasting link travel times by date and hour of day.

A prediction is the link's level times the city's effect of the hour on such a
day (working day or weekend), drawn towards what the link itself showed at that
hour as its observations grow in number. Every estimate is shrunk: it starts
from the next broader one, which counts as some imagined observations, so a
link seen once is not taken at its word.

The past is summed up once per link, kind of day and hour. All effects are
fitted on that table, whose size depends on the network alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.values import STT_HIGH, STT_LOW
from roadflow.operators.link_times import LINK, link_observations
from roadflow.session import checkpoint_dir

# Imagined observations behind each prior: of the city's mean for a link's
# level, of no effect for an hour, of the hour's effect for it on a kind of day,
# and of level times effect for a link at an hour.
LEVEL_PRIOR = 1
HOUR_PRIOR = 100
DAY_PRIOR = 1000
CELL_PRIOR = 100


def forecast(stg_trips: DataFrame, from_date: str) -> DataFrame:
    """Observed and predicted mean travel time per link, date and hour of day
    from ``from_date`` (``YYYY-MM-DD``) on.

    Predictions come from earlier observations alone. A link without any gets
    the city's mean times the hour's effect. Without any earlier observation at
    all, the middle of the valid range is predicted everywhere.
    """
    checkpoint_dir(stg_trips.sparkSession)
    day = F.to_date("day", "yyyyMMdd")
    rows = link_observations(stg_trips).withColumn("weekend", F.dayofweek(day).isin(1, 7))
    start = from_date.replace("-", "")
    past = rows.where(F.col("day") < start).groupBy(*LINK, "weekend", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stt").alias("total")).checkpoint()
    city = past.agg(F.sum("total") / F.sum("n")).first()[0]
    city = (STT_LOW + STT_HIGH) / 2 if city is None else city

    def levels(cells: DataFrame, expected: F.Column) -> DataFrame:
        """Per link its level: total time over what a level of 1 would give."""
        return cells.groupBy(*LINK).agg(
            ((F.sum("total") + LEVEL_PRIOR * city) / (F.sum(expected) + LEVEL_PRIOR)).alias("level"))

    effects = hour_effects(past.join(levels(past, F.col("n")), [*LINK]), city)
    fitted = levels(past.join(F.broadcast(effects), ["weekend", "hour"]), F.col("n") * F.col("effect"))

    later = rows.where(F.col("day") >= start).groupBy(*LINK, day.alias("date"), "hour", "weekend").agg(
        F.count(F.lit(1)).alias("observations"), F.avg("stt").alias("observed_stt"))
    usual = F.coalesce("level", F.lit(city)) * F.coalesce("effect", F.lit(1.0))
    own_n, own_total = F.coalesce("n", F.lit(0)), F.coalesce("total", F.lit(0.0))
    return later.join(F.broadcast(effects), ["weekend", "hour"], "left") \
        .join(fitted, [*LINK], "left").join(past, [*LINK, "weekend", "hour"], "left").select(
            *LINK, "date", "hour", "observations", "observed_stt",
            ((own_total + CELL_PRIOR * usual) / (own_n + CELL_PRIOR)).alias("predicted_stt"))


def hour_effects(cells: DataFrame, city: float) -> DataFrame:
    """Per kind of day and hour, at most 48 rows: the factor by which travel
    times differ from the links' levels."""
    sums = cells.groupBy("weekend", "hour").agg(
        F.sum("total").alias("total"), F.sum(F.col("n") * F.col("level")).alias("expected"))
    same_hour = Window.partitionBy("hour")
    prior, day_prior = HOUR_PRIOR * max(city, 1.0), DAY_PRIOR * max(city, 1.0)
    hour = (F.sum("total").over(same_hour) + prior) / (F.sum("expected").over(same_hour) + prior)
    return sums.withColumn("of_hour", hour).select(
        "weekend", "hour",
        ((F.col("total") + day_prior * F.col("of_hour")) / (F.col("expected") + day_prior)).alias("effect"))
