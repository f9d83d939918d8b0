"""Congestion of road sections: when it lasted, and where it backed up.

A section is a directed pair of junctions. Times are minutes since 1970 until
the last step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.stamps import MINUTES_A_DAY, minute_time, stamp_minute

SECTION = ("tcs1", "tcs2")
# Length of the time slots in which overlapping episodes are looked for.
SLOT_MINUTES = 180


def usual_times(rows: DataFrame) -> DataFrame:
    """Per section the smallest travel time that at least half of its rows do
    not exceed. Equal times are counted first, so a busy section is ranked by
    distinct times, not rows."""
    counted = rows.groupBy(*SECTION, "stt").agg(F.count(F.lit(1)).alias("n"))
    section = Window.partitionBy(*SECTION)
    ranked = counted.select("*", F.sum("n").over(section).alias("all"), F.sum("n").over(section.orderBy("stt")).alias("upto"))
    return ranked.where("2 * upto >= all").groupBy(*SECTION).agg(F.min("stt").alias("usual_stt"))


def joined_runs(pieces: DataFrame, scope: tuple[str, ...], hold: int) -> DataFrame:
    """Unite neighbouring pieces of the same kind (``slow`` or not) within
    ``scope``; slow ones only if the later starts while the earlier holds."""
    order = Window.partitionBy(*scope).orderBy("start")
    before = F.lag(F.struct("last", "slow")).over(order)
    apart = (before["slow"] != F.col("slow")) | (F.col("slow") & (F.col("start") - before["last"] > hold))
    numbered = pieces.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")) \
        .withColumn("run", F.sum("apart").over(order))
    return numbered.groupBy(*scope, "run").agg(
        F.min("start").alias("start"), F.max("last").alias("last"), F.bool_or("slow").alias("slow"),
        F.sum("slow_minutes").alias("slow_minutes"), F.first("usual_stt").alias("usual_stt"),
        F.max("max_stt").alias("max_stt")).drop("run")


def episodes(stg_trips: DataFrame, factor: float = 1.5, hold: int = 60) -> DataFrame:
    """Longest stretches in which a section was congested.

    A minute with rows is slow if all of them exceed ``factor`` times the
    section's usual travel time. From then on the section is congested until
    its next minute with rows, but for ``hold`` minutes at most.

    Runs of slow and other minutes are found within each day of a section and
    then united where days meet, so a day is the most that one task must sort
    minute by minute.
    """
    rows = stg_trips.dropna(subset=[*SECTION, "stt"]).select(
        *SECTION, "stt", stamp_minute("trip_timestamp").alias("minute")).where("minute is not null")
    minutes = rows.groupBy(*SECTION, "minute").agg(F.min("stt").alias("min_stt"), F.max("stt").alias("max_stt"))
    slow = F.col("min_stt") > factor * F.col("usual_stt")
    pieces = minutes.join(usual_times(rows), [*SECTION]).select(
        *SECTION, F.floor(F.col("minute") / MINUTES_A_DAY).alias("day"),
        F.col("minute").alias("start"), F.col("minute").alias("last"), slow.alias("slow"),
        slow.cast("bigint").alias("slow_minutes"), "usual_stt", "max_stt")
    runs = joined_runs(joined_runs(pieces, (*SECTION, "day"), hold), SECTION, hold)
    following = F.lead("start").over(Window.partitionBy(*SECTION).orderBy("start"))
    return runs.withColumn("end", F.least(F.col("last") + hold, following)).where("slow").select(
        *SECTION, "start", "end", "slow_minutes", "usual_stt", "max_stt")


def dated(found: DataFrame) -> DataFrame:
    """Episodes with their times as timestamps without a zone."""
    return found.select(*SECTION, minute_time("start").alias("start_time"), minute_time("end").alias("end_time"),
                        "slow_minutes", "usual_stt", "max_stt")


def spread(found: DataFrame) -> DataFrame:
    """Pairs of episodes on adjoining sections (a, b) and (b, c), c not a, that
    last at the same time for a minute or more.

    Episodes are dealt to every time slot they touch and meet by junction and
    slot. A pair counts only in the slot in which its overlap begins, so each
    appears once.
    """
    def slot(minute: str | F.Column) -> F.Column:
        return F.floor((F.col(minute) if isinstance(minute, str) else minute) / SLOT_MINUTES)

    dealt = found.select(*SECTION, "start", "end", F.explode(F.sequence(slot("start"), slot(F.col("end") - 1))).alias("slot"))
    up = dealt.select("slot", "tcs1", "tcs2", F.col("start").alias("up_start"), F.col("end").alias("up_end"))
    down = dealt.select("slot", F.col("tcs1").alias("tcs2"), F.col("tcs2").alias("tcs3"),
                        F.col("start").alias("down_start"), F.col("end").alias("down_end"))
    begin, end = F.greatest("up_start", "down_start"), F.least("up_end", "down_end")
    return up.join(down, ["tcs2", "slot"]).where(
        (F.col("tcs3") != F.col("tcs1")) & (begin < end) & (slot(begin) == F.col("slot"))
    ).select("tcs1", "tcs2", "tcs3", minute_time("up_start").alias("upstream_start"),
             minute_time("down_start").alias("downstream_start"), (end - begin).alias("overlap_minutes"))
