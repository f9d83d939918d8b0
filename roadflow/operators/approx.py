"""Approximate aggregates with stated error bounds.

All three are single aggregation passes with partial (map-side) state, so a
route holding a large share of the observations is summarised in every task
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions import stamps as S
from roadflow.operators.frame import copies
from roadflow.operators.sizing import all_at_most, maybe_broadcast
from roadflow.session import checkpoint_dir

# Rank accuracy of the quantile sketch: a returned value's rank is within
# observations / QUANTILE_ACCURACY of the exact rank.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Routes whose sketch estimate is below this are recounted exactly, which
# makes every small count exact (the sketch is far closer than 10x).
EXACT_BELOW = 1_000


def travel_time_quantiles(stg_trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per route: exact observation count and approximate median and 90th
    percentile of ``stt`` (each an observed value)."""
    rows = stg_trips.where(F.col("route").isNotNull() & F.col("stt").isNotNull())
    q = F.percentile_approx("stt", [0.5, 0.9], accuracy)
    return rows.groupBy("route").agg(F.count(F.lit(1)).alias("observations"), q.alias("q")).select(
        "route", "observations", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def observed_minutes(trips_raw: DataFrame, rsd: float = DISTINCT_RSD, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Per route: estimated number of distinct valid stamps.

    A HyperLogLog sketch per route gives the estimate in one pass; routes
    estimated below ``exact_below`` are recounted exactly over their own rows
    (a semi join to that short route list), so small counts are exact.
    """
    valid = trips_raw.where(F.col("route").isNotNull() & S.valid_stamp("timestamp")).select(
        "route", F.col("timestamp").alias("stamp")
    )
    checkpoint_dir(trips_raw.sparkSession)
    # One row per route, used three times below.
    sketch = valid.groupBy("route").agg(F.approx_count_distinct("stamp", rsd).alias("estimate")).checkpoint()
    small = sketch.where(F.col("estimate") < exact_below).select(F.col("route").alias("small_route"))
    small = maybe_broadcast(small, all_at_most([small]))
    exact = (
        valid.join(small, valid.route == small.small_route, "left_semi")
        .groupBy("route")
        .agg(F.count_distinct("stamp").alias("exact"))
    )
    return sketch.join(exact, "route", "left").select(
        "route", F.coalesce(F.col("exact"), F.col("estimate")).cast("bigint").alias("minutes")
    )


def frequent_pairs(sel: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Directed junction pairs whose share of the selection may reach
    ``support``, with counts within ``error`` of the truth.

    The pair counts are aggregated partially per task and exactly overall:
    the number of distinct pairs is bounded by the junction network, not by
    the observations, so exact counting is cheaper than a sketch here. Pairs
    are kept from ``support - error / 2`` of the total up, so every pair at
    or above ``support`` is listed and none below ``support - error`` is.
    """
    pairs = sel.where(F.col("junction_start").isNotNull() & F.col("junction_end").isNotNull())
    counts = pairs.groupBy("junction_start", "junction_end").agg(F.sum(copies(sel)).cast("bigint").alias("rows"))
    # Materialise the pair counts once: the total below is a scalar subquery
    # that would otherwise recompute the selection.
    checkpoint_dir(sel.sparkSession)
    counts = counts.checkpoint()
    total = counts.agg(F.sum("rows")).scalar()
    return counts.where(F.col("rows") >= total * (support - error / 2))
