"""The fastest way round every road section, were it closed."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.sizing import rows_at_most
from roadflow.session import checkpoint_dir

# Largest network, in directed sections, that every task holds. A country's has
# fewer; the number does not grow with the observations.
MAX_SECTIONS = 1_000_000


def sections(stg_trips: DataFrame, stg_junctions: DataFrame) -> DataFrame:
    """Directed pairs of different known junctions with their observations and
    mean travel time, whatever the stamps."""
    known = stg_junctions.select("junction_id").distinct()
    means = stg_trips.where("stt is not null and tcs1 != tcs2").groupBy("tcs1", "tcs2").agg(
        F.count(F.lit(1)).alias("observations"), F.avg("stt").alias("travel_time"))
    for end in ("tcs1", "tcs2"):
        means = means.join(known.withColumnRenamed("junction_id", end), end, "left_semi")
    return means.select("tcs1", "tcs2", "observations", "travel_time")


def way_round(roads: dict[int, list[tuple[int, float]]], start: int, end: int) -> float | None:
    """Time of the fastest way from ``start`` to ``end`` but the direct section."""
    best, reached = {start: 0.0}, [(0.0, start)]
    while reached:
        time, at = heappop(reached)
        if at == end:
            return time
        if time > best[at]:
            continue
        for to, more in roads.get(at, ()):
            if (at, to) != (start, end) and time + more < best.get(to, float("inf")):
                best[to] = time + more
                heappush(reached, (time + more, to))
    return None


def detours(network: DataFrame) -> DataFrame:
    """``network`` (see ``sections``) with each section's ``detour_time``, NULL
    if there is no other way, and its ratio to the section's own time.

    Sections are dealt over the tasks, each of which searches the whole network.
    """
    spark = network.sparkSession
    checkpoint_dir(spark)
    network = network.checkpoint()
    if not rows_at_most(network, MAX_SECTIONS):
        raise ValueError(f"the network has more than {MAX_SECTIONS} sections")
    roads: dict[int, list[tuple[int, float]]] = {}
    for row in network.toLocalIterator():
        roads.setdefault(row.tcs1, []).append((row.tcs2, row.travel_time))
    shared = spark.sparkContext.broadcast(roads)

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            times = [way_round(shared.value, a, b) for a, b in zip(part.tcs1.tolist(), part.tcs2.tolist())]
            yield part.assign(detour_time=pd.array(times, dtype="Float64"))

    tasks = max(spark.sparkContext.defaultParallelism, 1) * 4
    found = network.repartition(tasks, "tcs1", "tcs2").mapInPandas(
        search, "tcs1 int, tcs2 int, observations bigint, travel_time double, detour_time double")
    return found.withColumn("detour_ratio", F.when(F.col("travel_time") != 0, F.col("detour_time") / F.col("travel_time")))
