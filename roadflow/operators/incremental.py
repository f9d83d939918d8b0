"""The fact table kept as mergeable partial aggregates.

A mean cannot be merged with another mean, but a (count, sum) pair can. The
fact state keeps, per fact grain: the number of copies, the sum, maximum and
minimum of ``stt`` and the sum of ``acc_stt`` (NULL while no copy has one).
Two states merge by adding counts and sums and taking the larger maximum and
smaller minimum, so a new batch of observations is folded into an existing
fact without revisiting the old observations, and however late an
observation's stamp is, it lands in its own group.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators.fact import FACT_COLUMNS, FACT_GRAIN, enriched_trips, grouped_trips
from roadflow.session import join_path
from roadflow.sources import storage

STATE_COLUMNS = (*FACT_GRAIN, "trip_count", "stt_sum", "max_travel_time", "min_travel_time",
                 "total_accumulated_stt")
STATE_SCHEMA = (
    "date string, time string, route int, trip_type string, junction_start string, junction_end string, "
    "trip_count bigint, stt_sum double, max_travel_time double, min_travel_time double, "
    "total_accumulated_stt double"
)


@dataclass(frozen=True)
class StateLayout:
    """What a stored state holds: group keys, and for every measure the
    aggregate that merges two partial values of it."""

    schema: str
    keys: tuple[str, ...]
    merges: dict[str, Callable[[str], Column]]


FACT_STATE = StateLayout(STATE_SCHEMA, FACT_GRAIN, {
    "trip_count": F.sum, "stt_sum": F.sum, "max_travel_time": F.max, "min_travel_time": F.min,
    "total_accumulated_stt": F.sum,
})


def partial_state(stg_trips: DataFrame, dim_routes: DataFrame, dim_junctions: DataFrame,
                  broadcast_dims: bool = False) -> DataFrame:
    """The fact state of a set of staged observations (grouped on compact
    keys when the dimensions are proven small)."""
    measures = [
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("stt").alias("stt_sum"),
        F.max("stt").alias("max_travel_time"),
        F.min("stt").alias("min_travel_time"),
        F.sum("acc_stt").alias("total_accumulated_stt"),
    ]
    if broadcast_dims:
        return grouped_trips(stg_trips, dim_routes, dim_junctions, measures).select(*STATE_COLUMNS)
    enriched = enriched_trips(stg_trips, dim_routes, dim_junctions, broadcast_dims)
    return enriched.groupBy(*FACT_GRAIN).agg(*measures).select(*STATE_COLUMNS)


def merge_states(*states: DataFrame, layout: StateLayout = FACT_STATE) -> DataFrame:
    """Merge states group by group (NULL keys group together)."""
    columns = [*layout.keys, *layout.merges]
    union = states[0].select(*columns)
    for other in states[1:]:
        union = union.unionByName(other.select(*columns))
    return union.groupBy(*layout.keys).agg(*[merge(name).alias(name) for name, merge in layout.merges.items()])


def state_to_fact(state: DataFrame) -> DataFrame:
    """The fact table of a state: the mean is the sum over the count."""
    return state.select(
        *[
            (F.col("stt_sum") / F.col("trip_count")).alias("avg_travel_time") if c == "avg_travel_time" else F.col(c)
            for c in FACT_COLUMNS
        ]
    )


# A stored state is a folder of runs, ``run-<level>-<first>-<last>``: the partial
# states of the batches from ``first`` to ``last``. So many runs of one level
# are merged into one of the next.
FOLD = 8
RUN_NAME = re.compile(r"run-(\d+)-(\d+)-(\d+)")


def current_runs(spark: SparkSession, location: str) -> list[tuple[int, int, int, str]]:
    """(level, first batch, last batch, path) of the committed runs that make
    up the state. Runs merged into a committed one of a higher level are out."""
    named = [(name, RUN_NAME.fullmatch(name)) for name in storage.list_files(spark, location)]
    runs = []
    for level, first, last, name in sorted(
            ((*map(int, found.groups()), name) for name, found in named if found), reverse=True):
        if not covered(runs, first, last):
            path = storage.current_version(spark, join_path(location, name))
            if path is not None:
                runs.append((level, first, last, path))
    return runs


def covered(runs: list[tuple[int, int, int, str]], first: int, last: int) -> bool:
    return any(run[1] <= first and last <= run[2] for run in runs)


def merge_into_store(partial: DataFrame, location: str, batch_id: int, layout: StateLayout = FACT_STATE,
                     first: int | None = None) -> bool:
    """Add a batch's partial state to the state stored at ``location``. One that
    sums up several batches names the ``first`` of them too.

    The batch becomes a run of its own, which counts only once its write is
    committed, and nothing stored before is touched: a job stopped at any
    point loses nothing, and the batch can be replayed. A batch that is
    already there is skipped (False). Ids must rise from batch to batch. Runs
    are merged level by level, so that a state of n batches has about
    ``FOLD`` * log(n) runs and each row is rewritten log(n) times.
    """
    spark = partial.sparkSession
    runs = current_runs(spark, location)
    first = batch_id if first is None else first
    added = not covered(runs, first, batch_id)
    if added:
        storage.publish(partial.select(*layout.keys, *layout.merges), _run_location(location, 0, first, batch_id))
        runs = current_runs(spark, location)
    level = 0
    while len(full := [run for run in runs if run[0] == level]) >= FOLD:
        level += 1
        merged = merge_states(*[_read_run(spark, run[3], layout) for run in full], layout=layout)
        storage.publish(merged, _run_location(location, level, min(r[1] for r in full), max(r[2] for r in full)))
        runs = current_runs(spark, location)
    return added


def _run_location(location: str, level: int, first: int, last: int) -> str:
    return join_path(location, f"run-{level}-{first}-{last}")


def _read_run(spark: SparkSession, path: str, layout: StateLayout) -> DataFrame:
    return spark.read.schema(layout.schema).parquet(path)


def read_store(spark: SparkSession, location: str, layout: StateLayout = FACT_STATE) -> DataFrame | None:
    """The stored state, its runs merged, or None if there is none. A run has
    one row per group, so a single one is read as it is."""
    runs = [_read_run(spark, run[3], layout) for run in current_runs(spark, location)]
    if len(runs) == 1:
        return runs[0].select(*layout.keys, *layout.merges)
    return merge_states(*runs, layout=layout) if runs else None
