"""Merging new observations into a stored fact table.

The fact is stored as its mergeable state (``operators.incremental``): a new
batch of observations is staged, enriched and aggregated on its own and added
to the state. The old observations are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import dimensions as D
from roadflow.operators import incremental as INC
from roadflow.operators import staging as ST
from roadflow.operators.sizing import all_at_most
from roadflow.sources import tables as T


def merge_observations(spark: SparkSession, tables_dir: str, new_trips: DataFrame, state_location: str,
                       batch_id: int) -> DataFrame:
    """Add ``new_trips`` (raw observation rows) to the fact state stored at
    ``state_location`` (empty when none) and return the resulting fact table.
    Routes and junctions come from ``tables_dir``. ``batch_id`` identifies the
    batch and rises from batch to batch: merging one again after a stop
    changes nothing that was already merged."""
    routes, junctions = T.routes(spark, tables_dir), T.junctions(spark, tables_dir)
    dim_routes = D.dim_routes(ST.stg_routes(routes))
    dim_junctions = D.dim_junctions(ST.stg_junctions(junctions))
    partial = INC.partial_state(ST.stg_trips(new_trips), dim_routes, dim_junctions,
                                all_at_most([routes, junctions]))
    INC.merge_into_store(partial, state_location, batch_id)
    return INC.state_to_fact(INC.read_store(spark, state_location))
