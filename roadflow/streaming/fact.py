"""The fact table and the dashboard's headline figures, maintained while
observations arrive as a stream.

Each micro-batch is staged, enriched with the fixed route and junction
dimensions (broadcast after a size check) and aggregated into a partial fact
state, which is added to the stored state under the batch's id. A batch
replayed after a restart is skipped if its state was committed and written
anew if not, and Spark's checkpoint makes the source resume after the last
committed batch. No watermark is used: every observation counts, however late
its stamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.operators import dimensions as D
from roadflow.operators import frame as FR
from roadflow.operators import incremental as INC
from roadflow.operators import kpis as K
from roadflow.operators import staging as ST
from roadflow.operators.sizing import all_at_most
from roadflow.session import join_path, scratch_path
from roadflow.sources import storage
from roadflow.sources import tables as T


def trips_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """``trips_raw`` of a tables folder as a stream (see ``tables.stream_table``)."""
    return T.stream_table(spark, tables_dir, "trips_raw", files_per_batch)


class FactMerger:
    """``foreachBatch`` function folding each batch into the fact state, and
    optionally republishing the headline figures computed from it."""

    def __init__(self, routes: DataFrame, junctions: DataFrame, state_location: str,
                 kpi_location: str | None = None):
        self.dim_routes = D.dim_routes(ST.stg_routes(routes))
        self.dim_junctions = D.dim_junctions(ST.stg_junctions(junctions))
        self.small = all_at_most([routes, junctions])
        self.state_location = state_location
        self.kpi_location = kpi_location

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        partial = INC.partial_state(ST.stg_trips(batch), self.dim_routes, self.dim_junctions, self.small)
        INC.merge_into_store(partial, self.state_location, batch_id)
        if self.kpi_location is not None:
            fact = current_fact(spark, self.state_location)
            sel = FR.apply_filters(FR.compact_frame(fact, D.route_attributes(self.dim_routes), self.small))
            storage.publish(K.kpis(sel), self.kpi_location)


def current_fact(spark: SparkSession, state_location: str) -> DataFrame:
    state = INC.read_store(spark, state_location)
    if state is None:
        return spark.createDataFrame([], schemas.FACT_TRIPS)
    return INC.state_to_fact(state)


def run_fact_stream(stream: DataFrame, routes: DataFrame, junctions: DataFrame, state_location: str,
                    checkpoint: str, kpi_location: str | None = None, available_now: bool = True):
    """Start (and, with ``available_now``, run to the end of the available
    input) the streaming fact job. Returns the streaming query."""
    merger = FactMerger(routes, junctions, state_location, kpi_location)
    writer = stream.writeStream.foreachBatch(merger).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def streaming_fact_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``trips_raw`` through the fact job and return the fact table it
    maintains (a fresh state and checkpoint under the checkpoint folder)."""
    work = scratch_path(spark, "stream-fact")
    run_fact_stream(trips_stream(spark, tables_dir, None), T.routes(spark, tables_dir),
                    T.junctions(spark, tables_dir), join_path(work, "state"), join_path(work, "checkpoint"))
    return current_fact(spark, join_path(work, "state"))


def streaming_dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``trips_raw`` and keep the four headline figures current;
    returns the figures after the available input is consumed."""
    work = scratch_path(spark, "stream-kpis")
    kpis = join_path(work, "kpis")
    run_fact_stream(trips_stream(spark, tables_dir, None), T.routes(spark, tables_dir),
                    T.junctions(spark, tables_dir), join_path(work, "state"), join_path(work, "checkpoint"), kpi_location=kpis)
    version = storage.current_version(spark, kpis)
    if version is None:
        return K.kpis(spark.createDataFrame([], schemas.ANALYSIS_FRAME))
    return spark.read.parquet(version)
