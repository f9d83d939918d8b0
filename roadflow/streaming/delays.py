"""Link delays kept up to date while observations arrive.

The usual travel time of every link by hour of day is computed once from past
observations and stored beside the stream's progress. Each micro-batch is then
summed up per link, date and hour, set beside the usual time and added to a
table of mergeable sums, so a batch costs its own size, however much came
before. A row counts in the hour of its stamp, however late it comes.

A batch becomes visible once it is whole and counts once even if it is
replayed after a stop (see ``operators.incremental``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators.incremental import StateLayout, merge_into_store, read_store
from roadflow.operators.link_times import LINK, link_observations
from roadflow.operators.staging import stg_trips
from roadflow.plans.links import OBSERVED_LINKS_SQL
from roadflow.session import join_path, scratch_path
from roadflow.sources import storage
from roadflow.sources import tables as T

DELAYS = StateLayout(
    "route int, link int, direction int, date date, hour int, observations bigint, stt_sum double, usual_stt double",
    (*LINK, "date", "hour"), {"observations": F.sum, "stt_sum": F.sum, "usual_stt": F.max})


def arrivals_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """``trip_arrivals`` of a tables folder as a stream (see ``tables.stream_table``)."""
    return T.stream_table(spark, tables_dir, "trip_arrivals", files_per_batch)


def usual_times(past: DataFrame) -> DataFrame:
    """Mean travel time per link and hour of day over all dates."""
    return link_observations(stg_trips(past)).groupBy(*LINK, "hour").agg(F.avg("stt").alias("usual_stt"))


def run_delay_stream(stream: DataFrame, past: DataFrame, location: str, available_now: bool = True):
    """Start the job on raw observations arriving in ``stream``; with
    ``available_now`` it ends when the available input is consumed. Its
    progress, the usual times and the delays lie under ``location``; started
    there again, it goes on where it stopped. Returns the streaming query."""
    spark = stream.sparkSession
    usual_location = join_path(location, "usual")
    if storage.current_version(spark, usual_location) is None:
        storage.publish(usual_times(past), usual_location)
    usual = storage.read_current(spark, usual_location)

    def add(batch: DataFrame, batch_id: int) -> None:
        sums = link_observations(stg_trips(batch)).groupBy(*LINK, F.to_date("day", "yyyyMMdd").alias("date"), "hour").agg(
            F.count(F.lit(1)).alias("observations"), F.sum("stt").alias("stt_sum"))
        # Usual times grow with the network, so they are not sent to every task.
        merge_into_store(sums.join(usual.hint("merge"), [*LINK, "hour"], "left"), join_path(location, "delays"), batch_id, DELAYS)

    writer = stream.writeStream.foreachBatch(add).option("checkpointLocation", join_path(location, "checkpoint"))
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
    if available_now:
        query.awaitTermination()
    return query


def current_delays(spark: SparkSession, location: str) -> DataFrame:
    """Per link, date and hour so far: observations, their mean travel time,
    the usual one, and how many times as long as usual it takes (NULL without a
    usual time or if that is zero)."""
    state = read_store(spark, join_path(location, "delays"), DELAYS)
    if state is None:
        state = spark.createDataFrame([], DELAYS.schema)
    return state.withColumn("mean_stt", F.col("stt_sum") / F.col("observations")).select(
        *DELAYS.keys, "observations", "mean_stt", "usual_stt",
        F.when(F.col("usual_stt") != 0, F.col("mean_stt") / F.col("usual_stt")).alias("delay_ratio"))


def streaming_link_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``trip_arrivals`` and return the delays against ``trips_raw``
    after the available input is consumed."""
    location = scratch_path(spark, "stream-delays")
    run_delay_stream(arrivals_stream(spark, tables_dir, None), T.trips_raw(spark, tables_dir), location)
    return current_delays(spark, location)


LINK_DELAYS_SQL = f"""
WITH usual AS (SELECT route, link, direction, hour, avg(stt) AS usual_stt FROM ({OBSERVED_LINKS_SQL}) GROUP BY ALL),
now AS (SELECT route, link, direction, CAST(moment AS DATE) AS date, hour, count(*) AS observations, avg(stt) AS mean_stt
        FROM ({OBSERVED_LINKS_SQL.replace("trips_raw", "trip_arrivals")}) GROUP BY ALL)
SELECT now.*, usual_stt, mean_stt / nullif(usual_stt, 0) AS delay_ratio
FROM now LEFT JOIN usual USING (route, link, direction, hour)
"""
