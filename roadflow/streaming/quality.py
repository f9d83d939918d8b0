"""Trip-table quality checks kept current as observations stream in.

The stream is left-joined to the fixed list of junction ids (a stream-static
join, the ids broadcast after a size check) and aggregated with Spark's
stateful streaming aggregation: the running counts live in the state store,
which the checkpoint restores after a restart. Each micro-batch publishes
the complete current report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import quality as Q
from roadflow.operators.sizing import all_at_most
from roadflow.session import join_path, scratch_path
from roadflow.sources import storage
from roadflow.sources import tables as T
from roadflow.streaming.fact import trips_stream

TABLE = "trips_raw"


def running_counts(stream: DataFrame, junctions: DataFrame) -> DataFrame:
    """A one-row streaming aggregate of NULL and orphan counts."""
    ids = Q.site_ids(junctions)
    flagged = Q.with_orphan_flags(stream, Q.RELATIONSHIP_COLUMNS[TABLE], ids, all_at_most([ids]))
    aggs = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in Q.NOT_NULL_COLUMNS[TABLE]]
    aggs += [F.count_if(F.col(f"_orphan_{c}")).alias(f"orphan_{c}") for c in Q.RELATIONSHIP_COLUMNS[TABLE]]
    return flagged.agg(*aggs)


def report_of(counts: DataFrame) -> DataFrame:
    entries = [(f"null_{c}", TABLE, c, "not_null", Q.ERROR) for c in Q.NOT_NULL_COLUMNS[TABLE]]
    entries += [(f"orphan_{c}", TABLE, c, "relationships", Q.WARN) for c in Q.RELATIONSHIP_COLUMNS[TABLE]]
    return Q._unpivot(counts, entries)


def run_quality_stream(stream: DataFrame, junctions: DataFrame, report_location: str, checkpoint: str,
                       available_now: bool = True):
    def publish(batch: DataFrame, batch_id: int) -> None:
        storage.publish(report_of(batch), report_location)

    writer = (
        running_counts(stream, junctions).writeStream.outputMode("complete")
        .foreachBatch(publish).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def streaming_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten trip-table checks after streaming ``trips_raw`` through."""
    work = scratch_path(spark, "stream-quality")
    report = join_path(work, "report")
    run_quality_stream(trips_stream(spark, tables_dir, None), T.junctions(spark, tables_dir), report,
                       join_path(work, "checkpoint"))
    return storage.read_current(spark, report)
