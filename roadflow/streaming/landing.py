"""Cleaning landed lines as they arrive.

A file's data lines may arrive before its header. Each micro-batch:

1. publishes the header lines it holds (one per file) into ``headers``;
2. classifies its data lines whose file's header is known by now (earlier
   batches or this one) and publishes kept lines and rejects;
3. parks its data lines whose header is still unknown in ``pending``;
4. classifies the lines parked by earlier batches whose header arrived in this
   batch.

A header arrives once per file, so every parked line is classified exactly once,
in the batch that brings its header. Every output is published per batch id
(``streaming.batches``), so a batch replayed after a restart replaces its
own earlier attempt. The header list is one row per file and is broadcast
after a size check; lines are never shuffled by file, so a file holding a
large share of the lines does not load one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.operators import cleaning as CL
from roadflow.operators.sizing import all_at_most
from roadflow.session import join_path, scratch_path
from roadflow.sources import tables as T
from roadflow.streaming import batches as B

class LandingCleaner:
    """``foreachBatch`` function of the streaming cleaner."""

    def __init__(self, location: str, quote_aware: bool = False):
        self.location = location
        self.quote_aware = quote_aware

    def path(self, name: str) -> str:
        return join_path(self.location, name)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new_headers = CL.headers(batch, self.quote_aware)
        B.publish_batch(new_headers, self.path("headers"), batch_id)
        known = B.read_batches(spark, self.path("headers"), schemas.LANDING_HEADERS, before=batch_id + 1)
        small = all_at_most([known])
        data = batch.where(F.col("line_no") >= 2)
        ready = data.join(known.select("file_path"), "file_path", "left_semi")
        waiting = data.join(known.select("file_path"), "file_path", "left_anti")
        B.publish_batch(waiting, self.path("pending"), batch_id)
        parked = B.read_batches(spark, self.path("pending"), schemas.LANDING_LINES, before=batch_id)
        released = parked.join(new_headers.select("file_path"), "file_path", "left_semi")
        classified = CL.classify_lines(ready.unionByName(released), known, self.quote_aware, broadcast_headers=small)
        B.publish_batch(CL.kept_lines(classified), self.path("kept"), batch_id)
        B.publish_batch(CL.rejected_lines(classified), self.path("rejected"), batch_id)

    def kept(self, spark: SparkSession) -> DataFrame:
        return B.read_batches(spark, self.path("kept"), schemas.KEPT_LINES)

    def rejected(self, spark: SparkSession) -> DataFrame:
        return B.read_batches(spark, self.path("rejected"), schemas.REJECTED_LINES)


def lines_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """``landing_lines`` of a tables folder as a stream (see ``tables.stream_table``)."""
    return T.stream_table(spark, tables_dir, "landing_lines", files_per_batch)


def run_landing_stream(stream: DataFrame, location: str, checkpoint: str, available_now: bool = True,
                       quote_aware: bool = False) -> LandingCleaner:
    cleaner = LandingCleaner(location, quote_aware)
    writer = stream.writeStream.foreachBatch(cleaner).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return cleaner


def streaming_landing_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``landing_lines`` through the cleaner; returns all kept lines."""
    work = scratch_path(spark, "stream-landing")
    cleaner = run_landing_stream(lines_stream(spark, tables_dir, None), join_path(work, "out"),
                                 join_path(work, "checkpoint"))
    return cleaner.kept(spark)
