"""Idempotent per-batch outputs for ``foreachBatch`` sinks.

A streaming sink that appends files is not exactly-once on its own: after a
restart Spark replays the last batch whose commit it had not recorded. Here
each micro-batch publishes its output into its own folder
``<location>/batch-<id>`` through ``sources.storage`` (new version, then
commit marker). A replayed batch publishes a newer version of the same
folder, and readers take the newest committed version of every batch folder,
so every batch counts exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadflow.session import join_path
from roadflow.sources import storage


def batch_location(location: str, batch_id: int) -> str:
    return join_path(location, f"batch-{batch_id:012d}")


def publish_batch(df: DataFrame, location: str, batch_id: int) -> str:
    """Publish one batch's output (replacing an earlier attempt of the same batch)."""
    return storage.publish(df, batch_location(location, batch_id))


def committed_batches(spark: SparkSession, location: str, before: int | None = None) -> list[str]:
    """Current version paths of every committed batch (optionally only those
    with an id below ``before``)."""
    out = []
    for name in storage.list_files(spark, location):
        if not name.startswith("batch-"):
            continue
        if before is not None and int(name[len("batch-"):]) >= before:
            continue
        version = storage.current_version(spark, join_path(location, name))
        if version is not None:
            out.append(version)
    return out


def read_batches(spark: SparkSession, location: str, schema: StructType, before: int | None = None) -> DataFrame:
    """Union of every committed batch output (empty with ``schema`` when none)."""
    paths = committed_batches(spark, location, before)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
