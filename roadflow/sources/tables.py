"""Reading the input tables.

A tables folder holds one Parquet dataset per table, ``<name>.parquet``.
Known tables are read with their declared schema; a projection or filter
placed on top reaches the Parquet scan (column pruning and predicate
pushdown).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadflow import schemas
from roadflow.session import join_path

KNOWN = {
    "trips_raw": schemas.TRIPS_RAW,
    "routes": schemas.ROUTES,
    "junctions": schemas.JUNCTIONS,
    "landing_lines": schemas.LANDING_LINES,
    "filter_sets": schemas.FILTER_SETS,
    "trip_arrivals": schemas.TRIP_ARRIVALS,
}

# Size of the files that a stream takes into one batch when it catches up.
BATCH_BYTES = 1 << 30


def table_path(tables_dir: str, name: str) -> str:
    return join_path(tables_dir, f"{name}.parquet")


def stream_path(tables_dir: str, name: str) -> str:
    """A path that streams the table's files, whether it is one file or a
    folder. A stream accepts a single file only as the match of a pattern, so
    this is one that fits the table's name alone."""
    return join_path(tables_dir, f"{name}.parque[t]")


def stream_table(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = 1) -> DataFrame:
    """Table ``name`` as a stream, oldest file first.

    A batch takes ``files_per_batch`` files or, with None, as many as hold
    ``BATCH_BYTES``: a batch has costs of its own, so much input in small files
    is caught up with in few batches.
    """
    reader = spark.readStream.schema(KNOWN[name])
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(tables_dir, name))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared column types.

    A known table is read with its declared schema, which skips schema
    inference from the file footers and pins the column types.
    """
    schema: StructType | None = KNOWN.get(name)
    if schema is None:
        return spark.read.parquet(table_path(tables_dir, name))
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def trips_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trips_raw")


def routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "routes")


def junctions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "junctions")


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lines")


def filter_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "filter_sets")


def trip_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_arrivals")
