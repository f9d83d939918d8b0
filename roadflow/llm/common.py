"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from roadflow.session import join_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table's Parquet file or folder, by any path that Spark can read."""
    return spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))


def keep_row_columns(df: DataFrame, *results: str) -> DataFrame:
    """``df`` without the columns that an operator is about to add."""
    return df.drop(*results)


def text_blocks(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts at ``column`` have up to ``size`` bytes
    together, or one longer text."""
    start, held = 0, 0
    for row, length in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        if row > start and held + (length or 0) > size:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += length or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def runs_of_rows(batches: Iterator[pa.RecordBatch], *keys: int, limit: int | None = None) -> Iterator[pa.Table]:
    """The rows of a partition sorted by the columns at ``keys``, one table for
    each run of equal values, or several of up to ``limit`` rows. Holds one
    table and one batch at a time."""
    held: list[pa.RecordBatch] = []
    rows, key = 0, None
    for batch in batches:
        values = list(zip(*[batch.column(k).to_pylist() for k in keys]))
        start = 0
        while start < len(values):
            if held and (values[start] != key or rows == limit):
                yield pa.Table.from_batches(held)
                held, rows = [], 0
            key, end = values[start], start + 1
            while end < len(values) and values[end] == key and (limit is None or rows + end - start < limit):
                end += 1
            held.append(batch.slice(start, end - start))
            rows, start = rows + end - start, end
    if held:
        yield pa.Table.from_batches(held)
