"""Blocks of vectors, ordered by their nearest pivot and the distance to it.

A few vectors are pivots. Sorted by nearest pivot and distance, vectors fall
into rings around pivots; each ring is cut into blocks of bounded size that
know how near and how far their vectors are from every pivot. By the triangle
inequality these distances rule out most meetings of blocks unseen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from roadflow.llm.common import runs_of_rows

PIVOTS = 32


def matrix_of(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The lists of ``column`` as rows of ``width`` doubles, shorter ones
    filled up with zeros, and which rows are usable: not null, and without
    null or non-finite components."""
    rows = np.zeros((len(column), width))
    there = np.asarray(column.is_valid())
    lengths = np.where(there, np.asarray(column.value_lengths().fill_null(0)), 0)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # a null component becomes NaN
    rows[np.arange(width)[None, :] < lengths[:, None]] = values
    return rows, there & np.isfinite(rows).all(axis=1)


def packed(rows: np.ndarray) -> pa.Array:
    """Each row's doubles as bytes."""
    return pa.array([row.tobytes() for row in np.ascontiguousarray(rows, dtype=np.float64)], pa.binary())


def unpacked(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float64).reshape(-1, width)


def distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row to every pivot."""
    squares = (rows**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1)[None, :] - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def choose_pivots(vectors: DataFrame, width: int) -> np.ndarray:
    """The ``PIVOTS`` vectors whose hash is smallest: a sample of fixed size
    that reruns draw again."""
    rows = vectors.select("vec", F.xxhash64("vec").alias("at")).orderBy("at").limit(PIVOTS).collect()
    return np.frombuffer(b"".join(bytes(row["vec"]) for row in rows), dtype=np.float64).reshape(len(rows), width)


def blocks(vectors: DataFrame, pivots: np.ndarray, width: int, size: int, one_pivot: bool = True) -> DataFrame:
    """``vectors`` in blocks of up to ``size`` rows of one ``part``.

    A block keeps to one pivot's vectors, or goes on with the next pivot's if
    not ``one_pivot``: then few vectors make few blocks, and ``pivot`` is only
    the first vector's.

    ``vectors`` has ``part`` (int), ``vec`` (doubles as bytes) and any other
    columns. A block has ``block`` (its number), ``part``, ``pivot``, the
    range of distances to each pivot ``nearest`` and ``farthest``, the longest
    vector's length ``longest``, and its rows' values as lists, in order of
    ``distance`` to the pivot. Ranges of the order, not pivots, are dealt to
    tasks, so a crowded pivot is shared by several.
    """
    carried = [name for name in vectors.columns if name != "part"]
    at = vectors.columns.index("vec")

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = distances(unpacked(batch.column(at), width), pivots)
            nearest = away.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(nearest, pa.int32()), pa.array(away[np.arange(len(away)), nearest])],
                names=[*batch.schema.names, "pivot", "distance"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for run in runs_of_rows(batches, *((0, 1) if one_pivot else (0,)), limit=size):
            rows = unpacked(run["vec"], width)
            away = distances(rows, pivots)
            lists = [pa.array([run[name].to_pylist()], pa.list_(run.schema.field(name).type))
                     for name in [*carried, "distance"]]
            yield pa.RecordBatch.from_arrays([
                pa.array([number], pa.int64()), run["part"][:1].combine_chunks(), run["pivot"][:1].combine_chunks(),
                pa.array([away.min(axis=0)]), pa.array([away.max(axis=0)]),
                pa.array([float(np.sqrt((rows**2).sum(axis=1)).max())]), *lists,
            ], names=["block", "part", "pivot", "nearest", "farthest", "longest", *carried, "distance"])
            number += 1

    keyed = vectors.mapInArrow(key, StructType(
        [*vectors.schema.fields, *StructType.fromDDL("pivot int, distance double").fields]))
    packed_schema = StructType([
        *StructType.fromDDL("block long, part int, pivot int, nearest array<double>, farthest array<double>, longest double").fields,
        *[StructField(name, ArrayType(keyed.schema[name].dataType)) for name in [*carried, "distance"]]])
    order = ["part", "pivot", "distance", "vec"]
    return keyed.select("part", "pivot", *carried, "distance").repartitionByRange(*order).sortWithinPartitions(*order) \
        .mapInArrow(pack, packed_schema).checkpoint()
