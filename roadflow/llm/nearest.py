"""Exact top-k search by inner product over a pivot-distance index.

All vectors are keyed by their nearest pivot and the distance to it. A query
first meets its own neighbourhood, the block that it lies in, and takes its
k-th best score there as a bound. From a vector's distance to the pivot
follows the best score that it could have; the search widens to the rings
where that reaches the bound, and stops there. Queries meet the index in
blocks, by one matrix product each, and only best scores leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.llm.common import read_table
from roadflow.llm.vectors import blocks, choose_pivots, matrix_of, packed, unpacked
from roadflow.session import checkpoint_dir

BLOCK_ROWS = 4096
QUERY_ROWS = 1024
FOUND = "query long, query_id long, vec_id long, score long"


def whole_numbers(embeddings: DataFrame, width: int) -> DataFrame:
    """``vec_id`` and ``vec`` with every component x as floor(256 * x), for
    usable vectors with an id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, usable = matrix_of(batch.column(1), width)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.zeros(usable.sum(), np.int32)), batch.column(0).filter(pa.array(usable)),
                 packed(np.floor(256 * rows[usable]))], names=["part", "vec_id", "vec"])

    return embeddings.where("vec_id is not null and embedding is not null").select(
        F.col("vec_id").cast("long"), "embedding").mapInArrow(run, "part int, vec_id long, vec binary")


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, equal ones by smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        kept = np.flatnonzero(scores >= least)
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]


def _found(rows: list[tuple[int, int, int, float]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), (), ()]
    return pa.RecordBatch.from_arrays(
        [pa.array([int(x) for x in column], pa.int64()) for column in columns],
        names=["query", "query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, width: int, every: int, k: int) -> DataFrame:
    """The k best inner products of each query with all other vectors.

    Queries are the rows of ``vectors`` (``part``, ``vec_id``, ``vec``) whose
    id is divisible by ``every``. Returns ``query_id``, ``rank``, ``vec_id``
    and ``score``. Equal scores rank by smaller ``vec_id``. Rows that repeat
    an id are vectors of their own: each can be a query and be found. Scores
    are exact while they are under 2**53.
    """
    checkpoint_dir(vectors.sparkSession)
    pivots = choose_pivots(vectors, width)
    index = blocks(vectors, pivots, width, BLOCK_ROWS)

    def own_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = np.array(batch["vec_id"][row].as_py(), dtype=np.int64)
                asking = np.flatnonzero(ids % every == 0)
                rows = unpacked(batch["vec"][row].values, width)
                home = batch["block"][row].as_py()
                scores = rows[asking] @ rows.T
                bound, lists = [], []
                for at, score in zip(asking, scores):
                    others = np.arange(len(ids)) != at
                    top = best(score[others], ids[others], k)
                    lists.append([{"vec_id": int(i), "score": int(s)} for i, s in zip(ids[others][top], score[others][top])])
                    bound.append(float(score[others][top[-1]]) if len(top) == k else -np.inf)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.zeros(len(asking), np.int32)), pa.array(asking + home * BLOCK_ROWS, pa.int64()),
                    pa.array(np.full(len(asking), home)), pa.array(ids[asking]), packed(rows[asking]),
                    pa.array(bound, pa.float64()),
                    pa.array(lists, pa.list_(pa.struct([("vec_id", pa.int64()), ("score", pa.int64())])))],
                    names=["part", "query", "home", "query_id", "vec", "bound", "near"])

    asked = index.select("block", "vec_id", "vec").mapInArrow(
        own_block, "part int, query long, home long, query_id long, vec binary, bound double, "
                   "near array<struct<vec_id:long,score:long>>").checkpoint()
    near = asked.select("query", "query_id", F.explode("near").alias("x")).select("query", "query_id", "x.*")
    questions = blocks(asked.drop("near"), pivots, width, QUERY_ROWS).withColumnRenamed("block", "questions")

    # Block numbers and distances only: which questions have to meet which ring.
    rings = index.select("block", "pivot", F.element_at("nearest", F.col("pivot") + 1).alias("low"),
                         F.element_at("farthest", F.col("pivot") + 1).alias("high"), F.col("longest").alias("ring_longest"))
    reach = questions.select("questions", "longest", F.array_min("bound").alias("least"), F.posexplode(
        F.arrays_zip("nearest", "farthest")).alias("pivot", "range"))
    apart = F.greatest(F.lit(0.0), F.col("low") - F.col("range.farthest"), F.col("range.nearest") - F.col("high"))
    most = (F.col("longest")**2 + F.col("ring_longest")**2 - apart**2) / 2
    # Room for rounding in distances: a meeting too many does no harm.
    meetings = reach.join(rings, "pivot").where(most * (1 + 1e-9) + 1 >= F.col("least")).select("questions", "block")
    pairs = meetings.join(questions.select(
        "questions", F.col("query"), "query_id", "home", "bound", F.col("vec").alias("asked")), "questions").join(
        index.select("block", "pivot", "vec_id", "vec", "distance"), "block").select(
        "query", "query_id", "home", "bound", "asked", "block", "pivot", "vec_id", "vec", "distance")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                def get(name: str) -> np.ndarray:
                    return np.array(batch[name][row].as_py())

                query, query_id, home, bound = map(get, ("query", "query_id", "home", "bound"))
                asked_rows, rows = unpacked(batch["asked"][row].values, width), unpacked(batch["vec"][row].values, width)
                ids, away = get("vec_id"), get("distance")
                own = np.sqrt(((asked_rows - pivots[batch["pivot"][row].as_py()])**2).sum(axis=1))
                longest = (rows**2).sum(axis=1).max()
                radius = np.sqrt(np.maximum((asked_rows**2).sum(axis=1) + longest - 2 * bound, 0)) * (1 + 1e-9) + 1e-3
                asking = np.flatnonzero((home != batch["block"][row].as_py()) & (own - radius <= away[-1]) & (own + radius >= away[0]))
                if not len(asking):
                    continue
                start = np.searchsorted(away, (own - radius)[asking].min())
                end = np.searchsorted(away, (own + radius)[asking].max(), side="right")
                scores = asked_rows[asking] @ rows[start:end].T
                yield _found([(query[q], query_id[q], ids[start + at], score[at])
                              for q, score in zip(asking, scores) for at in best(score, ids[start:end], k)
                              if score[at] >= bound[q]])

    found = pairs.mapInArrow(search, FOUND).unionByName(near)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    width = embeddings.agg(F.max(F.size("embedding"))).first()[0] or 0
    return top_k(whole_numbers(embeddings, max(width, 1)), max(width, 1), every=50, k=5)
