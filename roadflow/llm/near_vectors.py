"""Near-duplicate embeddings by randomised-rotation binary codes.

Vectors of a label are compared block against block, where the blocks'
distances to the pivots leave room for a link. Each vector has a code, the
signs of its components after a random rotation, and a correction factor, the
inner product of vector and code; the index stores both. Code times vector over
factor estimates a cosine without bias, with an error bound that the factor
gives; only pairs whose bound reaches the threshold are computed in full. Equal
vectors are one node, and pairs are counted inside the tasks, never written as
rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadflow.llm.clusters import LINKS, across, node_classes, summarise
from roadflow.llm.common import read_table, runs_of_rows
from roadflow.llm.vectors import blocks, choose_pivots, matrix_of, packed, unpacked
from roadflow.session import checkpoint_dir

COSINE = 0.98
BLOCK_ROWS = 1024
# Blocks that are sent to a task together.
TILE_BLOCKS = 16
# Tasks that share the search for a label's meetings.
LABEL_SHARES = 16
# Width of the error bound in standard deviations of the estimate: it misses
# fewer than one link in a million.
CONFIDENCE = 5.0
# Pairs computed in full at once.
EXACT_PAIRS = 200_000
# What a block's comparison needs of each of its vectors.
PAYLOAD = ["node", "weight", "vec", "code", "factor"]


def rotation(width: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(11).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def unit_vectors(embeddings: DataFrame, width: int) -> DataFrame:
    """``vec_id``, ``part`` (the label), ``vec`` of length 1 and ``node`` (a
    hash of label and direction) of all usable vectors; the last two are null
    for rows that link with nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, usable = matrix_of(batch.column(2), width)
            top = np.abs(rows, where=usable[:, None], out=np.zeros_like(rows)).max(axis=1)
            usable &= (top > 0) & np.asarray(batch.column(1).is_valid())
            rows[~usable] = 1
            rows /= np.where(usable, top, 1)[:, None]  # keeps squares of extreme values finite
            rows = rows / np.sqrt((rows**2).sum(axis=1))[:, None] + 0.0
            nodes = [xxhash.xxh3_128_digest(row.tobytes(), seed=label & 0xFFFFFFFF) if use else None
                     for row, label, use in zip(rows, batch.column(1).fill_null(0).to_pylist(), usable)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(nodes, pa.binary()), packed(rows)],
                names=["vec_id", "part", "node", "vec"])

    return embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), "embedding").mapInArrow(
        run, "vec_id long, part int, node binary, vec binary")


def with_codes(nodes: DataFrame, turn: np.ndarray) -> DataFrame:
    """``nodes`` with the ``code`` of each ``vec``, a bit per component, and
    its correction ``factor``."""
    at = nodes.columns.index("vec")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = unpacked(batch.column(at), len(turn)) @ turn
            codes = np.packbits(turned >= 0, axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([code.tobytes() for code in codes], pa.binary()),
                 pa.array(np.abs(turned).sum(axis=1) / np.sqrt(len(turn)))], names=[*batch.schema.names, "code", "factor"])

    return nodes.mapInArrow(run, StructType([*nodes.schema.fields, *StructType.fromDDL("code binary, factor double").fields]))


class Block:
    """One block of the index, unpacked once for all its comparisons."""

    def __init__(self, row: dict[str, pa.ListScalar], turn: np.ndarray):
        width = len(turn)
        self.nodes = row["node"].as_py()
        self.weights = np.array(row["weight"].as_py())
        self.rows = unpacked(row["vec"].values, width)
        self.turned = (self.rows @ turn).astype(np.float32)
        bits = np.frombuffer(b"".join(row["code"].as_py()), dtype=np.uint8).reshape(len(self.nodes), -1)
        self.codes = (2 * np.unpackbits(bits, axis=1, count=width).astype(np.float32) - 1) / np.float32(np.sqrt(width))
        self.factor = np.array(row["factor"].as_py())


def linked(left: Block, right: Block) -> np.ndarray:
    """Which vectors of ``left`` have a cosine of at least ``COSINE`` with
    which of ``right``."""
    error = np.sqrt(np.maximum(1 - left.factor**2, 0)) / left.factor / np.sqrt(max(left.rows.shape[1] - 1, 1))
    least = (COSINE - CONFIDENCE * error - 1e-5) * left.factor
    estimate = left.codes @ right.turned.T
    close = np.flatnonzero(estimate >= least[:, None].astype(np.float32))
    found = np.zeros(estimate.shape, dtype=bool)
    for start in range(0, len(close), EXACT_PAIRS):
        a, b = np.divmod(close[start: start + EXACT_PAIRS], len(right.rows))
        found[a, b] = np.einsum("ij,ij->i", left.rows[a], right.rows[b]) >= COSINE
    return found


def tiles(index: DataFrame) -> DataFrame:
    """(``tile``, ``other_tile``, ``block``, ``partners``): the blocks that
    each pair of tiles needs, and which others each of them has to meet there.

    A tile is up to ``TILE_BLOCKS`` blocks that follow each other. A block is
    sent once to each pair of tiles, not once for every other block it meets.
    Blocks of a label that most rows have are dealt to several tasks.
    """
    ranges = index.select("part", "block", "nearest", "farthest", F.pmod("block", F.lit(LABEL_SHARES)).cast("int").alias("share"))
    others = index.select("part", *[F.col(c).alias(f"other_{c}") for c in ("block", "nearest", "farthest")],
                          F.explode(F.sequence(F.lit(0), F.lit(LABEL_SHARES - 1))).alias("share"))
    gap = F.greatest(F.array_max(F.zip_with("nearest", "other_farthest", lambda a, b: a - b)),
                     F.array_max(F.zip_with("other_nearest", "farthest", lambda a, b: a - b)))
    reach = float(np.sqrt(2 - 2 * COSINE)) + 1e-6
    tile = F.floor(F.col("block") / TILE_BLOCKS).alias("tile")
    other_tile = F.floor(F.col("other_block") / TILE_BLOCKS).alias("other_tile")
    return ranges.join(others, ["part", "share"]).where((F.col("block") <= F.col("other_block")) & (gap <= reach)) \
        .select(tile, other_tile, F.explode(F.array(
            F.struct("block", F.col("other_block").alias("partner")),
            F.struct(F.col("other_block").alias("block"), F.lit(None).cast("long").alias("partner")))).alias("x")) \
        .groupBy("tile", "other_tile", "x.block").agg(F.collect_list("x.partner").alias("partners"))


def near_duplicates(embeddings: DataFrame, width: int) -> DataFrame:
    """One row per row of ``embeddings`` (``vec_id``, ``embedding``,
    ``label``): ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Rows of the same label are linked if their cosine is 0.98 or more.
    ``n_links`` counts the other rows linked directly, repeated ones too, and
    ``component_id`` is the smallest ``vec_id`` that links lead to. A row
    without a label, or whose vector is null, zero or holds null or non-finite
    components, links with nothing. Shorter vectors count as filled up with
    zeros. A row without an id takes part, but is never ``kept``.
    """
    checkpoint_dir(embeddings.sparkSession)
    rows = unit_vectors(embeddings, width).checkpoint()
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("weight"), F.min("vec_id").alias("min_id"),
        F.first("part").alias("part"), F.first("vec").alias("vec")).checkpoint()
    turn = rotation(width)
    pivots = choose_pivots(nodes, width)
    if not len(pivots):
        compared = rows.sparkSession.createDataFrame([], LINKS)
    else:
        index = blocks(with_codes(nodes.drop("min_id"), turn), pivots, width, BLOCK_ROWS, one_pivot=False)
        met = tiles(index).join(index.select("block", *PAYLOAD), "block").select("tile", "other_tile", "block", "partners", *PAYLOAD) \
            .repartition("tile", "other_tile").sortWithinPartitions("tile", "other_tile")

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for run in runs_of_rows(batches, 0, 1):
                known = {block: Block({name: run[name][at] for name in PAYLOAD}, turn)
                         for at, block in enumerate(run["block"].to_pylist())}
                for block, partners in zip(run["block"].to_pylist(), run["partners"].to_pylist()):
                    left = known[block]
                    for partner in partners:
                        right = known[partner]
                        found = linked(left, right)
                        if partner == block:
                            found = np.triu(found, 1)
                            yield summarise(left.nodes, left.weights, found | found.T)
                        elif found.any():
                            yield summarise(left.nodes + right.nodes, np.concatenate([left.weights, right.weights]), across(found))

        compared = met.mapInArrow(compare, LINKS).checkpoint()
    known = node_classes(nodes, compared)
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("class_id"))
    return rows.select("vec_id", "node").join(known, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of near-duplicate embeddings."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    width = embeddings.agg(F.max(F.size("embedding"))).first()[0] or 0
    return near_duplicates(embeddings, max(width, 1))
