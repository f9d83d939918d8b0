"""Near-duplicate texts: an n-gram Jaccard join over a MinHash LSH forest.

Texts are compared as sets of five-word shingles. Equal sets become one node.
Every node stands in several tries, each keyed by its own MinHash signature;
two nodes are candidates if they share a long enough prefix in any trie. The
prefix is shortened from full length until the expected share of found pairs
reaches the target, and the tries are joined at that level only: nodes that
share a longer prefix share this one too. Nodes joined by candidate pairs form
clusters, and within a cluster every pair is compared exactly, block against
block: a cluster of any size is counted in full, but pairs are never rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.llm.clusters import LINKS, across, node_classes, summarise
from roadflow.llm.common import read_table, runs_of_rows
from roadflow.operators.graph import connected_components, undirected_pairs
from roadflow.session import checkpoint_dir

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99999
TREES = 32
FULL_DEPTH = 8
# Texts and shingles of a block; two blocks are compared by one task.
BLOCK_TEXTS = 2048
BLOCK_SHINGLES = 2_000_000
# Shingles whose presence is multiplied at once, and words remembered by a task.
MATRIX_COLUMNS = 4096
REMEMBERED_WORDS = 1_000_000

_rng = np.random.default_rng(7)
MULTIPLIERS = _rng.integers(0, 2**63, size=TREES * FULL_DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)


def prefix_depth(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest prefix with which the tries find the wanted share of pairs
    at the threshold."""
    depth = FULL_DEPTH
    while depth > 1 and 1 - (1 - similarity**depth) ** TREES < recall:
        depth -= 1
    return depth


class WordHashes(dict):
    """64-bit hashes of words, computed when first looked up."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: bytes, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words. A text of one to four
    words has one shingle, all of it; a text without words has none."""
    words = np.array(list(map(hashes.__getitem__, text.split())), dtype=np.uint64)
    if not len(words):
        return words
    size = min(WORDS, len(words))
    mixed = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        mixed = (mixed + words[i: len(words) - size + 1 + i]) * STEP
        mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.append(True, mixed[1:] != mixed[:-1])]


def trie_keys(sets: list[np.ndarray], depth: int) -> np.ndarray:
    """For each non-empty set and trie, the hashed prefix of its signature."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    keys = np.empty((len(sets), TREES), dtype=np.uint64)
    product = np.empty_like(values)
    for tree in range(TREES):
        key = np.full(len(sets), tree + 1, dtype=np.uint64)
        for level in range(depth):
            np.multiply(values, MULTIPLIERS[tree * FULL_DEPTH + level], out=product)
            key = (key ^ np.minimum.reduceat(product, starts)) * STEP
            key ^= key >> np.uint64(32)
        keys[:, tree] = key
    return keys


def signatures(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``text_hash``, ``node`` (hash of the shingle set,
    null without words), ``n_shingles`` and ``keys``, one for each trie."""
    depth = prefix_depth()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sets = [shingles(t.as_py() or b"", hashes) for t in part.column(2).cast(pa.binary())]
                full = [i for i, s in enumerate(sets) if len(s)]
                keys = [None] * len(sets)
                if full:
                    for i, row in zip(full, trie_keys([sets[i] for i in full], depth).view(np.int64)):
                        keys[i] = row
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(1),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array(list(map(len, sets)), pa.int64()), pa.array(keys, pa.list_(pa.int64())),
                ], names=["doc_id", "text_hash", "node", "n_shingles", "keys"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        run, f"doc_id {kind}, text_hash long, node binary, n_shingles long, keys array<long>")


def linked(left: list[np.ndarray], right: list[np.ndarray] | None) -> np.ndarray:
    """Which sets of ``left`` are similar enough to which of ``right`` (of
    ``left`` itself if None, without the diagonal), by exact Jaccard."""
    sides = [left] if right is None else [left, right]
    sizes = [np.array(list(map(len, side)), dtype=np.int64) for side in sides]
    values, column = np.unique(np.concatenate([s for side in sides for s in side]), return_inverse=True)
    columns = np.split(column, [sizes[0].sum()]) if right is not None else [column]
    rows = [np.repeat(np.arange(len(side)), size) for side, size in zip(sides, sizes)]
    counts = [np.bincount(c, minlength=len(values)) for c in columns]
    shared = counts[0] > 1 if right is None else (counts[0] > 0) & (counts[1] > 0)
    place = np.where(shared, np.cumsum(shared) - 1, -1)
    common = np.zeros((len(left), len(sides[-1])), dtype=np.float32)
    placed = [place[c] for c in columns]
    orders = [np.argsort(p, kind="stable") for p in placed]
    for start in range(0, int(shared.sum()), MATRIX_COLUMNS):
        parts = []
        for side, row, at, order in zip(sides, rows, placed, orders):
            low, high = np.searchsorted(at, [start, start + MATRIX_COLUMNS], sorter=order)
            chosen = order[low:high]
            matrix = np.zeros((len(side), min(MATRIX_COLUMNS, int(shared.sum()) - start)), dtype=np.float32)
            matrix[row[chosen], at[chosen] - start] = 1
            parts.append(matrix)
        common += parts[0] @ parts[-1].T
    union = sizes[0][:, None] + sizes[-1][None, :] - common
    found = common >= SIMILARITY * union - 1e-6
    if right is None:
        np.fill_diagonal(found, False)
    return found


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link counts and connecting edges of each pair of blocks."""
    hashes = WordHashes()
    for run in runs_of_rows(batches, 0, 1, 2):
        nodes, sides, weights, sets = [], [], [], []
        for node, side, weight, text in zip(*[run.column(i).to_pylist() for i in (3, 4, 5)], run.column(6).cast(pa.binary())):
            if not nodes or node != nodes[-1]:  # a repeated row comes right after its first
                nodes.append(node)
                sides.append(side)
                weights.append(weight)
                sets.append(shingles(text.as_py(), hashes))
        side, weight = np.array(sides), np.array(weights, dtype=np.int64)
        split = int((side == 0).sum())  # rows of the first block come first
        if split == len(nodes):
            yield summarise(nodes, weight, linked(sets, None))
        elif split:
            yield summarise(nodes, weight, across(linked(sets[:split], sets[split:])))


def classes(docs: DataFrame) -> DataFrame:
    """``near_duplicates`` with ``text_hash`` and the class as ``class_key``,
    which is null for texts without words."""
    checkpoint_dir(docs.sparkSession)
    rows = signatures(docs).checkpoint()
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("weight"), F.min("doc_id").alias("min_id"),
        F.min_by(F.struct("doc_id", "text_hash", "n_shingles", "keys"), F.struct("doc_id", "text_hash")).alias("one"),
    ).select("node", "weight", "min_id", "one.*").checkpoint()

    places = nodes.select("node", F.explode("keys").alias("key"))
    hubs = places.groupBy("key").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # A text has a hub in every trie. It and its other hubs are linked to the
    # smallest of them: the same clusters as with an edge to each, and far fewer
    # edges, as the texts of a large group share their hubs.
    reached = places.join(hubs, "key").groupBy("node").agg(
        F.min("hub").alias("first"), F.collect_set("hub").alias("hubs"))
    pairs = reached.select(F.explode(F.array_append("hubs", F.col("node"))).alias("a"), F.col("first").alias("b")) \
        .where("a != b").distinct()
    clusters = connected_components(undirected_pairs(pairs, "a", "b"))

    members = clusters.join(nodes.drop("keys"), "node")
    sizes = members.groupBy("label").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    blocked = members.join(sizes, "label").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    meetings = blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "node", (F.col("block") > F.col("other")).cast("int").alias("side"), "weight",
        F.col("doc_id").alias("id"), "text_hash")
    texts = docs.select("doc_id", "text")
    compared = meetings.join(
        texts, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("text_hash") == F.xxhash64("text")),
    ).select("label", "low", "high", "node", "side", "weight", "text").repartition("label", "low", "high") \
        .sortWithinPartitions("label", "low", "high", "side", "node") \
        .mapInArrow(_compare, LINKS).checkpoint()

    known = node_classes(nodes, compared)
    return rows.select("doc_id", "text_hash", "node").join(known, "node", "left").select(
        "doc_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), "text_hash", "class_key")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id`` and ``n_links``.

    Two texts are linked if their shingle sets have a Jaccard similarity of
    0.8 or more. Links are found by hashed signatures: two texts at 0.8 that
    no third text connects are missed with a chance of 3 in a million, more
    similar ones less often; what is found is exact. ``class_id`` is the smallest ``doc_id`` that links lead to,
    the row's own included; ``n_links`` counts the other rows linked to it
    directly, exact copies too. A text without words (null, empty, blank)
    links with nothing. Rows without a ``doc_id`` take part, and have a null
    ``class_id`` if nothing they are linked with has one.
    """
    return classes(docs).select("doc_id", "class_id", "n_links")


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of every class, the one
    with the smallest ``doc_id`` stays. Texts without words stay, but of equal
    rows only one."""
    id_hash, text_hash = F.xxhash64("doc_id"), F.xxhash64("text")
    found = classes(docs).withColumn("at", F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash"))
    chosen = found.groupBy(F.coalesce("class_key", F.struct("doc_id", "text_hash").cast("string").cast("binary"))) \
        .agg(F.min("at").alias("at")).select(
            F.xxhash64("at.doc_id").alias("_id"), F.col("at.text_hash").alias("_text"))
    place = F.row_number().over(Window.partitionBy("_id", "_text").orderBy("_id"))
    return docs.join(chosen, (id_hash == F.col("_id")) & (text_hash == F.col("_text"))) \
        .withColumn("_place", place).where("_place = 1").select(*docs.columns)


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
