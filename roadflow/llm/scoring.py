"""Scoring texts with a bigram model as a weighted backoff automaton.

The model has a state for every word, where the text so far ends in it, and a
root. A state has an arc for each word seen after its own and a failure arc to
the root, whose arcs are the single words. Counts are smoothed: each state
adds ``PRIOR`` imagined words, spread as the root has them.

Counting and scoring both work on blocks of texts. A block counts its own
n-grams and sends each once, by hash range, to be added up over the corpus;
what comes back is the part of the automaton that the block's texts can
reach, so no task and no broadcast holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.common import read_table
from roadflow.session import checkpoint_dir

PRIOR = 4.0
# Characters of text in a block, and characters whose n-grams are added up by
# one task; both on average.
BLOCK_CHARS = 8_000_000
RANGE_CHARS = 16_000_000
REMEMBERED_WORDS = 1_000_000
END = 0x5BD1E995A3C59AC3
STEP = np.uint64(0x9E3779B97F4A7C15)


class TokenHashes(dict):
    """64-bit hashes of words, computed when first looked up."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def tokens(texts: pa.Array | pa.ChunkedArray, hashes: TokenHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashed tokens of all texts one after another, and where each text
    starts: its words in lower-case A-Z, then the end."""
    parts, starts, size = [], [], 0
    for text in texts.cast(pa.binary()).to_pylist():
        words = list(map(hashes.__getitem__, (text or b"").lower().split()))
        words.append(END)
        starts.append(size)
        size += len(words)
        parts.append(np.array(words, dtype=np.uint64))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64), np.array(starts, dtype=np.int64)


def bigrams(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each token with the one before it; a text begins after an end."""
    before = np.empty_like(words)
    before[1:] = words[:-1]
    before[starts] = END
    mixed = (before * STEP + words) * STEP
    return mixed ^ (mixed >> np.uint64(31))


def _counted(keys: np.ndarray, learnt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each stands in a learnt text."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place[learnt], minlength=len(distinct))


def _ranges(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal hash ranges begins in sorted ``keys``."""
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], dtype=np.uint64)
    return np.concatenate(([0], np.searchsorted(keys, edges), [len(keys)]))


def _learnt_tokens(starts: np.ndarray, size: int, learnt: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.repeat(np.array(learnt.to_pylist(), dtype=bool), np.diff(np.append(starts, size)))


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as their differences, in as many bytes as the largest needs."""
    gaps = np.diff(keys, prepend=np.uint64(0))
    gaps[0] = 0
    width = max(1, (int(gaps.max()).bit_length() + 7) // 8)
    return bytes([width]) + keys[:1].tobytes() + gaps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpacked_keys(data: bytes) -> np.ndarray:
    width = data[0]
    packed = np.frombuffer(data, np.uint8, offset=9).reshape(-1, width)
    gaps = np.zeros((len(packed), 8), dtype=np.uint8)
    gaps[:, :width] = packed
    return np.cumsum(gaps.view("<u8").ravel(), dtype=np.uint64) + np.frombuffer(data, np.uint64, count=1, offset=1)


def packed_counts(counts: np.ndarray) -> bytes:
    """Counts in as many bytes as the largest needs, up to 64 bits."""
    kind = np.min_scalar_type(int(counts.max(initial=0)))
    return bytes([kind.itemsize]) + counts.astype(kind).tobytes()


def unpacked_counts(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{data[0]}", offset=1)


def _slices(order: int, block: int, keys: np.ndarray, counts: np.ndarray, ranges: int) -> pa.Table:
    cuts = _ranges(keys, ranges)
    full = [i for i in range(ranges) if cuts[i] < cuts[i + 1]]
    return pa.table({
        "range": pa.array([order * ranges + i for i in full], pa.int64()), "block": pa.array([block] * len(full), pa.int64()),
        "keys": pa.array([packed_keys(keys[cuts[i]:cuts[i + 1]]) for i in full], pa.binary()),
        "counts": pa.array([packed_counts(counts[cuts[i]:cuts[i + 1]]) for i in full], pa.binary())})


def _totals(slices: pa.Table) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Corpus counts of a range: distinct keys' totals, the place of every
    block's key among them, and how many keys each block sent."""
    parts = [unpacked_keys(k) for k in slices["keys"].to_pylist()]
    counts = np.concatenate(list(map(unpacked_counts, slices["counts"].to_pylist())))
    _, place = np.unique(np.concatenate(parts), return_inverse=True)
    return np.bincount(place, weights=counts), place, list(map(len, parts))


def vocabulary_size(blocked: DataFrame, ranges: int) -> tuple[int, int]:
    """Tokens and distinct tokens of the learnt texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = TokenHashes()
        for batch in batches:
            words, starts = tokens(batch["text"], hashes)
            keys, counts = _counted(words, _learnt_tokens(starts, len(words), batch["learnt"]))
            yield from _slices(0, 0, keys[counts > 0], counts[counts > 0], ranges).to_batches()

    def add(slices: pa.Table) -> pa.Table:
        totals, _, _ = _totals(slices)
        return pa.table({"tokens": pa.array([int(totals.sum())]), "distinct": pa.array([len(totals)])})

    row = blocked.select("text", "learnt").where("learnt").mapInArrow(count, "range long, block long, keys binary, counts binary") \
        .groupBy("range").applyInArrow(add, "tokens long, distinct long").agg(F.sum("tokens"), F.sum("distinct")).first()
    return row[0] or 0, row[1] or 0


def score(docs: DataFrame, learnt: Column) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): its tokens and log10
    probabilities under a model of the rows for which ``learnt`` holds.

    Returns ``doc_id``, ``learnt``, ``n_tokens`` (words and the end),
    ``n_known`` (those that a learnt text holds), ``train_tokens``,
    ``base_score`` of the single words with half a count added to each, and
    ``score`` of the automaton. A null text is empty and scored for its end.
    Repeated rows are scored alike. With nothing to learn from, every token is
    unknown.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.coalesce(learnt, F.lit(False)).alias("learnt"))
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, ranges = chars // BLOCK_CHARS + 1, chars // RANGE_CHARS + 1
    known_tokens, distinct = vocabulary_size(docs, ranges)
    root_total = known_tokens + 0.5 * (distinct + 1)
    blocked = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    def count(rows: pa.Table) -> pa.Table:
        words, starts = tokens(rows["text"], TokenHashes())
        kept = _learnt_tokens(starts, len(words), rows["learnt"])
        block = rows["block"][0].as_py()
        return pa.concat_tables([_slices(order, block, *_counted(keys, kept), ranges)
                                 for order, keys in enumerate((words, bigrams(words, starts)))])

    def add(slices: pa.Table) -> pa.Table:
        totals, place, sizes = _totals(slices)
        found = np.split(totals[place].astype(np.uint64), np.cumsum(sizes)[:-1])
        return pa.table({"block": slices["block"], "range": slices["range"],
                         "totals": pa.array(list(map(packed_counts, found)), pa.binary())})

    def traverse(rows: pa.Table, arcs: pa.Table) -> pa.Table:
        words, starts = tokens(rows["text"], TokenHashes())
        parts = sorted(zip(arcs["range"].to_pylist(), arcs["totals"].to_pylist()))
        totals = np.concatenate([unpacked_counts(part) for _, part in parts]).astype(np.float64)
        single, word_at = np.unique(words, return_inverse=True)
        _, pair_at = np.unique(bigrams(words, starts), return_inverse=True)
        word_count, pair_count = totals[:len(single)], totals[len(single):]
        # The state that a text is in before each token is the token before it.
        state = np.empty_like(word_at)
        state[1:] = word_at[:-1]
        state[starts] = np.searchsorted(single, np.uint64(END))
        root_arc = (word_count[word_at] + 0.5) / root_total
        failure = PRIOR / (word_count[state] + PRIOR)
        arc = pair_count[pair_at] / (word_count[state] + PRIOR)
        return pa.table({
            "doc_id": rows["doc_id"], "learnt": rows["learnt"],
            "n_tokens": pa.array(np.diff(np.append(starts, len(words)))),
            "n_known": pa.array(np.add.reduceat((word_count[word_at] > 0).astype(np.int64), starts)),
            "train_tokens": pa.array(np.full(len(starts), known_tokens, dtype=np.int64)),
            "base_score": pa.array(np.add.reduceat(np.log10(root_arc), starts)),
            "score": pa.array(np.add.reduceat(np.log10(arc + failure * root_arc), starts))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = blocked.groupBy("block")
    arcs = texts.applyInArrow(count, "range long, block long, keys binary, counts binary") \
        .groupBy("range").applyInArrow(add, "block long, range long, totals binary")
    return texts.cogroup(arcs.groupBy("block")).applyInArrow(
        traverse, f"doc_id {kind}, learnt boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of every document under a model that learns from
    four fifths of them, by a checksum of their id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return score(read_table(spark, tables_dir, "documents"), ~held_out).select(
        "doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
