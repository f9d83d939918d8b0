"""Collocations: phrases whose words stand together more often than chance has it.

Phrases are counted level by level. A phrase can only be frequent if the two
phrases one word shorter within it are (the Apriori rule), so the frequent
phrases of one level, in a double-array trie, tell the candidates of the next:
every task moves the states of all its text positions through the trie at once,
one word at a time, and a candidate is an accepting state followed by a word,
whose next position accepts too. Candidates are counted per block of text and
added up over all blocks.

Texts are split into words twice: to count these, and to store them as numbers.
All levels then read the numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.llm.common import read_table, runs_of_rows, text_blocks
from roadflow.llm.scoring import packed_counts, packed_keys, unpacked_counts, unpacked_keys
from roadflow.session import scratch_path

LONGEST = 5
# Bytes of text split at once, distinct words a task holds, and text positions
# whose phrases are counted together.
BLOCK_BYTES = 4_000_000
HELD_WORDS = 500_000
BLOCK_POSITIONS = 4_000_000
# Parts into which candidates are dealt to be added up, and blocks' shares of a
# part that are added at once.
PARTS = 512
SHARES = 64

# A-Z to lower case, tabs to spaces, and all that ends a piece to a newline.
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")


def tokens(text: bytes) -> list[bytes]:
    """Words, with a newline where a piece ends and empty ones where spaces meet."""
    return text.translate(_LETTERS).replace(b"\n", b" \n ").split(b" ")


def texts_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """The texts of a batch (``lang``, ``text``) that share a language, as one."""
    for block in text_blocks(batch, 1, BLOCK_BYTES):
        held: dict[str, list[bytes]] = {}
        for lang, text in zip(block.column(0).to_pylist(), block.column(1).cast(pa.binary()).to_pylist()):
            held.setdefault("und" if lang is None else lang, []).append(text or b"")
        for lang, texts in held.items():
            yield lang, b"\n".join(texts)


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``word`` and how often it occurs, ``a``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, words in held.items():
                del words[b""], words[b"\n"]
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(words), pa.string()), pa.array(list(words), pa.binary()).cast(pa.string()),
                    pa.array(list(words.values()), pa.int64())], names=["lang", "word", "a"])
            held.clear()

        for batch in batches:
            for lang, text in texts_by_language(batch):
                held.setdefault(lang, Counter()).update(tokens(text))
                if sum(map(len, held.values())) > HELD_WORDS:
                    yield from counted()
        yield from counted()

    return texts.mapInArrow(count, "lang string, word string, a long").groupBy("lang", "word").agg(F.sum("a").alias("a"))


def numbered_texts(texts: DataFrame, words: pa.Table) -> DataFrame:
    """Texts as 32-bit numbers: a word's place in ``words`` from 1, and a 0
    wherever no frequent phrase can go on (one for any stretch of those)."""
    ids: dict[str, dict[bytes, int]] = {}
    for number, (lang, word) in enumerate(zip(words["lang"].to_pylist(), words["word"].cast(pa.binary()).to_pylist()), 1):
        ids.setdefault(lang, {b"": -1})[word] = number
    shared = texts.sparkSession.sparkContext.broadcast(ids)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in texts_by_language(batch):
                if lang in shared.value:
                    found = tokens(text)
                    row = np.fromiter(map(shared.value[lang].get, found, repeat(0)), np.int32, len(found))
                    row = np.append(row[row >= 0], np.int32(0))
                    row = row[(row > 0) | (np.roll(row, 1) > 0)]
                    yield pa.RecordBatch.from_arrays([pa.array([row.tobytes()], pa.binary())], names=["words"])

    return texts.mapInArrow(number, "words binary")


class Trie:
    """A double-array trie of phrases over words numbered from 1.

    A state is a slot; the phrase of slot ``s`` and word ``w`` is at slot
    ``base[s] + w`` if ``check`` there says ``s``. A word alone is at its own
    number, and slot 0 is where no phrase leads.
    """

    def __init__(self, words: int) -> None:
        self.words = words
        self.base = np.zeros(2 * words + 1, dtype=np.int32)
        self.check = np.full(2 * words + 1, -1, dtype=np.int32)
        self.check[:words + 1] = 0

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        slots = self.base[states] + words
        return np.where((states > 0) & (words > 0) & (self.check[slots] == states), slots, 0)

    def add(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Lengthen the phrases at ``states`` by ``words``; returns the new slots."""
        order = np.lexsort((words, states))
        parents, starts, sizes = np.unique(states[order], return_index=True, return_counts=True)
        slots = np.empty(len(states), dtype=np.int32)
        place = np.random.default_rng(len(states))
        for at in np.argsort(-sizes, kind="stable"):  # the largest families first, while there is room
            family = order[starts[at]:starts[at] + sizes[at]]
            for _ in range(32):
                base = int(place.integers(0, len(self.check) - self.words))
                if (self.check[base + words[family]] < 0).all():
                    break
            else:
                base = len(self.check)
                self.base = np.append(self.base, np.zeros(base, dtype=np.int32))
                self.check = np.append(self.check, np.full(base, -1, dtype=np.int32))
            self.base[parents[at]] = base
            slots[family] = base + words[family]
            self.check[slots[family]] = parents[at]
        return slots


def candidate_counts(trie: Trie, words: np.ndarray, length: int) -> pa.RecordBatch:
    """Candidates of ``length`` words in a stretch of text and how often they
    occur. A candidate is the state of all but the last word and the last word,
    as one number; each part of the states has a row of packed numbers."""
    states = words
    for depth in range(1, length - 1):
        states = np.append(trie.step(states[:-1], words[depth:]), np.int32(0))[:len(words) - depth]
    accepted = np.flatnonzero((states[:-1] > 0) & (states[1:] > 0))
    keys, counts = np.unique(
        states[accepted].astype(np.uint64) * np.uint64(trie.words + 1) + words[accepted + length - 1].astype(np.uint64),
        return_counts=True)
    span = len(trie.check) // PARTS + 1
    cuts = np.searchsorted(keys, np.arange(PARTS + 1, dtype=np.uint64) * np.uint64(span * (trie.words + 1)))
    full = np.flatnonzero(np.diff(cuts))
    return pa.RecordBatch.from_arrays([
        pa.array(full.astype(np.int32)), pa.array([packed_keys(keys[cuts[i]:cuts[i + 1]]) for i in full], pa.binary()),
        pa.array([packed_counts(counts[cuts[i]:cuts[i + 1]]) for i in full], pa.binary())], names=["part", "keys", "counts"])


def counter(shared, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in batch.column(0):
                held.append(np.frombuffer(row.as_buffer(), dtype=np.int32))
                size += len(held[-1])
                if size > BLOCK_POSITIONS:
                    yield candidate_counts(shared.value, np.concatenate(held), length)
                    held, size = [], 0
        if size > length:
            yield candidate_counts(shared.value, np.concatenate(held), length)

    return count


def adder(words: int, min_count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds up the blocks' counts of each part, its rows coming one after
    another, and keeps what is frequent. Holds the distinct candidates of one part."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, keys, counts = None, np.zeros(0, np.uint64), np.zeros(0)

        def frequent() -> pa.RecordBatch:
            found = counts >= min_count
            states, last = np.divmod(keys[found], np.uint64(words + 1))
            return pa.RecordBatch.from_arrays(
                [pa.array(states.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(counts[found].astype(np.int64))],
                names=["state", "word", "a"])

        for rows in runs_of_rows(batches, 0, limit=SHARES):
            if rows["part"][0].as_py() != part:
                yield frequent()
                part, keys, counts = rows["part"][0].as_py(), keys[:0], counts[:0]
            keys, place = np.unique(
                np.concatenate([keys, *map(unpacked_keys, rows["keys"].to_pylist())]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, *map(unpacked_counts, rows["counts"].to_pylist())]))
        yield frequent()

    return add


def frequent_phrases(texts: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``LONGEST`` words that occur ``min_count`` times or
    more (``lang``, ``size``, ``phrase``, ``a``), and per ``lang`` all its words, ``n``."""
    spark = texts.sparkSession
    path = scratch_path(spark, "words")
    word_counts(texts).write.parquet(path)
    counted = spark.read.parquet(path)
    totals = counted.groupBy("lang").agg(F.sum("a").alias("n"))
    words = counted.where(F.col("a") >= min_count).toArrow()
    levels = [pa.table({"lang": words["lang"], "size": pa.array([1] * len(words), pa.int32()), "phrase": words["word"], "a": words["a"]})]
    path = scratch_path(spark, "numbered")
    numbered_texts(texts, words).write.option("compression", "zstd").parquet(path)
    numbered, trie = spark.read.parquet(path), Trie(len(words))
    slots = np.arange(1, len(words) + 1, dtype=np.int32)
    for length in range(2, LONGEST + 1):
        shared = spark.sparkContext.broadcast(trie)
        found = numbered.mapInArrow(counter(shared, length), "part int, keys binary, counts binary") \
            .repartition("part").sortWithinPartitions("part") \
            .mapInArrow(adder(len(words), min_count), "state int, word int, a long").toArrow()
        if not len(found):
            break
        states, last = found["state"].to_numpy(), found["word"].to_numpy()
        order = np.argsort(slots)
        shorter = order[np.searchsorted(slots, states, sorter=order)]
        levels.append(pa.table({
            "lang": words["lang"].take(last - 1), "size": pa.array([length] * len(found), pa.int32()),
            "phrase": pc.binary_join_element_wise(levels[-1]["phrase"].take(shorter), words["word"].take(last - 1), " "),
            "a": found["a"]}))
        slots = trie.add(states, last)
    return spark.createDataFrame(pa.concat_tables(levels)), totals


def collocations(docs: DataFrame, min_count: int = 100, keep_share: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to five words of every language by how much
    more often their parts meet than chance has it.

    A phrase counts if it occurs ``min_count`` times or more within pieces of
    text (up to punctuation or a line's end). It is cut where its two parts
    attract each other least: ``score`` is 1000 times the ratio of its count
    ``a`` to the count expected from those of the parts, ``l`` and ``r``, among
    the language's ``n`` words, rounded down. A phrase is left out if a longer
    one around it occurs at least ``keep_share`` percent as often.

    Null texts are empty, a null ``lang`` is ``und``, repeated rows count each
    time. Broadcast are the frequent words and phrases, at most one for every
    ``min_count`` words of text.
    """
    phrases, totals = frequent_phrases(docs.select("lang", "text"), min_count)
    phrases = phrases.checkpoint()
    words = F.split("phrase", " ")
    longer = phrases.where("size > 1").withColumn("words", words)

    def part(first: F.Column | int, size: F.Column) -> F.Column:
        return F.array_join(F.slice("words", first, size), " ")

    cuts = longer.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size")).alias("right"))
    counts = phrases.select("lang", "phrase", "a")
    known = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"]) \
        .join(F.broadcast(totals), "lang")
    # Products of counts pass 64 bits; decimals and a whole-number division are exact.
    score = F.expr("(1000 * cast(a as decimal(16)) * cast(n as decimal(16))) div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    scored = known.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # Of all phrases around another, one with a single word more occurs most.
    around = longer.where("size > 2").select("lang", "a", F.explode(F.array(
        part(1, F.col("size") - 1), part(2, F.col("size") - 1))).alias("phrase")) \
        .groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("around") < keep_share * F.col("a"), F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of every language in all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
