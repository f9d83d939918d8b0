"""Removing lines that an earlier document already holds.

Documents are taken in batches of ascending ids. The keys of all lines seen so
far lie in sorted runs, each key once with the first document that holds it.
A new batch anti-joins its keys with the runs and adds the rest as a run of
its own; runs of one level are merged into a run of the next once there are
enough of them, so a batch meets few runs however many came before. Lines are
compared by 128-bit hashes; texts are shuffled once, to meet the keys of the
lines that they lose.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roadflow.llm.common import keep_row_columns, read_table
from roadflow.session import checkpoint_dir

SPACE = b" \t\n\x0b\x0c\r"
# Shorter keys (in code points) are never repeats: headings, dates, brackets.
LEAST_CHARS = 10
# Batches that a whole table is cut into, and runs of a level before they merge.
BATCHES = 4
RUNS_PER_LEVEL = 2


def line_key(line: bytes) -> bytes | None:
    """Hash of a line without outer white space and in lower-case A-Z, or
    None for a line too short to count as a repeat."""
    line = line.strip(SPACE)
    if len(line) < LEAST_CHARS or (len(line) < 4 * LEAST_CHARS and len(line.decode("utf-8")) < LEAST_CHARS):
        return None
    return xxhash.xxh3_128_digest(line.lower())


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys = [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            found = {line_key(line) for line in (text.as_py() or b"").split(b"\n")} - {None}
            ids.extend([doc_id] * len(found))
            keys.extend(found)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(ids, pa.int64())], names=["key", "doc"])


def line_keys(docs: DataFrame) -> DataFrame:
    """Distinct (``key``, ``doc``) pairs of all lines. Documents without an
    id count as one document after all others."""
    last = F.lit(2**63 - 1)
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), last).alias("doc"), "text").mapInArrow(
        _keys, "key binary, doc long")


class LineRuns:
    """Levelled runs of the line keys seen so far: ``levels[i]`` holds fewer
    than ``RUNS_PER_LEVEL`` runs, each about that many times as large as a run
    of the level below."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = []

    @staticmethod
    def _sorted(keys: DataFrame) -> DataFrame:
        return keys.repartitionByRange("key").sortWithinPartitions("key").checkpoint()

    def add(self, keys: DataFrame) -> DataFrame:
        """Take in a batch of (``key``, ``doc``) pairs whose documents come
        after all earlier ones, and return the pairs that are repeats: another
        document, of this batch or an earlier one, held the key first."""
        new = keys.groupBy("key").agg(F.min("doc").alias("first"))
        for run in [run for level in self.levels for run in level]:
            new = new.join(run.hint("merge"), "key", "left_anti")
        new = self._sorted(new)
        self._store(new, 0)
        owner = new.select(F.col("key").alias("k"), "first")
        return keys.join(owner, (F.col("key") == F.col("k")) & (F.col("doc") == F.col("first")), "left_anti")

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        if len(self.levels[level]) + 1 < RUNS_PER_LEVEL:
            self.levels[level].append(run)
            return
        merged = run
        for other in self.levels[level]:
            merged = merged.unionByName(other)
        self.levels[level] = []
        self._store(self._sorted(merged), level + 1)


def repeated_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """(``key``, ``doc``) of every line that its document loses."""
    checkpoint_dir(docs.sparkSession)
    keys = line_keys(docs).checkpoint()
    cuts = sorted(set(keys.approxQuantile("doc", [i / batches for i in range(1, batches)], 0.01)))
    edges = [None, *[int(cut) for cut in cuts], None]
    runs, lost = LineRuns(), None
    for low, high in zip(edges, edges[1:]):
        batch = keys
        if low is not None:
            batch = batch.where(F.col("doc") > low)
        if high is not None:
            batch = batch.where(F.col("doc") <= high)
        repeats = runs.add(batch)
        lost = repeats if lost is None else lost.unionByName(repeats)
    return lost


def drop_repeated_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``docs`` with ``text`` less the lines that a document with a smaller
    ``doc_id`` holds, ``n_lines`` before and ``n_dropped``.

    A text's lines end at ``\\n``. All lines of a key stay in the first
    document that holds it, and short lines stay everywhere. A null or empty
    text is one empty line and comes back empty. Every row is kept; rows that
    share a ``doc_id`` are one document and never lose lines to each other.
    An input column named like a result is replaced.
    """
    docs = keep_row_columns(docs, "n_lines", "n_dropped")
    lost = repeated_lines(docs, batches).groupBy("doc").agg(F.collect_list("key").alias("_lost"))
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    joined = docs.join(lost, doc == F.col("doc"), "left").select(*[docs[c] for c in docs.columns], "_lost")
    at = docs.columns.index("text")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts, totals, dropped = [], [], []
            for text, keys in zip(part.column(at).cast(pa.binary()), part.column(part.num_columns - 1).to_pylist()):
                lines = (text.as_py() or b"").split(b"\n")
                gone = frozenset(keys or ())
                kept = [line for line in lines if line_key(line) not in gone] if gone else lines
                texts.append(b"\n".join(kept))
                totals.append(len(lines))
                dropped.append(len(lines) - len(kept))
            columns = part.columns[:-1]
            columns[at] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())],
                names=[*part.schema.names[:-1], "n_lines", "n_dropped"])

    return joined.mapInArrow(run, StructType(
        [*docs.schema.fields, StructField("n_lines", LongType()), StructField("n_dropped", LongType())]))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its lines, the lines dropped, and the SHA-256 of the
    text that stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
