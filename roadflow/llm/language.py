"""Language identification with string kernels.

Two texts are as similar as the share of character n-grams (one to four
characters) that both contain: the blended-spectrum presence kernel. A bounded
sample of labelled texts gives the landmarks of a Nyström approximation and
the rows of a kernel ridge regression, one language against the rest. As the
kernel is linear in the n-grams' presence, landmarks and regression fold into
one matrix, and a block of texts is scored by one matrix product. Whole texts
are scored where they lie: nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from roadflow.llm.common import keep_row_columns, read_table

ORDERS = (1, 2, 3, 4)
# N-grams are hashed to this many columns.
COLUMNS = 1 << 15
# The fit's bounds: labelled texts per language, and landmarks in all.
SAMPLE_PER_LANGUAGE = 400
LANDMARKS = 256
RIDGE = 1e-3
UNKNOWN = "und"
# Texts whose presence rows are multiplied together.
BLOCK_TEXTS = 128


def text_codes(text: str) -> np.ndarray | None:
    """Code points in lower case, every run of non-letters one space; None
    for a text without a letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letters = (codes >= 97) & (codes <= 122)
    other = np.flatnonzero(codes >= 128)
    if len(other):
        found, at = np.unique(codes[other], return_inverse=True)
        letters[other] = np.array([chr(c).isalpha() for c in found.tolist()])[at]
    if not letters.any():
        return None
    codes = np.where(letters, codes, 32).astype(np.uint32)
    keep = letters.copy()
    keep[1:] |= letters[:-1]  # a run's first gap stays
    return np.concatenate((np.array([32], np.uint32), codes[keep]))


def presence(texts: list[np.ndarray]) -> np.ndarray:
    """One row per text: which n-gram columns it holds."""
    rows = np.zeros((len(texts), COLUMNS), dtype=bool)
    for row, codes in zip(rows, texts):
        hashed = np.zeros(len(codes), dtype=np.uint32)
        for order in ORDERS:
            if len(codes) < order:
                break
            hashed = (hashed[: len(codes) - order + 1] + codes[order - 1:]) * np.uint32(0x9E3779B1)
            row[(hashed ^ (hashed >> np.uint32(15))) & np.uint32(COLUMNS - 1)] = True
    return rows


def kernel_rows(present: np.ndarray) -> np.ndarray:
    """Presence rows at length 1: their inner products are kernel values."""
    rows = present.astype(np.float32)
    rows /= np.sqrt(rows.sum(axis=1, keepdims=True))
    return rows


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a column for each of ``languages``."""

    languages: list[str]
    weights: np.ndarray
    offset: np.ndarray


def fit(bits: np.ndarray, labels: list[str]) -> LanguageModel:
    """Nyström features over spread-out landmarks, then ridge regression of
    each language against the rest, solved for all languages at once.

    ``bits`` has the packed presence row of each text; only the landmarks and
    one block of texts are unpacked at a time.
    """
    languages = sorted(set(labels))
    landmarks = kernel_rows(np.unpackbits(
        bits[np.linspace(0, len(bits) - 1, min(LANDMARKS, len(bits))).astype(int)], axis=1))
    kernel = np.concatenate([kernel_rows(np.unpackbits(bits[i:i + BLOCK_TEXTS], axis=1)) @ landmarks.T
                             for i in range(0, len(bits), BLOCK_TEXTS)])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    strong = values > 1e-6 * values[-1]
    whiten = vectors[:, strong] / np.sqrt(values[strong])
    features = kernel @ whiten
    wanted = (np.array(labels)[:, None] == np.array(languages)).astype(np.float64)
    balance = 1 / wanted.sum(axis=0)[wanted.argmax(axis=1)]
    balance = (balance / balance.sum())[:, None]
    mean, offset = (balance * features).sum(axis=0), (balance * wanted).sum(axis=0)
    centred = features - mean
    solved = np.linalg.solve(centred.T @ (balance * centred) + RIDGE * np.eye(centred.shape[1]),
                             centred.T @ (balance * (wanted - offset)))
    return LanguageModel(languages, landmarks.T @ (whiten @ solved).astype(np.float32), offset - mean @ solved)


def _sample(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        texts = [text_codes(text) for text in part.column(1).to_pylist()]
        kept = [i for i, codes in enumerate(texts) if codes is not None]
        packed = [np.packbits(presence([texts[i]])[0]).tobytes() for i in kept]
        yield pa.RecordBatch.from_arrays(
            [part.column(0).take(pa.array(kept, pa.int64())), pa.array(packed, pa.binary())], names=["lang", "bits"])


def train(labelled: DataFrame, order: Column) -> LanguageModel | None:
    """Fit on at most ``SAMPLE_PER_LANGUAGE`` texts a language, those with the
    smallest hash of ``order`` and the text. Tasks send presence bits, never texts, so the
    driver holds 4 KB per sampled text. None if no row has a label and a
    letter.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64(order, "text").alias("at"))
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    chance = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, 1.2 * SAMPLE_PER_LANGUAGE / n)])
    drawn = labelled.where(F.shiftrightunsigned("at", 11) * F.lit(2.0**-53) < chance[F.col("lang")])
    # Rows with equal hashes, such as copies without an id, are all drawn or none.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("at"))
    sample = drawn.withColumn("place", place).where(F.col("place") <= SAMPLE_PER_LANGUAGE).select("lang", "text")
    kept = sorted(map(tuple, sample.mapInArrow(_sample, "lang string, bits binary").collect()))
    if not kept:
        return None
    bits = np.frombuffer(b"".join(row[1] for row in kept), np.uint8).reshape(len(kept), -1)
    return fit(bits, [row[0] for row in kept])


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1, the regression's
    value for that language).

    A text that is null or has no letter is ``und`` with score 0, as is every
    text without a model. Ties go to the first language by name. Every row is
    kept; an input column named like a result is replaced.
    """
    docs = keep_row_columns(docs, "lang_pred", "score")
    at = docs.columns.index("text")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            names, scores = [UNKNOWN] * part.num_rows, np.zeros(part.num_rows)
            texts = part.column(at)
            for start in range(0, part.num_rows if model else 0, BLOCK_TEXTS):
                codes = [text_codes(t or "") for t in texts.slice(start, BLOCK_TEXTS).to_pylist()]
                kept = [i for i, c in enumerate(codes) if c is not None]
                if not kept:
                    continue
                values = kernel_rows(presence([codes[i] for i in kept])) @ model.weights + model.offset
                for i, best, value in zip(kept, values.argmax(axis=1), values.max(axis=1)):
                    names[start + i], scores[start + i] = model.languages[best], min(max(value, 0.0), 1.0)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*part.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, StructType(
        [*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))


def with_letters(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has a letter."""
    at = docs.columns.index("text")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            yield part.filter(pa.array([text_codes(t or "") is not None for t in part.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out() -> Column:
    """A fifth of all documents, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from those not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = train(docs.where(~held_out()), F.col("doc_id"))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score")
