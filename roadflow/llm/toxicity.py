"""Toxic spans and document scores from a linear-chain conditional random field.

Documents are labelled, words are not. So words are labelled first: a word in a
toxic document is toxic if it, or the way it begins, is found in toxic
documents far more often than chance has it. On these labels a random field
with two tags is fitted: a word's features speak for a tag, and so does the tag
before. Forward-backward passes then give every word of every text its
probability of being toxic, and a document's score comes from all of them.

The passes run over many texts at once. Texts are cut into chunks of equal
length; a chunk is summed up as a 2 x 2 matrix, the matrices give the exact
messages at all chunk borders, and with these the chunks are independent. So a
text may have any length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.common import keep_row_columns, read_table, text_blocks

# Labelled documents of each kind to learn from, at most.
SAMPLE = 1000
PREFIXES = (4, 5, 6)
CHUNK = 128
SUSPICIOUS = 0.2
ROUNDS = 20
BLOCK_BYTES = 4_000_000
REMEMBERED_WORDS = 500_000
WORD = re.compile(r"\w+")

RESULT = "toxicity double, toxic_spans array<struct<start:int,end:int,probability:double>>"


def word_features(word: str) -> list[str]:
    """The word in lower case, and how it begins if it is longer than that."""
    word = word.lower()
    return [word, *[f"{word[:size]}-" for size in PREFIXES if len(word) > size]]


@dataclass
class Model:
    """Feature weights for the toxic tag, the weights (as factors) of one tag
    after another, and how word probabilities make a document's score."""

    weights: dict[str, float]
    moves: np.ndarray
    slope: float = 1.0
    offset: float = 0.0


class Emissions(dict):
    """How much each word speaks for the toxic tag, computed when first looked up."""

    def __init__(self, weights: dict[str, float]) -> None:
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = sum(self.weights.get(feature, 0.0) for feature in word_features(word))
        return value


def _moved(before: np.ndarray, moves: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """Forward messages one word on, scaled to a sum of 1 (last axis: tags)."""
    after = before @ moves
    after[..., 1] *= odds if before.ndim == 2 else odds[:, None]
    return after / after.sum(axis=-1, keepdims=True)


def marginals(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic tag for every word of texts that stand one after
    another, and the expected number of moves between tags (2 x 2). Before its
    first word a text is in the other tag."""
    if not len(scores):
        return np.zeros(0), np.zeros((2, 2))
    chunks = -(-lengths // CHUNK)
    text = np.repeat(np.arange(len(lengths)), chunks)
    rank = np.arange(len(text)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
    size = np.minimum(lengths[text] - rank * CHUNK, CHUNK)
    start = (np.cumsum(lengths) - lengths)[text] + rank * CHUNK
    at = start[:, None] + np.arange(CHUNK)
    real = np.arange(CHUNK) < size[:, None]
    odds = np.exp(np.clip(scores, -30, 30))[np.minimum(at, len(scores) - 1)]

    # What a chunk does to the message that enters it, up to a factor of each row.
    whole = np.broadcast_to(np.eye(2), (len(text), 2, 2)).copy()
    for step in range(CHUNK):
        on = np.flatnonzero(real[:, step])
        moved = whole[on] @ moves
        moved[:, :, 1] *= odds[on, step, None]
        whole[on] = moved / moved.sum(axis=(1, 2), keepdims=True)
    entering = np.zeros((len(text), 2))
    leaving = np.ones((len(text), 2))
    entering[rank == 0] = (1, 0)
    by_rank = np.split(np.argsort(rank, kind="stable"), np.cumsum(np.bincount(rank))[:-1])
    for now in by_rank[1:]:
        message = np.einsum("ni,nij->nj", entering[now - 1], whole[now - 1])
        entering[now] = message / message.sum(axis=1, keepdims=True)
    for now in by_rank[:0:-1]:
        message = np.einsum("nij,nj->ni", whole[now], leaving[now])
        leaving[now - 1] = message / message.sum(axis=1, keepdims=True)

    forward = np.empty((CHUNK + 1, len(text), 2))
    forward[0] = entering
    for step in range(CHUNK):
        forward[step + 1] = np.where(real[:, step, None], _moved(forward[step], moves, odds[:, step]), forward[step])
    toxic, pairs, backward = np.empty((len(text), CHUNK)), np.zeros((2, 2)), leaving
    for step in range(CHUNK - 1, -1, -1):
        both = forward[step + 1] * backward
        toxic[:, step] = both[:, 1] / both.sum(axis=1)
        ahead = backward.copy()
        ahead[:, 1] *= odds[:, step]
        joint = forward[step][:, :, None] * moves * ahead[:, None, :]
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        pairs += joint[real[:, step]].sum(axis=0)
        message = ahead @ moves.T
        backward = np.where(real[:, step, None], message / message.sum(axis=1, keepdims=True), backward)
    return toxic[real], pairs


def without_copies(documents: list[np.ndarray]) -> list[int]:
    """Which documents (word numbers) to learn from: of those that share one of
    four smallest hashes of three-word runs, the first. Else all the words of a
    toxic text that was copied would seem to be toxic."""
    seen: set[tuple[int, int]] = set()
    kept = []
    for at, words in enumerate(documents):
        runs = np.append(words, [-1, -1]).astype(np.uint64)
        runs = (runs[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ runs[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) ^ runs[2:]
        keys = {(turn, int((runs * np.uint64(0x9E3779B97F4A7C15 + 2 * turn)).min())) for turn in range(4)} if len(runs) else {(0, 0)}
        if not keys & seen:
            kept.append(at)
        seen |= keys
    return kept


def toxic_features(documents: list[np.ndarray], toxic: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` features tell toxic documents. A feature counts once a
    document, and must be so much more common in toxic ones that not even one of
    all would be by chance. ``documents`` are each document's distinct features."""
    total = np.bincount(np.concatenate(documents), minlength=size)
    inside = np.bincount(np.concatenate([found for found, label in zip(documents, toxic) if label]), minlength=size)
    base, share = toxic.mean(), inside / np.maximum(total, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = inside * np.log(share / base) + np.nan_to_num((total - inside) * np.log((1 - share) / (1 - base)))
    return (share > 0.5 + base / 2) & (surprise > np.log(size) + 3)


def document_evidence(toxic: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per text how surely it holds a toxic word: the logarithm of how unlikely
    it is that none of its suspicious words is one. Words below ``SUSPICIOUS``
    do not count, or the many faint doubts of a long clean text would add up."""
    failing = np.where(toxic >= SUSPICIOUS, -np.log1p(-np.minimum(toxic, 1 - 1e-12)), 0.0)
    sums = np.bincount(np.repeat(np.arange(len(lengths)), lengths), weights=failing, minlength=len(lengths))
    return np.log(sums + 1e-2)


def fit(texts: list[str], labels: list[int]) -> Model:
    """A model of texts labelled 1 (toxic) or 0. Without texts of both labels it
    tells nothing apart and scores every text as the share of toxic ones."""
    toxic = np.array(labels, dtype=np.float64)
    if not 0 < toxic.sum() < len(toxic):
        share = (toxic.sum() + 1e-6) / (len(toxic) + 1)
        return Model({}, np.full((2, 2), 0.5), 0.0, float(np.log(share / (1 - share))))
    places: dict[str, int] = {}
    words = [np.array([places.setdefault(w, len(places)) for w in WORD.findall(text)], dtype=np.int64) for text in texts]
    kept = without_copies(words)
    words, toxic = [words[at] for at in kept], toxic[kept]
    lengths = np.array(list(map(len, words)))
    numbers: dict[str, int] = {}
    own = [[numbers.setdefault(feature, len(numbers)) for feature in word_features(word)] for word in places]
    features, word_of = np.fromiter(chain.from_iterable(own), np.int64), np.repeat(np.arange(len(own)), list(map(len, own)))
    tokens, first = np.concatenate(words), np.searchsorted(word_of, np.arange(len(own)))
    documents = [np.unique(np.concatenate([own[w] for w in np.unique(found)] or [[]]).astype(np.int64)) for found in words]
    known = toxic_features(documents, toxic, len(numbers))
    tags = np.logical_or.reduceat(known[features], first)[tokens] & np.repeat(toxic > 0, lengths)

    # Pairs of neighbouring tags as labelled; a text begins after the other tag.
    before = np.roll(tags, 1)
    before[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    wanted = np.bincount(2 * before + tags, minlength=4).reshape(2, 2)
    weights, moves = np.where(known, 3.0, 0.0), np.log((wanted + 1) / (wanted + 1).sum(axis=1, keepdims=True))
    speed, squares = 0.5, np.zeros(len(numbers))
    for _ in range(ROUNDS):
        found, pairs = marginals(np.add.reduceat(weights[features], first)[tokens], lengths, np.exp(moves))
        pull = np.bincount(tokens, weights=tags - found, minlength=len(places))
        slope = np.bincount(features, weights=pull[word_of], minlength=len(numbers)) - 0.01 * weights
        squares += slope**2
        weights += speed * slope / (np.sqrt(squares) + 1e-3)
        moves += 0.1 * (wanted - pairs) / (wanted.sum(axis=1, keepdims=True) + 1)
    found, _ = marginals(np.add.reduceat(weights[features], first)[tokens], lengths, np.exp(moves))
    told = {feature: float(weights[number]) for feature, number in numbers.items() if abs(weights[number]) > 1e-3}
    return Model(told, np.exp(moves), *_fitted_line(document_evidence(found, lengths), toxic))


def _fitted_line(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the labels on the documents' evidence, with a
    weak pull to 0 that keeps separable labels from driving it to infinity."""
    inputs, line = np.stack([evidence, np.ones_like(evidence)], axis=1), np.zeros(2)
    for _ in range(50):
        sure = 1 / (1 + np.exp(-inputs @ line))
        slope = inputs.T @ (toxic - sure) - 0.1 * line
        curve = (inputs * (sure * (1 - sure))[:, None]).T @ inputs + 0.1 * np.eye(2)
        line += np.linalg.solve(curve, slope)
    return float(line[0]), float(line[1])


def train(docs: DataFrame, labels: DataFrame, learn: Column) -> Model:
    """A model of the ``docs`` (``doc_id``, ``text``) that have a label
    (``doc_id``, ``toxic``) and for whose ``doc_id`` ``learn`` holds: of at most
    ``SAMPLE`` toxic and as many other ones, chosen by a hash of the id. A
    document labelled twice is toxic if one label says so; null labels and ids
    are ignored."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where(learn)
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for label in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id") \
        .dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    return fit([row.text or "" for row in rows], [int(row.toxic) for row in rows])


def find_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_spans``: where in
    ``text`` toxic words stand (code points, end excluded), neighbours as one
    span with the largest of their probabilities. A null text is empty. Columns
    of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = keep_row_columns(docs, "toxicity", "toxic_spans")
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        emissions = Emissions(model.weights)
        for batch in batches:
            for block in text_blocks(batch, place, BLOCK_BYTES):
                texts = [text or "" for text in block.column(place).to_pylist()]
                scores = [np.fromiter(map(emissions.__getitem__, WORD.findall(text)), np.float64) for text in texts]
                lengths = np.array(list(map(len, scores)))
                toxic, _ = marginals(np.concatenate(scores), lengths, model.moves)
                score = 1 / (1 + np.exp(-(model.slope * document_evidence(toxic, lengths) + model.offset)))
                spans = [_spans(text, found) for text, found in zip(texts, np.split(toxic, np.cumsum(lengths)[:-1]))]
                yield pa.RecordBatch.from_arrays(
                    [*block.columns, pa.array(score), pa.array(spans, pa.list_(pa.struct(
                        [("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])))],
                    names=[*block.schema.names, "toxicity", "toxic_spans"])

    kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in docs.schema)
    return docs.mapInArrow(run, f"{kinds}, {RESULT}")


def _spans(text: str, toxic: np.ndarray) -> list[tuple[int, int, float]]:
    if not (toxic >= 0.5).any():
        return []
    spans, last = [], None
    for number, word in enumerate(WORD.finditer(text)):
        if toxic[number] >= 0.5:
            if last == number - 1:
                start, _, sure = spans.pop()
                spans.append((start, word.end(), max(sure, float(toxic[number]))))
            else:
                spans.append((word.start(), word.end(), float(toxic[number])))
            last = number
    return spans


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, by a model that learns from the labels of
    four fifths of them, by a checksum of their id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    return find_toxic(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_spans")
