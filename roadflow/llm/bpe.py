"""Byte-level BPE encoding and decoding of whole texts.

Each task replays the vocabulary's merges over the distinct words of the
texts it holds, each word once, not text by text. An inverted index leads from a pair's rank
to every place where the pair stands; ranks are taken in ascending order, all
places of a rank are merged at once, and only the pairs beside them are
looked up anew. The texts are then spelled with their words' ids. No row is
shuffled, and a text longer than a block is handled on its own.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from roadflow.llm.common import keep_row_columns, read_table, text_blocks

# Splits a text into the words that merges never cross.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes of text whose distinct words are merged together.
BLOCK_BYTES = 4_000_000
# Bytes of distinct words whose ids a task keeps for its next blocks.
REMEMBERED_BYTES = 8_000_000

NO_RANK = np.int32(2**31 - 1)


class Vocabulary:
    """Token bytes by rank, and the merged rank of every pair of tokens.

    ``ranks`` maps token bytes to their id. Every single byte must be a
    token. As in any trained vocabulary, a token ranks after its parts.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.bytes_to_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[(left << 32) | right] = rank
        keys = np.fromiter(pairs.keys(), dtype=np.int64, count=len(pairs))
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], np.int64(2**63 - 1))
        self.pair_ranks = np.append(
            np.fromiter(pairs.values(), dtype=np.int32, count=len(pairs))[order], NO_RANK)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge, ``NO_RANK`` where there is none."""
        keys = (left.astype(np.int64) << 32) | right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_RANK)


def read_ranks(path: str) -> bytes:
    """The rank file's content, to be sent to the tasks (under 1 MB)."""
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from lines of ``<base64 token> <rank>``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class Numbers(dict):
    """Numbers its keys 0, 1, 2, ... as they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def distinct(positions: np.ndarray) -> np.ndarray:
    positions = np.sort(positions)
    return positions[np.append(True, positions[1:] != positions[:-1])]


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words one after another, and each word's id count."""
    if not words:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    # One gap before each word and one at the end: a gap pairs with nothing.
    starts = np.cumsum(lengths + 1) - lengths
    size = int(lengths.sum()) + len(words) + 1
    symbols = np.full(size, -1, dtype=np.int32)
    inside = np.ones(size, dtype=bool)
    inside[starts - 1] = False
    inside[-1] = False
    symbols[inside] = vocabulary.bytes_to_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
    after = np.arange(1, size + 1, dtype=np.int64)
    before = np.arange(-1, size - 1, dtype=np.int64)
    pair_rank = np.full(size, NO_RANK, dtype=np.int32)
    within = np.flatnonzero(inside[:-1] & inside[1:])
    pair_rank[within] = vocabulary.merged(symbols[within], symbols[within + 1])

    places: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []

    def index(positions: np.ndarray) -> None:
        ranks = pair_rank[positions]
        found = ranks != NO_RANK
        positions, ranks = positions[found], ranks[found]
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for rank, start, end in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:]):
            if rank in places:
                places[rank].append(positions[start:end])
            else:
                places[rank] = [positions[start:end]]
                heapq.heappush(waiting, rank)

    index(within)
    while waiting:
        rank = heapq.heappop(waiting)
        found = places.pop(rank)
        at = found[0] if len(found) == 1 else distinct(np.concatenate(found))
        at = at[pair_rank[at] == rank]
        if not len(at):
            continue
        if len(at) > 1:
            touching = after[at[:-1]] == at[1:]
            if touching.any():  # as in "aaaa": every other pair of a run, from its left end
                step = np.arange(len(at))
                first = np.maximum.accumulate(np.where(np.append(True, ~touching), step, 0))
                at = at[(step - first) % 2 == 0]
        gone = after[at]
        follower = after[gone]
        symbols[at], symbols[gone] = rank, -2
        pair_rank[gone] = NO_RANK
        after[at] = follower
        before[follower] = at
        left = before[at]
        touched = np.concatenate((at, left[symbols[left] >= 0]))
        right = symbols[after[touched]]
        pair_rank[touched] = np.where(right >= 0, vocabulary.merged(symbols[touched], right), NO_RANK)
        index(distinct(touched))

    alive = symbols >= 0
    counts = np.add.reduceat(alive, starts - 1, dtype=np.int64)
    return symbols[alive], counts


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` (``count`` of them) of every run."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


class Encoder:
    """Encodes block after block of texts, merging only words that no earlier
    block of the task held."""

    def __init__(self, vocabulary: Vocabulary, pattern: regex.Pattern):
        self.vocabulary, self.pattern = vocabulary, pattern
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.word_bytes = Numbers(), 0
        self.ids = np.zeros(0, np.int32)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, words: list[bytes]) -> None:
        """Add the ids of newly numbered words, in the order of their numbers."""
        known = np.fromiter((self.vocabulary.ranks.get(word, -1) for word in words), np.int32, len(words))
        rest = np.flatnonzero(known < 0)
        merged, merged_counts = merge_words([words[i] for i in rest], self.vocabulary)
        starts, counts = np.arange(len(words)), np.ones(len(words), dtype=np.int64)
        starts[rest] = len(words) + np.cumsum(merged_counts) - merged_counts
        counts[rest] = merged_counts
        self.starts = np.concatenate((self.starts, len(self.ids) + starts))
        self.counts = np.concatenate((self.counts, counts))
        self.ids = np.concatenate((self.ids, known, merged))
        self.word_bytes += sum(map(len, words))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if self.word_bytes > REMEMBERED_BYTES:
            self._forget()
        before = len(self.numbers)
        spelled = [np.array(list(map(self.numbers.__getitem__, self.pattern.findall(text))), dtype=np.int64)
                   for text in texts]
        self._learn([word.encode("utf-8", "surrogatepass") for word in islice(self.numbers, before, None)])
        return [self.ids[spread(self.starts[at], self.counts[at])] for at in spelled]


def encode(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (the text's ids as packed little-endian
    unsigned 32-bit integers) and ``n_tokens``.

    Special tokens in a text are ordinary text. A null or empty text has no
    tokens. Every row is kept, repeated ones too; an input column named like
    a result is replaced.
    """
    content = read_ranks(rank_file)
    docs = keep_row_columns(docs, "token_ids", "n_tokens")
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(parse_ranks(content)), regex.compile(SPLIT_PATTERN))
        for block in (block for batch in batches for block in text_blocks(batch, at, BLOCK_BYTES)):
            ids = encoder.encode([text or "" for text in block.column(at).to_pylist()])
            packed = pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*block.columns, packed, pa.array(map(len, ids), pa.int64())],
                names=[*block.schema.names, "token_ids", "n_tokens"])

    schema = StructType([*docs.schema.fields, StructField("token_ids", BinaryType()), StructField("n_tokens", LongType())])
    return docs.mapInArrow(run, schema)


def decode(tokens: DataFrame, rank_file: str, ids_col: str = "token_ids") -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that the packed ids stand for
    (empty for null)."""
    content = read_ranks(rank_file)
    tokens = keep_row_columns(tokens, "decoded")
    at = tokens.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = {rank: token for token, rank in parse_ranks(content).items()}.__getitem__
        for block in (block for batch in batches for block in text_blocks(batch, at, BLOCK_BYTES)):
            texts = [b"".join(map(names, np.frombuffer(ids or b"", "<u4").tolist()))
                     for ids in block.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*block.columns, pa.array(texts, pa.binary())], names=[*block.schema.names, "decoded"])

    return tokens.mapInArrow(run, StructType([*tokens.schema.fields, StructField("decoded", BinaryType())]))


def multilingual_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return per document the
    number of tokens and the SHA-256 of its packed ids and decoded bytes."""
    ranks = multilingual_ranks()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return decode(encode(docs, ranks).drop("text"), ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
