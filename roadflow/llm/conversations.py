"""Repairing the structure of conversations at the least cost.

A conversation should be an optional system message, then user and assistant in
turn, the assistant last. Messages may be kept, given another role, deleted, or
inserted empty. Which edits are cheapest is found as the lightest derivation:
an item says how far a conversation is repaired and whose turn it is, an edit
derives an item from another, and an agenda hands out items in order of (cost,
edits), so the first time that an item comes up is its best (Knuth's rule).

A conversation is cut into pieces of ``PIECE`` messages. Each piece has its best
derivations from and to every state, and these are derived further, piece by
piece. So one conversation may hold most of all messages.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = 256
DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
SPACE = " \t\n\x0b\x0c\r"

# States: nothing yet, after system, after user, after assistant. What may come
# next, and the role that an edit gives a message there.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
GIVEN_ROLE = ("user", "user", "assistant", "user")
COMPLETE = (0, 3)

COUNTS = ("blank", "duplicate", "truncated", "illegal", "turns")
PIECES = "conv_id {kind}, turn long, role string, digest binary, number long, ends array<string>, span array<long>, " + \
    ", ".join(f"{name} long" for name in COUNTS) + ", derived binary"
REPAIRS = "conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"

Derived = dict[int, tuple[int, str]]


@lru_cache(maxsize=100_000)
def lightest(messages: str, start: int) -> Derived:
    """The cheapest edits from ``start`` to every state after ``messages``, of
    equally cheap ones the first in order of letters: cost and initials.

    A message is the initial of its role, in upper case if its text breaks off,
    or ``x`` if it must be deleted. Edits are Keep, Rerole, Delete and Insert.
    """
    agenda, done, found = [(0, "", 0, start)], set(), {}
    while agenda:
        cost, audit, at, state = heappop(agenda)
        if (at, state) in done:
            continue
        done.add((at, state))
        given = NEXT[state][GIVEN_ROLE[state][0]]
        heappush(agenda, (cost + INSERT, audit + "I", at, given))
        if at == len(messages):
            found[state] = (cost, audit)
            continue
        message = messages[at]
        heappush(agenda, (cost + DELETE, audit + "D", at + 1, state))
        if message != "x":
            left = cost + (TRUNCATED if message.isupper() else 0)
            heappush(agenda, (left + REROLE, audit + "R", at + 1, given))
            if message.lower() in NEXT[state]:
                heappush(agenda, (left, audit + "K", at + 1, NEXT[state][message.lower()]))
    return found


def extended(before: Derived, piece: list[Derived]) -> Derived:
    """The best derivations over one more piece."""
    found: Derived = {}
    for state, (cost, audit) in before.items():
        for end, (more, edits) in piece[state].items():
            found[end] = min(found.get(end, (cost + more, audit + edits)), (cost + more, audit + edits))
    return found


def _messages(conversations: DataFrame) -> DataFrame:
    """Messages in the form in which they are compared: null roles and texts as
    one space, with a digest that orders those of one turn and role."""
    filled = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"))
    return filled.withColumn("digest", F.unhex(F.md5("text")))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted messages into pieces and derive these. A row of the input
    stands for ``n`` equal messages."""
    names = ["conv_id", "turn", "role", "digest", "number", "ends", "span", *COUNTS, "derived"]
    rows: list[tuple] = []
    codes, first, number = [], None, 0

    def close() -> None:
        nonlocal number, codes, first
        if codes:
            text = "".join(codes)
            rows.append((*first[:4], number, [first[4], last], [low, turn], *counts.values(),
                         pickle.dumps([lightest(text, start) for start in range(4)])))
        number, codes, first = number + 1, [], None

    for batch in batches:
        kind = batch.schema.field(0).type
        for conv, turn_now, role, digest, blank, truncated, repeated, n in zip(*[c.to_pylist() for c in batch.columns]):
            initial = role[:1]
            for copy in range(n):
                if first and (conv != first[0] or len(codes) == PIECE):
                    close()
                if first is None:
                    first, counts, last, turn = (conv, turn_now, role, digest, initial), dict.fromkeys(COUNTS, 0), None, None
                    low = turn_now
                if last is not None:
                    counts["illegal"] += last + initial not in ("su", "ua", "au")
                if turn_now is not None and turn_now != turn:
                    counts["turns"] += 1
                    low = turn_now if low is None else low
                again = not blank and (repeated or copy > 0)
                fault = "blank" if blank else "duplicate" if again else "truncated" if truncated else None
                if fault:
                    counts[fault] += 1
                code = initial if initial and initial in "sua" else "o"
                codes.append("x" if blank or again else code.upper() if truncated else code)
                last, turn = initial, turn_now
        if len(rows) > 1000:
            yield _batch(rows, names, kind)
            rows.clear()
    close()
    if rows:
        yield _batch(rows, names, kind)


def _batch(rows: list[tuple], names: list[str], kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows))
    types = {"conv_id": kind, "turn": pa.int64(), "role": pa.string(), "digest": pa.binary(), "text": pa.string(),
             "ends": pa.list_(pa.string()), "span": pa.list_(pa.int64()), "derived": pa.binary(), "audit": pa.string(),
             "edit": pa.string(), "sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, types.get(n, pa.int64())) for c, n in zip(columns, names)], names=names)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Derive whole conversations from their pieces, which come in order."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    held = None

    def result() -> tuple:
        cost, audit = min(held["derived"][state] for state in COMPLETE if state in held["derived"])
        low, high = held["low"], held["high"]
        gaps = 0 if low is None else high - low + 1 - held["turns"]
        return (held["conv_id"], gaps, *[held[name] for name in COUNTS[:4]], cost, audit)

    for batch in batches:
        kind, rows = batch.schema.field(0).type, []
        for piece in batch.to_pylist():
            (start, end), (low, high) = piece["ends"], piece["span"]
            if held is None or held["conv_id"] != piece["conv_id"]:
                if held:
                    rows.append(result())
                held = {"conv_id": piece["conv_id"], "derived": {0: (0, "")}, "last": None, "low": None, "high": None,
                        **dict.fromkeys(COUNTS, 0)}
            for name in COUNTS:
                held[name] += piece[name]
            if held["last"] is not None:
                held["illegal"] += held["last"] + start not in ("su", "ua", "au")
            held["turns"] -= low is not None and held["high"] == low
            held["low"] = low if held["low"] is None else held["low"]
            held["high"], held["last"] = high if high is not None else held["high"], end
            held["derived"] = extended(held["derived"], pickle.loads(piece["derived"]))
        if rows:
            yield _batch(rows, names, kind)
    if held:
        yield _batch([result()], names, kind)


def repairs(conversations: DataFrame) -> DataFrame:
    """Per ``conv_id`` what is wrong with its messages (``turn``, ``role``,
    ``text``) and the cheapest repair: its ``cost`` and ``audit``, the edits'
    initials in the order of the messages.

    Messages are taken by turn (without one first), those of one turn by role
    and a digest of their text. The first fault counts: ``blank`` texts,
    ``duplicate`` messages (role and text as before), ``truncated`` texts that
    end without ``.``, ``!`` or ``?``. ``illegal`` counts neighbours whose roles
    may not follow each other, ``gaps`` the missing turns. Null roles and texts
    are a space; messages without a ``conv_id`` form one conversation.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    ended = F.rtrim("text", F.lit(SPACE))
    # Equal messages are counted before anything is sorted, so that no number of
    # copies loads one task.
    counted = _messages(conversations).groupBy(
        "conv_id", "turn", "role", "digest", (ended == "").alias("blank"),
        (~F.substring(ended, -1, 1).isin(".", "!", "?")).alias("truncated")).agg(F.count(F.lit(1)).alias("n"))
    turn = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    firsts = counted.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d")).agg(
        F.min(turn).alias("first"))
    marked = counted.join(firsts, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d"))) \
        .select("conv_id", "turn", "role", "digest", "blank", "truncated", (turn > F.col("first")).alias("repeated"), "n")
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "digest"]
    pieces = marked.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_pieces, PIECES.format(kind=kind))
    return pieces.repartition("conv_id").sortWithinPartitions(*order, "number").mapInArrow(_joined, REPAIRS.format(kind=kind))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply edits to sorted messages; a conversation's edits come before them."""
    audit, state, number, conv = iter(""), 0, 0, None

    def insertions(rows: list[tuple]) -> str | None:
        """Add the messages inserted here; returns the edit of the next one."""
        nonlocal state, number
        for edit in audit:
            if edit != "I":
                return edit
            rows.append((conv, number, edit, GIVEN_ROLE[state], ""))
            state, number = NEXT[state][GIVEN_ROLE[state][0]], number + 1
        return None

    names = ["conv_id", "number", "edit", "role", "text"]
    for batch in batches:
        kind, rows = batch.schema.field(0).type, []
        for conv_now, edits, role, text in zip(*[batch.column(i).to_pylist() for i in range(4)]):
            if edits is not None:
                insertions(rows)
                audit, state, number, conv = iter(edits), 0, 0, conv_now
                continue
            edit = insertions(rows)
            if edit != "D":
                role = GIVEN_ROLE[state] if edit == "R" else role
                rows.append((conv, number, edit, role, text))
                state, number = NEXT[state][role[0]], number + 1
        if rows:
            yield _batch(rows, names, kind)
    rows = []
    insertions(rows)
    if rows:
        yield _batch(rows, names, kind)


def repaired(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """The messages after the repairs that were ``found``: ``conv_id``,
    ``number`` from 0, the ``edit`` that made it, ``role`` and ``text``. A
    conversation's messages follow each other in one partition."""
    kind = conversations.schema["conv_id"].dataType.simpleString()
    nothing = F.lit(None)
    rows = found.select("conv_id", "audit", nothing.cast("string").alias("role"), nothing.cast("string").alias("text"),
                        nothing.cast("long").alias("turn"), nothing.cast("binary").alias("digest")).unionByName(
        _messages(conversations).withColumn("audit", nothing.cast("string")))
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "digest",
    ).select("conv_id", "audit", "role", "text").mapInArrow(_edited, f"conv_id {kind}, number long, edit string, role string, text string")


def digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of every conversation of ``repaired``: its ``role:text`` joined
    by newlines, without holding more than a batch of them."""
    kind = messages.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest, arrow = None, None, None
        for batch in batches:
            arrow, rows = batch.schema.field(0).type, []
            for conv_now, number, role, text in zip(*[batch.column(i).to_pylist() for i in range(4)]):
                if number == 0:
                    if digest:
                        rows.append((conv, digest.hexdigest()))
                    conv, digest = conv_now, hashlib.sha256()
                digest.update(f"{chr(10) if number else ''}{role}:{text}".encode())
            if rows:
                yield _batch(rows, ["conv_id", "sha256"], arrow)
        if digest:
            yield _batch([(conv, digest.hexdigest())], ["conv_id", "sha256"], arrow)

    return messages.select("conv_id", "number", "role", "text").mapInArrow(run, f"conv_id {kind}, sha256 string")
