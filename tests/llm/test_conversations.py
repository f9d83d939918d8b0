"""Conversation repair against trying out all edits, on made-up conversations."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import pytest

from roadflow.llm import conversations as C

SCHEMA = "conv_id long, turn int, role string, text string"
WANTED = re.compile(r"(s?(ua)+)?")


def _all_edits(rows):
    """(cost, audit, repaired messages) of the cheapest repair, by trying every edit of every message."""
    seen, faults = set(), []
    for role, text in rows:
        ended = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not ended else "duplicate" if (role, text) in seen else "truncated" if ended[-1] not in ".!?" else None)
        seen.add((role, text))

    @lru_cache(None)
    def best(at, state, allowed):
        """Cheapest edits from message ``at`` on, after a message with initial
        ``state``, with up to ``allowed`` insertions."""
        options = []
        if at == len(rows) and state in ("", "a"):
            options.append((0, "", ()))
        if at < len(rows):
            role, text = rows[at]
            tail = best(at + 1, state, allowed)
            options.append((tail[0] + 2, "D" + tail[1], tail[2]))
            if faults[at] in (None, "truncated"):
                for edit, cost, new in (("K", 0, role), ("R", 1, "user"), ("R", 1, "assistant")):
                    if new[:1] and state + new[0] in ("s", "u", "su", "ua", "au"):
                        tail = best(at + 1, new[0], allowed)
                        options.append((tail[0] + cost + 5 * (faults[at] == "truncated"), edit + tail[1], ((new, text), *tail[2])))
        if allowed:
            new = "assistant" if state == "u" else "user"
            tail = best(at, new[0], allowed - 1)
            options.append((tail[0] + 5, "I" + tail[1], ((new, ""), *tail[2])))
        return min(options, key=lambda o: o[:2]) if options else (10**9, "", ())

    cost, audit, messages = best(0, "", 4)
    assert WANTED.fullmatch("".join(role[0] for role, _ in messages))
    return faults, cost, audit, messages


@pytest.mark.parametrize("piece", [2, 256])
def test_repairs_equal_trying_all_edits(spark, monkeypatch, piece):
    monkeypatch.setattr(C, "PIECE", piece)
    choose = random.Random(2)
    texts = ["Yes.", "No", "Why? ", "", " \n", "So! \t", "And then.", "ok", "Fine."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    made = {conv: [(turn * choose.choice([1, 1, 2]) if turn else None, choose.choice(roles), choose.choice(texts))
                   for turn in range(choose.randrange(1, 10))] for conv in range(150)}
    rows = [(conv, *row) for conv, own in made.items() for row in own for _ in range(choose.choice([1, 1, 1, 2]))]
    rows += [(None, 1, "user", "A null id."), (None, 2, "assistant", None), (500, None, None, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = C.repairs(frame).collect()
    assert len(found) == 152
    after, edits = {}, {}
    messages = C.repaired(frame, spark.createDataFrame(found, C.REPAIRS.format(kind="long")))
    for row in messages.collect():
        after.setdefault(row.conv_id, []).append((row.number, row.role, row.text))
        edits.setdefault(row.conv_id, []).append(row.edit)
    hashes = {r.conv_id: r.sha256 for r in C.digests(messages).collect()}
    for row in found:
        own = [(t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x in rows if c == row.conv_id]
        own.sort(key=lambda m: (m[0] is not None, m[0] or 0, m[1], hashlib.md5(m[2].encode()).digest()))
        faults, cost, audit, wanted = _all_edits([m[1:] for m in own])
        assert (row.cost, row.audit) == (cost, audit), own
        assert [row[name] for name in ("blank", "duplicate", "truncated")] == [
            faults.count(name) for name in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        turns = [m[0] for m in own if m[0] is not None]
        assert row.gaps == (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0), own
        assert [m[1:] for m in sorted(after.get(row.conv_id, []))] == list(wanted)
        if wanted:
            joined = "\n".join(f"{role}:{text}" for role, text in wanted)
            assert hashes[row.conv_id] == hashlib.sha256(joined.encode()).hexdigest()
            assert edits[row.conv_id].count("I") == audit.count("I")


def test_one_long_conversation_and_none(spark):
    rows = [(1, turn, "user" if turn % 2 == 0 else "assistant", f"Message {turn}.") for turn in range(3001)]
    rows += [(1, 7, "assistant", "Message 7.")] * 2000
    [row] = C.repairs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (row.duplicate, row.gaps, row.cost) == (2000, 0, 4002) and row.audit.count("D") == 2001
    none = spark.createDataFrame([], SCHEMA)
    assert C.repairs(none).count() == 0 and C.digests(C.repaired(none, C.repairs(none))).count() == 0
