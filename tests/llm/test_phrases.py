"""Collocations against counting every phrase of every text in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from roadflow.llm import phrases


def _brute_force(rows, min_count, top, share=100):
    counts, totals, result = {}, Counter(), []
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                for start in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[start:start + size])] += 1
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:j]: max(a for q, a in frequent.items() if len(q) > j - i and any(q[s:s + j - i] == p[i:j] for s in range(len(q))))
                   for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        scored = []
        for p, a in frequent.items():
            if 100 * covered.get(p, -1) >= share * a:
                continue
            score, _, left, right = min(
                (1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("share", [100, 60])
def test_collocations_equal_brute_force(spark, monkeypatch, share):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 500)
    monkeypatch.setattr(phrases, "BLOCK_POSITIONS", 300)
    monkeypatch.setattr(phrases, "SHARES", 2)
    choose = random.Random(5)
    words = ["New", "york", "a", "a", "the", "City", "of", "é", "x y", "ÄB"]
    rows = [(choose.choice(["en", "fr", None]), "".join(
        choose.choice(words) + choose.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "\r\n", ","]) for _ in range(choose.randrange(80))))
        for _ in range(150)]
    rows += [("en", None), ("en", ""), ("xx", "only once"), ("en", "new york city " * 40), ("en", "the end. " * 30)] + rows[:5]
    got = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), 12, share, 30)
    assert sorted(map(tuple, got.collect())) == _brute_force(rows, 12, 30, share)


def test_nothing_frequent(spark):
    for rows in ([], [("en", "a b c")], [(None, None)], [("en", "a. b. " * 200)]):
        assert phrases.collocations(spark.createDataFrame(rows, "lang string, text string")).count() == 0


def test_trie_finds_what_was_added_and_nothing_else():
    rng = np.random.default_rng(3)
    trie = phrases.Trie(500)
    pairs = np.unique(np.append(rng.integers(1, 501, (3000, 2)), [[7, w] for w in range(1, 501)], axis=0), axis=0).astype(np.int32)
    slots = trie.add(pairs[:, 0], pairs[:, 1])
    assert len(np.unique(slots)) == len(pairs) and (trie.step(pairs[:, 0], pairs[:, 1]) == slots).all()
    known = set(map(tuple, pairs.tolist()))
    every = np.array([(a, b) for a in range(501) for b in range(501)], dtype=np.int32)
    found = trie.step(every[:, 0], every[:, 1]) > 0
    assert {tuple(p) for p in every[found].tolist()} == known
