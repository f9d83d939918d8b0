"""The toxicity model against all tag sequences, and on made-up labelled texts."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadflow.llm import toxicity


@pytest.mark.parametrize("chunk", [1, 3, 128])
def test_marginals_equal_all_tag_sequences(monkeypatch, chunk):
    monkeypatch.setattr(toxicity, "CHUNK", chunk)
    rng = np.random.default_rng(1)
    lengths, moves = np.array([5, 0, 1, 7]), np.array([[0.9, 0.2], [0.5, 1.4]])
    scores = rng.normal(0, 2, lengths.sum())
    wanted, wanted_pairs = [], np.zeros((2, 2))
    for own in np.split(scores, np.cumsum(lengths)[:-1]):
        total, toxic, pairs = 0.0, np.zeros(len(own)), np.zeros((2, 2))
        for tags in product((0, 1), repeat=len(own)):
            steps = list(zip((0, *tags), tags))
            weight = np.exp(np.dot(own, tags)) * np.prod([moves[step] for step in steps])
            total, toxic = total + weight, toxic + weight * np.array(tags)
            for step in steps:
                pairs[step] += weight
        wanted, wanted_pairs = [*wanted, *(toxic / total)], wanted_pairs + pairs / total
    found, pairs = toxicity.marginals(scores, lengths, moves)
    assert found == pytest.approx(wanted) and pairs == pytest.approx(wanted_pairs)


def _texts(number, seed):
    """Made-up texts; every third holds made-up insults, some with endings of their own."""
    choose = random.Random(seed)
    words = [a + b + c for a in ("ba", "de", "mi") for b in ("lo", "ra", "sun") for c in ("", "t", "ne", "rk")]
    rows = []
    for at in range(number):
        text = [choose.choice(words) for _ in range(choose.randrange(20, 60))]
        if at % 3 == 0:
            for _ in range(3):
                text.insert(choose.randrange(len(text)), choose.choice(["Zonk", "fripp" + choose.choice("aeiou") + choose.choice("xyz")]))
        rows.append((at, " ".join(text), int(at % 3 == 0)))
    return rows


def test_toxic_documents_and_words_are_found(spark):
    rows = _texts(300, 1)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(5, None), (None, 1), (999, 0)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, F.col("doc_id") < 200)
    odd = [(1000, None), (1001, ""), (1002, "  ...  "), (1003, "balo " * 100_000 + "zonk"), (1004, "balo " * 100_000), (None, "zonk zonk!")]
    given = docs.union(spark.createDataFrame(odd + odd[:1], docs.schema)).withColumn("toxicity", F.lit("old")).withColumn("run", F.lit(1))
    found = toxicity.find_toxic(given, model).collect()
    assert len(found) == 307 and found[0].asDict().keys() == {"doc_id", "text", "run", "toxicity", "toxic_spans"}
    by_id = {r.doc_id: r for r in found}
    assert all((by_id[i].toxicity >= 0.5) == bool(y) for i, _, y in rows)
    assert {i for i in (None, *range(1000, 1005)) if by_id[i].toxicity >= 0.5} == {None, 1003}
    assert [(s.start, s.end) for s in by_id[None].toxic_spans] == [(0, 9)]
    assert [(s.start, s.end) for s in by_id[1003].toxic_spans] == [(500_000, 500_004)]
    for i, text, _ in rows:
        marked = {word.lower() for s in by_id[i].toxic_spans for word in text[s.start:s.end].split()}
        assert marked == {word.lower() for word in text.split() if word == "Zonk" or word.startswith("fripp")}


def test_without_labels_of_both_kinds_all_texts_score_alike(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for rows, least, most in (([], 0, 0.01), ([(1, 0)], 0, 0.01), ([(1, 1), (2, 1)], 0.5, 1)):
        model = toxicity.train(docs, spark.createDataFrame(rows, "doc_id long, toxic int"), F.lit(True))
        scores = {r.toxicity for r in toxicity.find_toxic(docs, model).collect()}
        assert len(scores) == 1 and least <= scores.pop() <= most
    assert toxicity.find_toxic(docs.limit(0), model).count() == 0
