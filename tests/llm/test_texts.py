"""Text operators against brute force on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from roadflow.llm import bpe, language, lines, mixing, near_texts, scoring

DOCS = "doc_id long, text string, lang string, source string, n_lines string, score string"
PASSAGE = " ".join(f"word{i}" for i in range(60))
# Texts made up for these tests.
TEXTS = [
    None, "", "   \n\t ", "one", PASSAGE, PASSAGE, PASSAGE + " more", PASSAGE.replace("word30", "other"),
    "A Shared Heading Line\nfirst text\nshort", "  a shared heading line \nsecond text\nshort", "a shared heading line",
    "don't stop 123 !! \U0001f600 \n\n  中文字符 ééé", "a" * 3000, "1234 5678 !!", "The END the end of the text",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en" if i % 2 else "fr", f"s{i % 3}" if i % 5 else None, "x", "y") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id here, and a shared heading line", None, "s0", "x", "y")], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_tokens_equal_the_library_and_decode_to_the_text(docs):
    ranks = bpe.multilingual_ranks()
    wanted = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                               mergeable_ranks=bpe.parse_ranks(bpe.read_ranks(ranks)))
    for row in bpe.decode(bpe.encode(docs, ranks), ranks).collect():
        ids = wanted.encode_ordinary(row.text or "")
        assert bytes(row.token_ids) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert row.n_tokens == len(ids) and bytes(row.decoded).decode() == (row.text or "")


@pytest.mark.parametrize("remembered", [0, 8_000_000])
def test_words_of_earlier_blocks_are_encoded_alike(monkeypatch, remembered):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", remembered)
    ranks = bpe.parse_ranks(bpe.read_ranks(bpe.multilingual_ranks()))
    wanted = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, special_tokens={}, mergeable_ranks=ranks)
    encoder = bpe.Encoder(bpe.Vocabulary(ranks), regex.compile(bpe.SPLIT_PATTERN))
    texts = [text or "" for text in TEXTS]
    for block in (texts[:6], [], texts[4:], texts, [""]):
        assert [ids.tolist() for ids in encoder.encode(block)] == [wanted.encode_ordinary(text) for text in block]


def test_a_line_stays_in_its_first_document_only(docs):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").lower()

    rows = [(math.inf if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect()]
    first = {}
    for doc, text in rows:
        for line in text.split("\n"):
            first[key(line)] = min(first.get(key(line), math.inf), doc)
    wanted = Counter()
    for doc, text in rows:
        kept = [x for x in text.split("\n") if len(key(x)) < 10 or first[key(x)] == doc]
        wanted[doc, text.count("\n") + 1, text.count("\n") + 1 - len(kept), "\n".join(kept)] += 1
    got = lines.drop_repeated_lines(docs, batches=3)
    assert got.columns == [c for c in docs.columns if c != "n_lines"] + ["n_lines", "n_dropped"]
    assert Counter((math.inf if r.doc_id is None else r.doc_id, r.n_lines, r.n_dropped, r.text)
                   for r in got.collect()) == wanted


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(docs, monkeypatch):
    rows = [(r.doc_id, shingle_set(r.text)) for r in docs.collect()]
    links, parent = Counter(), list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        one, other = rows[a][1], rows[b][1]
        if one and other and len(one & other) >= 0.8 * len(one | other):
            links.update((a, b))
            old, new = parent[b], parent[a]
            parent = [new if p == old else p for p in parent]
    ids = {p: min((rows[i][0] for i in range(len(rows)) if parent[i] == p and rows[i][0] is not None), default=None)
           for p in parent}
    wanted = Counter((rows[i][0], ids[parent[i]], links[i]) for i in range(len(rows)))
    assert Counter(map(tuple, near_texts.near_duplicates(docs).collect())) == wanted
    monkeypatch.setattr(near_texts, "BLOCK_TEXTS", 2)  # the same over several blocks
    assert Counter(map(tuple, near_texts.near_duplicates(docs).collect())) == wanted


def test_pairs_at_the_threshold_are_found(spark):
    # 13 made-up words, and the same with another last one: 8 of 10 shingles are shared.
    rows = [(2 * i + j, " ".join([*(f"w{i}x{k}" for k in range(12)), f"end{j}"])) for i in range(3000) for j in (0, 1)]
    found = near_texts.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("n_links != 1 or class_id != doc_id - doc_id % 2").count() == 0


def test_one_of_each_class_stays(docs):
    kept = [r.doc_id for r in near_texts.one_of_each_class(docs).collect()]
    assert len(kept) == len(set(kept)) and 4 in kept and not {5, 6, 7} & set(kept)
    assert {0, 1, 2, 3, 8, 9, 10, None} <= set(kept)


def test_mix_meets_the_targets(spark):
    rows = [(i, "w " * (1 + i * i % 37), "a" if i % 3 else "b" if i % 2 else None) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.copies(docs).collect()
    total = sum(r.size for r in got)
    targets = {r.source: r.target for r in got}
    sizes = {r.source: r.source_size for r in got}
    assert math.isclose(sum(targets.values()), 1.5 * total)
    assert all(targets[s] <= 2 * sizes[s] for s in sizes)
    for source in sizes:
        assert abs(sum(r.size * r.copies for r in got if r.source == source) - targets[source]) <= 37
    assert {r.copies for r in got} <= {0, 1, 2}
    assert sorted(map(repr, got)) == sorted(map(repr, mixing.copies(docs.repartition(5)).collect()))


def test_scores_equal_the_plain_formula(docs):
    learnt = F.col("doc_id") % 4 != 1
    texts = [(r.doc_id, [*(r.text or "").lower().split(), None]) for r in docs.collect()]
    train = [words for doc, words in texts if doc is not None and doc % 4 != 1]
    single = Counter(w for words in train for w in words)
    pairs = Counter(p for words in train for p in zip([None, *words], words))
    total = sum(single.values()) + 0.5 * (len(single) + 1)
    wanted = Counter()
    for doc, words in texts:
        root = [(single[w] + 0.5) / total for w in words]
        arcs = [(pairs[p] + 4 * r) / (single[p[0]] + 4) for p, r in zip(zip([None, *words], words), root)]
        wanted[doc, len(words), sum(single[w] > 0 for w in words), round(sum(map(math.log10, root)), 6),
               round(sum(map(math.log10, arcs)), 6)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6))
                   for r in scoring.score(docs, learnt).collect()) == wanted


def test_languages_of_held_out_documents(spark, sf_mid):
    found = language.document_languages(spark, sf_mid).join(
        spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_have_no_language(docs, no_docs):
    model = language.train(docs, F.col("doc_id"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, model).collect()}
    assert all(got[i] == ("und", 0.0) for i in (0, 1, 2, 13))
    assert all(got[i][0] in ("en", "fr") and 0 <= got[i][1] <= 1 for i in (3, 4, 11, 12))
    assert language.train(no_docs, F.col("doc_id")) is None


def test_documents_stay_when_no_text_has_a_language(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    got = corpus_pipeline.identify_languages(spark, unlabelled, "")
    assert got.columns == docs.columns
    wanted = Counter(r for r in unlabelled.collect() if any(map(str.isalpha, r.text or "")))
    assert wanted and Counter(got.collect()) == wanted


def test_wrong_languages_are_corrected(spark, sf_mid):
    documents = spark.read.parquet(f"{sf_mid}/documents.parquet")
    true = {r.doc_id: r.lang for r in documents.select("doc_id", "lang").collect()}
    # Every 40th document is given a wrong language for this test.
    other = F.when(F.col("lang") == "en", "de").otherwise("en")
    mixed_up = documents.withColumn("lang", F.when(F.col("doc_id") % 40 == 0, other).otherwise(F.col("lang")))
    got = {r.doc_id: r.lang for r in corpus_pipeline.identify_languages(spark, mixed_up, "").select("doc_id", "lang").collect()}
    wrong = [i for i in got if i % 40 == 0]
    assert sum(got[i] == true[i] for i in wrong) > len(wrong) / 2
    assert all(got[i] == true[i] for i in got if i % 40)


def test_empty_tables(no_docs):
    assert bpe.encode(no_docs, bpe.multilingual_ranks()).count() == 0
    assert language.identify(no_docs, None).count() == 0
    assert lines.drop_repeated_lines(no_docs).count() == 0
    assert near_texts.near_duplicates(no_docs).count() == 0
    assert mixing.mix(no_docs).count() == 0
    assert scoring.score(no_docs, F.lit(True)).count() == 0


def test_digests(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text")
    got = {r.doc_id: r.decoded_sha256 for r in bpe.token_digests(spark, odd_dir).collect()}
    assert got == {r.doc_id: hashlib.sha256((r.text or "").encode()).hexdigest() for r in documents.collect()}


def test_counts_of_any_size_are_packed_whole():
    for largest in (0, 255, 256, 2**32 - 1, 2**32, 2**53):
        counts = np.array([0, 1, largest], dtype=np.uint64)
        assert (scoring.unpacked_counts(scoring.packed_counts(counts)) == counts).all()
    slices = pa.table({"keys": [scoring.packed_keys(np.array([5], np.uint64))] * 3,
                       "counts": [scoring.packed_counts(np.array([2**32 - 1], np.uint64))] * 3})
    assert scoring._totals(slices)[0].tolist() == [3 * (2**32 - 1)]


def test_language_sample_is_bounded_without_ids(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_PER_LANGUAGE", 20)
    seen = []
    monkeypatch.setattr(language, "fit", lambda bits, labels: seen.append(len(labels)))
    rows = [(None, "en", f"some text number {i}") for i in range(500)] + [(None, "fr", "la même chose")] * 500
    language.train(spark.createDataFrame(rows, "doc_id long, lang string, text string"), F.col("doc_id"))
    assert seen and seen[0] <= 40
