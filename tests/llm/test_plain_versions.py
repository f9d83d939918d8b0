"""Corpus operators against plain Python versions, on rows made up for these tests."""

from __future__ import annotations

import random
from collections import Counter
from urllib.parse import urljoin, urlsplit

import pytest

import corpus_pipeline
from roadflow.llm import bpe, mixing, urls


def plain_targets(sizes):
    """Words due to each source, whose weights are 5, 2, 1 in code-point order."""
    order = sorted(s for s in sizes if s is not None) + [None] * (None in sizes)
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(order)}
    full = set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        rest = sum(w for s, w in weights.items() if s not in full)
        targets = {s: 2 * sizes[s] if s in full else w * left / rest for s, w in weights.items()}
        above = {s for s in sizes if targets[s] > 2 * sizes[s]}
        if not above:
            return targets
        full |= above


# The last two differ in order by code points and by 16-bit units.
SOURCES = ["b", "B", None, "", "a", "\U0001f600", "～"]


def test_targets_and_rows_of_a_mix(spark):
    draw = random.Random(5)
    rows = [(i, " ".join(["w"] * draw.randint(1, 30)), SOURCES[draw.randrange(7) if i % 3 else 0], -1, "x") for i in range(900)]
    rows += [(900, None, "a", -1, "x"), (901, "", None, -1, "x"), (None, "no id", "a", -1, "x"), *rows[:20], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, copies string")
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    wanted = plain_targets(sizes)
    assert 0 < sum(wanted[s] == 2 * sizes[s] for s in sizes) < len(sizes)
    got = mixing.copies(docs).collect()
    assert {r.source: r.target for r in got} == pytest.approx(wanted)
    taken = Counter()
    for r in got:
        taken[r.source] += r.size * r.copies * r.repeats
    assert all(abs(taken[s] - wanted[s]) <= 90 for s in sizes)  # 90: the most words of one document and its copies
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert Counter((r.doc_id, r.source) for r in mixed.collect()) == Counter(
        {(r.doc_id, r.source): r.copies * r.repeats for r in got if r.copies})


def plain_address(url):
    parts = urlsplit(url)
    return parts.netloc.lower().removesuffix(":80"), parts.path or "/", parts.query


def plain_rule(host, path):
    fits = [(len(h + p), h + p, verdict) for verdict, h, p in urls.RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
    return max(fits, default=(0, None, None))[1:]


def test_verdicts_follow_aliases(spark):
    draw = random.Random(8)
    hosts = ["a.net", "B.net:80", "c.org", "d.org", "e.org", "f.org", "www.example.com", "example.com"]
    paths = ["", "/", "/es/1", "/fr/x", "/en/2", "/x/y", "/x/y?p=1", "/z/1/2"]
    links = ["../es/1", "2", "?p=2", "/fr/x", "//c.org/x/y", "", None]
    rows = []
    for i in range(400):
        url = f"http://{draw.choice(hosts)}/{i % 90}{draw.choice(paths)}" if i % 4 else f"http://{draw.choice(hosts)}{draw.choice(paths)}"
        link = draw.choice([*links, f"http://{draw.choice(hosts)}{draw.choice(paths)}"])
        rows.append((i, url, link if link is None else f'<link rel="canonical" href="{link}">'))
    rows.append(rows[7])
    group = {}

    def top(node):
        while group.setdefault(node, node) != node:
            node = group[node]
        return node

    for _, url, markup in rows:
        link = markup and markup[28:-2]
        if link:
            group[top(plain_address(url))] = top(plain_address(urljoin(url, link)))
    verdicts = {}
    for node in list(group):
        verdicts.setdefault(top(node), set()).add(plain_rule(*node[:2])[1])
    wanted = Counter()
    for page, url, _ in rows:
        parts = urlsplit(url)
        rule, verdict = plain_rule(parts.netloc.lower(), parts.path)
        near = verdicts.get(top(plain_address(url)), set())
        wanted[page, rule, verdict or ("block" if "block" in near and "allow" not in near else "allow")] += 1
    assert sum(n for (_, rule, verdict), n in wanted.items() if verdict == "block" and not rule) > 5
    got = urls.judge(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert Counter((r.page_id, r.rule, r.verdict) for r in got.collect()) == wanted


def test_documents_from_start_to_tokens(spark, tmp_path):
    draw = random.Random(2)
    words = {"en": "the of and to with house water reading through which".split(),
             "fr": "les des une dans maison avec être où lecture près".split()}
    rows = {}
    for i in range(60):
        lang = "en" if i % 2 else "fr"
        rows[i] = [" ".join(f"{draw.choice(words[lang])}{draw.choice(['', 's', 'e'])}" for _ in range(80)), lang, f"s{i % 3}"]
    kept = {i: text for i, (text, *_) in rows.items()}
    rows[60] = ["123 456 !!", "en", "s0"]  # in no language
    rows[61] = [None, "en", "s0"]
    rows[10][0] += "\nRead More On This Site"  # the first document with this line keeps it
    rows[20][0] += "\n read more on this site "
    kept[10] = rows[10][0]
    rows[62] = [f"{rows[30][0]} again", "fr", "s0"]  # a near copy
    kept[62] = rows[62][0]
    table = [(i, text, lang, source, len(text or "")) for i, (text, lang, source) in rows.items()]
    spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars int") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    got = [(r.doc_id, r.source, r.decoded.decode()) for r in bpe.decode(tokens, bpe.multilingual_ranks()).collect()]
    assert all(text == kept[i] for i, _, text in got)
    assert len({30, 62} & {i for i, *_ in got}) <= 1
    copy = next((i for i, *_ in got if i in (30, 62)), 30)
    sizes, taken = Counter(), Counter()
    for i in kept:
        if i not in {30, 62} - {copy}:
            sizes[rows[i][2]] += len(kept[i].split())
    for _, source, text in got:
        taken[source] += len(text.split())
    wanted = plain_targets(sizes)
    assert all(abs(taken[s] - wanted[s]) <= 90 for s in wanted)
