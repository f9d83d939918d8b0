"""Page and vector operators on small rows made up for these tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from roadflow.llm import near_vectors, nearest, pages, urls


def test_rules_and_aliases(spark):
    rows = [
        (1, "https://WWW.Example.com/en/a?x#y", None), (2, "http://blog.example.com/en/a", ""), (3, "http://a.net/es/1", ""),
        (4, None, None), (5, "no host", ""), (6, "http://example.org/x", '<link href="http://a.net/es/1" rel="canonical">'),
        (7, "http://other.org/y", '<meta http-equiv=refresh content="0; url=http://example.org/x">'),
        (8, "http://third.org/z", '<link rel=canonical href="//www.example.com/en/b">'), (9, "http://a.net", ""),
        (10, "http://www.example.com/en/q", '<link rel=canonical href="http://a.net/fr/">'),
    ]
    got = {r.page_id: tuple(r)[1:] for r in urls.judge(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {
        1: ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        2: ("blog.example.com", "/en/a", "example.com/en/", "block"), 3: ("a.net", "/es/1", "net/es/", "block"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("example.org", "/x", None, "block"),
        7: ("other.org", "/y", None, "block"), 8: ("third.org", "/z", None, "allow"), 9: ("a.net", "", None, "allow"),
        10: ("www.example.com", "/en/q", "www.example.com/en/", "allow")}


@pytest.mark.parametrize(("link", "verdict"), [
    ("../es/1", "block"), ("./../../es/./x/../1", "block"), ("http://a.net:80/es/1", "block"), ("//A.net:443/es/1", "block"),
    ("1", "allow"), ("#es", "allow"), ("?p=1", "allow"), ("/es", "allow"), ("/es/1?x", "block"), ("/en/../es/1#x", "block"),
])
def test_links_to_a_blocked_page(spark, link, verdict):
    rows = [(1, "http://a.net/en/2", f'<link rel=canonical href="{link}">'), (2, "http://a.net/es/1", "")]
    got = {r.page_id: r.verdict for r in urls.judge(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: verdict, 2: "block"}


@pytest.mark.parametrize(("markup", "text"), [
    ("<body><nav>menu</nav><article><h1>T &amp; t</h1><p>fo<b>o</b>\n bar<br>x<p>y</article><footer>f", "T & t foo bar x y"),
    ("<main><header><h1>T</h1></header><p>a <div class='user-comments'><p>no</div><p>b</main>tail", "T a b"),
    ("<article><p>a<script>if (a<b) '</p>'</script><!-- <p>c --><ul><li>1<li>2</ul><form>f</form></article>", "a 1 2"),
    ("<article><h1 class=banner>T</h1><p class='notice'>no<p>a<h2 class=ad>no</h2><h2 id=search>S</h2><p id=ad-1>no</article>", "T a S"),
    ("<article><section id='related-work'>r</section><div class='share-of-income'>s</div><div class='wide share-buttons'>no</div></article>", "r s"),
    ("3 < 4 <a title='>'>link</a>", "3 < 4 link"), ("<article><p>cut <a hre", "cut"), ("", ""), (None, ""),
])
def test_main_text(spark, markup, text):
    frame = spark.createDataFrame([(1, "http://a.org/", markup, "old")], "page_id long, url string, html string, text string")
    assert [tuple(r) for r in pages.extract(frame).collect()] == [(1, "http://a.org/", text, len(text))]


def test_elements_that_recur_on_a_host_go(spark):
    def page(i, host):
        return (i, f"http://{host}/{i}", f"<article><p>Shared passage.</p><div><i>Try our app</i></div><p>Own text {i}</p></article>")

    frame = spark.createDataFrame([page(i, "a.org" if i < 6 else f"b{i}.org") for i in range(9)], "page_id int, url string, html string")
    got = {r.page_id: r.text for r in pages.extract(frame).collect()}
    assert got == {i: f"Shared passage. {'' if i < 6 else 'Try our app '}Own text {i}" for i in range(9)}


def test_a_template_goes_from_short_articles_too(spark):
    block = "<div>Try our app, it is free for all readers</div>"
    rows = [(i, f"http://a.org/{i}", f"<article>{block}<p>Text {i}{' and more of it' * 9 * (i < 5)}</p></article>") for i in range(7)]
    got = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {i: f"Text {i}{' and more of it' * 9 * (i < 5)}" for i in range(7)}


def test_recurring_paragraphs_with_a_class_go(spark):
    rows = [(i, f"http://a.org/{i}", f"<article><p>Shared passage.<p class=x7>Try our app<p class=x8>Own text {i}</article>") for i in range(6)]
    got = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {i: f"Shared passage. Own text {i}" for i in range(6)}


def test_menus_in_plain_elements_go_by_their_shape(spark):
    def page(i):
        menu = "".join(f"<li><a href=/{i}{k}>topic {i} {k}</a></li>" for k in range(2 + i % 3))
        own = f"<h1>Title {i}</h1><p>Own text {i} with <a href=/x>a link</a> and more words than its menu has, for it is an article.</p>"
        return i, f"http://a.org/{i}", f"<div class=top><ul>{menu}</ul></div><div class=text>{own}</div><div>All rights reserved</div>"

    links = (9, "http://a.org/9", "<div class=top><ul>" + "".join(f"<li><a>entry {k}</a>" for k in range(3)) + "</ul></div>")
    frame = spark.createDataFrame([*map(page, range(6)), links], "page_id int, url string, html string")
    got = {r.page_id: r.text for r in pages.extract(frame).collect()}
    assert got == {9: "entry 0 entry 1 entry 2"} | {
        i: f"Title {i} Own text {i} with a link and more words than its menu has, for it is an article." for i in range(6)}


VECTORS = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(3)
    base = random.standard_normal((40, 8))
    rows = [(i, [float(x) for x in base[i % 40] + 0.05 * random.standard_normal(8)], i % 2 if i % 17 else None) for i in range(400)]
    odd = [(400, None, 1), (450, [float("nan")] * 8, 1), (500, [0.0] * 8, 1), (501, [None, *[1.0] * 7], 1), (502, [1.0] * 3, 0)]
    return spark.createDataFrame([*rows, *odd, rows[50], rows[51]], VECTORS)


def usable(frame):
    return [(r.vec_id, np.array([*r.embedding, *[0.0] * (8 - len(r.embedding))], dtype=float), r.label) for r in frame.collect()
            if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]


def test_top_k_equals_brute_force(vectors, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 32)  # several rings and blocks
    monkeypatch.setattr(nearest, "QUERY_ROWS", 3)
    rows = usable(vectors)
    ids, values = np.array([r[0] for r in rows]), np.floor(256 * np.array([r[1] for r in rows]))
    wanted = Counter()
    for i in np.flatnonzero(ids % 50 == 0):
        scores = values @ values[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        wanted.update((int(ids[i]), n, int(ids[j]), int(scores[j])) for n, j in enumerate(order, 1))
    assert Counter(map(tuple, nearest.top_k(nearest.whole_numbers(vectors, 8), 8, 50, 5).collect())) == wanted


def test_near_vectors_equal_brute_force(vectors, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 32)
    rows = [(i, v / np.linalg.norm(v), label) for i, v, label in usable(vectors) if label is not None and v.any()]
    unit, labels, ids = np.array([r[1] for r in rows]), np.array([r[2] for r in rows]), np.array([r[0] for r in rows])
    found = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(found, False)
    smallest = ids.copy()
    for _ in ids:
        smallest = np.minimum(smallest, np.where(found, smallest, 10**9).min(axis=1))
    wanted = Counter((int(i), int(n), int(s), bool(i == s)) for i, n, s in zip(ids, found.sum(axis=1), smallest))
    for vec_id, count in Counter(r.vec_id for r in vectors.collect()).items():
        if vec_id not in ids:
            wanted[vec_id, 0, vec_id, True] += count
    assert Counter(map(tuple, near_vectors.near_duplicates(vectors, 8).collect())) == wanted


def test_empty_tables(spark):
    none = spark.createDataFrame([], VECTORS)
    assert nearest.top_k(nearest.whole_numbers(none, 1), 1, 50, 5).count() == 0
    assert near_vectors.near_duplicates(none, 1).count() == 0
    no_pages = spark.createDataFrame([], "page_id int, url string, html string")
    assert urls.judge(no_pages).count() == pages.extract(no_pages).count() == 0
