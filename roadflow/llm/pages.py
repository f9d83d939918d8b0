"""The main text of web pages, by removal of site templates.

Elements that say what they are (menus, footers, forms, adverts, comments)
go at once. What a site repeats without saying so is found by counting: the
markup of each remaining element is hashed, Spark counts on how many different
pages of a host each hash stands, and elements that recur on many are deleted.
Menus whose entries differ from page to page recur by their shape: on pages
without an ``article``, an element that is mostly links is also counted by its
tags and classes alone.
Headings and plain paragraphs, without a class or id, are never counted, so
passages that articles share stay.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from roadflow.llm.common import keep_row_columns, read_table, text_blocks
from roadflow.llm.urls import host_of
from roadflow.operators.sizing import rows_at_most
from roadflow.session import checkpoint_dir

# Different pages of a host that an element must stand on to be its template.
TEMPLATE_PAGES = 5
# (page, element) pairs that are sent to every task; more are joined.
BROADCAST_ROWS = 200_000
# Bytes of markup handled at once.
BLOCK_BYTES = 8_000_000

TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.I | re.S)
ATTRIBUTES = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are never part of an article's text.
APART = frozenset("head nav footer aside form button select option dialog menu object audio video canvas".split())
# Elements that are templates if they recur.
COUNTED = frozenset("div section ul ol dl table details figure header center fieldset".split())
# Elements that end when one of the same kind begins, and where that stops.
ENDS = {"li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
        "td": ("td th", "tr table"), "th": ("td th", "tr table")}
ROLES = frozenset("navigation banner contentinfo complementary search alert dialog form menu".split())
# Words in a class or id that say what an element is.
COMMENT_WORDS = frozenset("comment comments reply replies respond disqus discussion".split())
NAMED_WORDS = COMMENT_WORDS | frozenset(
    "ad ads adbox advert adverts advertisement sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar footer masthead cookie cookies consent gdpr notice notices banner popup modal overlay newsletter subscribe "
    "signup share sharing social related recommended widget toolbar login search".split())
# Words that say nothing of their own beside those.
CONTAINER_WORDS = frozenset("area bar block box button buttons container form inner items link links list post posts section "
                            "slot text title top unit wrap wrapper user".split())
# Headings that a class can mark as no content; their ids repeat what they say.
# The title (h1) stays whatever its class.
SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())


@dataclass
class Element:
    tag: str
    start: int
    first: int
    counted: bool
    dropped: bool
    article: int
    classes: str
    inner: list[str] = field(default_factory=list)


@dataclass
class Page:
    """Text blocks, whether each is in an article (2), ``main`` (1) or neither
    (0), which are mostly links, counted elements as (hash, first block, end),
    and those of the hashes that stand for a shape."""

    blocks: list[str] = field(default_factory=list)
    places: list[int] = field(default_factory=list)
    links: list[bool] = field(default_factory=list)
    counted: list[tuple[int, int, int]] = field(default_factory=list)
    shapes: set[int] = field(default_factory=set)

    def is_menu(self, first: int) -> bool:
        """Whether the blocks from ``first`` on are outside articles and mostly links."""
        sizes = [len(block) * (1 if link else -1) for block, link in zip(self.blocks[first:], self.links[first:])]
        return sum(sizes) > 0 and max(self.places[first:]) < 2


def _is_apart(tag: str, attributes: str, article: int) -> bool:
    if tag in APART or (tag == "header" and not article):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    for name, *values in ATTRIBUTES.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or (name == "role" and value in ROLES):
            return True
        if tag != "h1" and (name == "class" or name == "id" and tag not in SUBHEADINGS):
            known = COMMENT_WORDS if tag == "article" else NAMED_WORDS
            # Within an article the whole name must say so: "share-of-income" may be a chapter.
            for words in map(re.compile("[a-z]+").findall, value.split() if article == 2 else [value]):
                if not known.isdisjoint(words) and (article < 2 or known.union(CONTAINER_WORDS).issuperset(words)):
                    return True
    return False


def _is_counted(tag: str, attributes: str) -> bool:
    """Whether an element is a template if it recurs."""
    return tag in COUNTED or tag == "p" and any(
        name.lower() in ("class", "id") for name, *_ in ATTRIBUTES.findall(attributes))


def _classes(attributes: str) -> str:
    return " ".join("".join(values) for name, *values in ATTRIBUTES.findall(attributes) if name.lower() == "class") \
        if attributes else ""


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - 2**63


def read_page(markup: str) -> Page:
    """Blocks of text outside elements that are known to be no content."""
    page, open_elements, text = Page(), [], []
    dropped, article, at = False, 0, 0
    open_links, size, link_size = 0, 0, 0

    def add(end: int) -> None:
        nonlocal size, link_size
        text.append(markup[at:end])
        size += end - at
        link_size += (end - at) * (open_links > 0)

    def end_block() -> None:
        nonlocal size, link_size
        words = html.unescape("".join(text)).split()
        text.clear()
        if words:
            page.blocks.append(" ".join(words))
            page.places.append(article)
            page.links.append(2 * link_size > size)
        size = link_size = 0

    def close(count: int, end: int) -> None:
        nonlocal dropped, article, open_links
        for _ in range(count):
            element = open_elements.pop()
            if element.tag not in INLINE and not dropped:
                end_block()
            open_links -= element.tag == "a"
            shape = ""
            if element.tag not in INLINE:
                # Neighbours of one shape count once, so menus of any length are alike.
                shape = f"{element.tag}.{element.classes}({' '.join(key for key, _ in groupby(element.inner))})"
                if open_elements:
                    open_elements[-1].inner.append(f"{_digest(shape):x}")
            if element.counted and not dropped and len(page.blocks) > element.first:
                page.counted.append((_digest(markup[element.start:end]), element.first, len(page.blocks)))
                if page.is_menu(element.first):
                    page.shapes.add(_digest(shape))
                    page.counted.append((_digest(shape), element.first, len(page.blocks)))
            dropped = element.dropped
            article = element.article

    def depth(tags: str, stops: str) -> int:
        """Open elements down to the outermost of ``tags`` above ``stops``."""
        found = 0
        for count, element in enumerate(reversed(open_elements), 1):
            if element.tag in stops.split():
                break
            if element.tag in tags.split():
                found = count
        return found

    for token in TOKENS.finditer(markup):
        if not dropped and token.start() > at:
            add(token.start())
        at = token.end()
        tag = (token.group(3) or "").lower()
        if not tag:
            continue
        if token.group(2):
            close(depth(tag, "table" if tag not in ("table", "body", "html") else ""), at)
            continue
        if tag not in INLINE:
            close(depth("p", "table div section article td li") if tag not in EMPTY or tag == "hr" else 0, token.start())
            if tag in ENDS:
                close(depth(*ENDS[tag]), token.start())
            if not dropped:
                if tag == "br":
                    text.append(" ")
                elif tag not in EMPTY:
                    end_block()
        if tag in EMPTY or token.group(4).endswith("/") and tag in ("path", "rect"):
            continue
        open_links += tag == "a"
        open_elements.append(Element(
            tag, token.start(), len(page.blocks), _is_counted(tag, token.group(4)), dropped, article,
            "" if tag in INLINE else _classes(token.group(4))))
        dropped = dropped or _is_apart(tag, token.group(4), article)
        if not dropped and tag in ("article", "main"):
            article = max(article, 2 if tag == "article" else 1)
    if not dropped:
        add(len(markup))
    close(len(open_elements), len(markup))
    end_block()
    return page


def main_blocks(page: Page) -> list[bool]:
    """Which blocks are in the page's article, or in ``main`` without one, or
    all of them without either."""
    place = max(page.places, default=0)
    return [p == place for p in page.places]


def main_elements(page: Page) -> dict[int, bool]:
    """Counted elements with main text, and whether they hold less than half
    of it: a larger one may be the content, so this page does not speak for
    its being a template. One known by its shape alone is then left out, as a
    page may consist of links."""
    kept = main_blocks(page)
    sizes = [len(block) * k for block, k in zip(page.blocks, kept)]
    total = sum(sizes)
    held: dict[int, int] = {}
    for element, first, end in page.counted:
        held[element] = max(held.get(element, 0), sum(sizes[first:end]))
    return {element: 2 * size < total for element, size in held.items()
            if size and (2 * size < total or element not in page.shapes)}


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in text_blocks(batch, 2, BLOCK_BYTES)):
        rows = []
        for key, host, markup in zip(*[column.to_pylist() for column in block.columns]):
            page = read_page(markup)
            content = _digest("\n".join(page.blocks))
            rows.extend((key, host, element, content, minor) for element, minor in main_elements(page).items())
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_()]
        yield pa.RecordBatch.from_arrays(
            list(map(pa.array, columns, kinds)), names=["page", "host", "element", "content", "minor"])


def templates_on_pages(pages: DataFrame) -> DataFrame:
    """(``page``, ``element``) hashes of the template elements of each page."""
    elements = pages.where("html is not null").select(F.xxhash64("url", "html"), host_of(F.col("url")), "html") \
        .mapInArrow(_elements, "page long, host string, element long, content long, minor boolean").distinct().checkpoint()
    templates = elements.where("minor").groupBy("host", "element").agg(F.count_distinct("content").alias("pages")) \
        .where(F.col("pages") >= TEMPLATE_PAGES).select("host", "element")
    return elements.join(templates, ["host", "element"]).select("page", "element").checkpoint()


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text`` in place of ``html``, and its ``n_chars``.

    Text is what the article says, without markup: character references are
    decoded, white space within a block is one space, and so is the gap
    between blocks. A page that is null, empty or without an article's text
    has an empty one. Markup may be cut off anywhere. Every row is kept; an
    input column named like a result is replaced.
    """
    checkpoint_dir(pages.sparkSession)
    pages = keep_row_columns(pages, "text", "n_chars")
    found = templates_on_pages(pages)
    small = rows_at_most(found, BROADCAST_ROWS)
    found = found.groupBy("page").agg(F.collect_list("element").alias("_templates"))
    others = [c for c in pages.columns if c != "html"]
    joined = pages.join(F.broadcast(found) if small else found, F.xxhash64("url", "html") == F.col("page"), "left") \
        .select(*[pages[c] for c in others], "html", "_templates")
    at = len(others)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in text_blocks(batch, at, BLOCK_BYTES)):
            texts = []
            for markup, known in zip(block.column(at).to_pylist(), block.column(at + 1).to_pylist()):
                page = read_page(markup or "")
                kept = main_blocks(page)
                for element, first, end in page.counted if known else ():
                    if element in known:
                        kept[first:end] = [False] * (end - first)
                texts.append(" ".join(text for text, keep in zip(page.blocks, kept) if keep))
            yield pa.RecordBatch.from_arrays(
                [*block.columns[:at], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[*others, "text", "n_chars"])

    return joined.mapInArrow(run, StructType(
        [pages.schema[c] for c in others] + [StructField("text", StringType()), StructField("n_chars", LongType())]))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
