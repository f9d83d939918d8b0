"""Filtering pages by url rules that follow redirects and canonical links.

A rule names a host and the beginning of a path. Pages that a rule fits take
its verdict. Pages that point to another url by a canonical link or a redirect
are aliases of it: aliases form connected components, and a block anywhere in
a component holds for those of its pages that no rule fits, unless a rule
allows one of its urls. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.common import read_table
from roadflow.operators.graph import connected_components, undirected_pairs
from roadflow.session import checkpoint_dir

# Verdict, host and beginning of the path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL_TAG = r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
REFRESH_TAG = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
HREF = r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH_URL = r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)"""


def _part(url: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ``?`` or ``#``."""
    return F.translate(_part(url, r"://([^/?#]*)"), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return _part(url, r"://[^/?#]*([^?#]*)")


def resolved_path(path: Column) -> Column:
    """A path without ``.`` and ``..`` in it."""
    kept = F.aggregate(
        F.split(F.substring(path, 2, 1 << 30), "/"), F.array().cast("array<string>"),
        lambda done, part: F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(part == ".", done).otherwise(F.concat(done, F.array(part))))
    ending = F.when(path.rlike(r"/\.\.?$") & (F.size(kept) > 0), "/").otherwise("")
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.concat(F.lit("/"), F.array_join(kept, "/"), ending)).otherwise(path)


def address(url: Column) -> Column:
    """What names a page whatever the scheme, its usual port and the fragment;
    null without a host."""
    path, host = path_of(url), F.regexp_replace(host_of(url), ":(80|443)?$", "")
    return F.when(host != "", F.concat(
        host, F.when(path == "", "/").otherwise(resolved_path(path)), _part(url, r"://[^?#]*(\?[^#]*)")))


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """``struct(length, rule, verdict)`` of the longest rule that fits, or null.
    Of two as long, the one with the longer host wins."""
    known = F.array(*[F.struct(
        F.lit(len(h) + len(p)).alias("length"), F.lit(len(h)).alias("host_length"), F.lit(h + p).alias("rule"),
        F.lit(verdict).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path")) for verdict, h, p in rules])
    return F.array_max(F.filter(known, lambda r: F.startswith(path, r["path"]) & (
        (host == r["host"]) | F.endswith(host, F.concat(F.lit("."), r["host"])))))


def target(url: Column, link: Column) -> Column:
    """``link`` on the page ``url`` as an absolute url; null if there is none."""
    link = F.replace(link, F.lit("&amp;"), F.lit("&"))
    site = F.concat(F.lit("http://"), host_of(url))
    folder = F.regexp_extract(path_of(url), r"^(.*/)", 1)
    return F.when((link == "") | F.startswith(link, F.lit("#")), None) \
        .when(F.startswith(link, F.lit("?")), F.concat(site, path_of(url), link)) \
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link) \
        .when(F.startswith(link, F.lit("//")), F.concat(F.lit("http:"), link)) \
        .when(F.startswith(link, F.lit("/")), F.concat(site, link)) \
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link))


def aliases(pages: DataFrame) -> DataFrame:
    """(``page``, ``other``) addresses that a canonical link or a redirect on
    the page declares to be the same."""
    canonical = F.regexp_extract(F.regexp_extract("html", CANONICAL_TAG, 0), HREF, 1)
    refresh = F.regexp_extract(F.regexp_extract("html", REFRESH_TAG, 0), REFRESH_URL, 1)
    links = pages.where("html is not null and url is not null").select(
        "url", F.explode(F.filter(F.array(canonical, refresh), lambda x: x != "")).alias("link"))
    return links.select(address(F.col("url")).alias("page"), address(target(F.col("url"), F.col("link"))).alias("other")) \
        .where("page != other")


def judge(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row
    of ``pages`` (``page_id``, ``url``, ``html``).

    Host and path are empty for a url that is null or has no ``://``. ``rule``
    is null where none fits; such a page is blocked if a rule blocks one of
    its aliases and none is allowed by a rule, and else allowed. Repeated rows
    are judged alike.
    """
    checkpoint_dir(pages.sparkSession)
    links = undirected_pairs(aliases(pages), "page", "other").checkpoint()
    groups = connected_components(links)
    at = F.concat(F.lit("http://"), F.col("node"))
    named = groups.withColumn("verdict", fitting_rule(host_of(at), path_of(at), rules)["verdict"])
    blocked = named.groupBy("label").agg(
        F.max(F.col("verdict") == "block").alias("block"), F.max(F.col("verdict") == "allow").alias("allow")) \
        .where("block and not allow")
    inherited = groups.join(blocked, "label").select(F.col("node").alias("address"), F.lit("block").alias("alias_verdict"))
    url = F.col("url")
    own = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), address(url).alias("address")) \
        .withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules))
    return own.join(inherited, "address", "left").select(
        "page_id", "host", "path", F.col("fits.rule").alias("rule"),
        F.coalesce("fits.verdict", "alias_verdict", F.lit("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The url verdict of every page."""
    return judge(read_table(spark, tables_dir, "pages"))
