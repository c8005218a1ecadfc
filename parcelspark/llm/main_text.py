"""Main text of web pages, with the template of each host deduced from its pages.

Pages of a host are made from a template: some tokens (tags with their class, and
pieces of text) come as often on one page as on another. Tokens with the same
occurrence vector, the number of times that each page has them, form an equivalence
class. A vector is kept as a sum of hashes, one for each page and count, so a host
with a third of all pages needs no more than a partial sum from each task. Classes of
several tokens found on most pages of the host are its template; copies of a page count
once. The main text is that of the page's ``article`` or ``main`` element. On pages with
neither it is what the template doesn't have and no menu, header, advert or the like holds.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.llm.tables import free_name, written
from parcelspark.sources.tables import read_table

# Fewest pages that a template is deduced from, and the share of them that has its tokens.
MIN_PAGES = 3
MIN_SHARE = 0.5

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>",
    re.I | re.S,
)
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
MAIN = frozenset(("article", "main"))
# Elements, and names in a class, id or role, that mark what is not the article. Of a
# form only the controls do: some sites have a form around the whole page.
OTHER_TAGS = frozenset("head nav header footer aside button select label legend datalist dialog menu".split())
OTHER_LABELS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies "
    "consent disqus footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted related "
    "replies search share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget".split()
)
# What such a name may have besides: "share-buttons" is no part of the article, "search-methods" may be.
PLACE_WORDS = frozenset(
    "area articles bar block bottom box button buttons container content form icons inner item items left link links list "
    "main outer page panel post posts primary right secondary section site slot stories top wrap wrapper".split()
)
# Their labels tell of the page's layout or of the text's subject.
UNMARKED = frozenset("html body main h1 h2 h3 h4 h5 h6".split())
# How far a text is left out: not, only by what stands around its article, or in any case.
KEPT, AROUND, LEFT_OUT = range(3)


def marks_other(attributes: str, in_article: bool) -> bool:
    """Whether a class, id or role names something that is not the article. The header of an article is part of it."""
    for name in " ".join("".join(found) for found in LABELS.findall(attributes)).lower().split():
        words = set(re.findall("[a-z]+", name))
        if words & OTHER_LABELS and words <= OTHER_LABELS | PLACE_WORDS and not (in_article and "header" in words):
            return True
    return False


def text_blocks(html: str) -> Iterator[tuple[str, bool, int]]:
    """``(text, in article, how far left out)`` for each block of text, in page order.

    Elements left open end with the element around them, and a stray end tag is
    ignored. White space in a block is one space; blocks without text don't come.
    """
    stack: list[tuple[str, bool, int]] = [("", False, KEPT)]
    parts: list[str] = []
    at = 0

    def block() -> Iterator[tuple[str, bool, int]]:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield text, *stack[-1][1:]

    for m in MARKUP.finditer(html):
        parts.append(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        _, main, other = stack[-1]
        marked = not m[2] and tag not in UNMARKED and marks_other(m[4], main)
        # Inline elements are part of the text around them, but for marked ones and those of the same name in them.
        if tag in INLINE and not marked and stack[-1][0] != tag:
            if tag == "br":
                parts.append(" ")
            continue
        yield from block()
        if m[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag not in VOID:
            if tag in MAIN and not main:
                other = KEPT if tag == "main" else min(other, AROUND)
            if marked or (tag in OTHER_TAGS and not (tag == "header" and main)):
                other = LEFT_OUT
            if tag == "p":
                while stack[-1][0] == "p":
                    stack.pop()
            stack.append((tag, main or tag in MAIN, other))
    parts.append(html[at:])
    yield from block()


def article_blocks(blocks: list[tuple[str, bool, int]]) -> list[str]:
    """The texts in articles. Articles inside a sidebar or the like count only if there are no others."""
    return next(filter(None, ([text for text, main, other in blocks if main and other == most] for most in (KEPT, AROUND))), [])


def token_hash(token: str) -> int:
    return int.from_bytes(hashlib.blake2b(token.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def page_tokens(html: str) -> tuple[int, Counter]:
    """A hash of the page's own text, and how often each template token is on it: tags with their labels, and text outside the article."""
    blocks = [(text, main) for text, main, other in text_blocks(html) if other == KEPT]
    # No text has a line feed, so none equals a tag.
    tokens = Counter(f"\n{m[2]}{m[3].lower()} {''.join(map(''.join, LABELS.findall(m[4])))}" for m in MARKUP.finditer(html) if m[3])
    tokens.update(text for text, main in blocks if not main)
    return token_hash("\n".join(text for text, _ in blocks)), tokens


def url_host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1))


def deduce_templates(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(host, template)``: hashes of the texts in equivalence classes that most pages of a host have."""

    @F.arrow_udf("struct<page: bigint, tokens: array<struct<token: bigint, is_text: boolean, n: int>>>")
    def parsed(html: pa.Array) -> pa.Array:
        ids, found = [], []
        for h in html:
            page, tokens = page_tokens(h.as_py() or "")
            ids.append(page)
            found.append(sorted(({"token": token_hash(t), "is_text": t[0] != "\n", "n": n} for t, n in tokens.items()), key=lambda x: x["token"]))
        token = pa.struct([("token", pa.int64()), ("is_text", pa.bool_()), ("n", pa.int32())])
        return pa.StructArray.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.list_(token))], ["page", "tokens"])

    page = pages.select(url_host(F.col(url_col)).alias("host"), F.col(url_col).alias("url"), parsed(F.col(html_col).cast("string")).alias("parsed"))
    # One page for each url and for each text: copies of an article must not make it look like a template.
    page = page.filter("host != ''").groupBy("host", "url").agg(F.min("parsed").alias("parsed")).select("host", "parsed.*")
    page = page.groupBy("host", "page").agg(F.min("tokens").alias("tokens"))
    # The page itself is a token too: its vector has every page.
    every = F.array_append("tokens", F.struct(F.lit(0).cast("bigint").alias("token"), F.lit(False).alias("is_text"), F.lit(1).alias("n")))
    seen = page.select("host", "page", F.inline(every))
    # Only the low half of each hash, so that the sum cannot overflow.
    vector = F.sum(F.xxhash64("page", "n").bitwiseAND(0xFFFFFFFF))
    # Most tokens are on one page only and go before anything is joined or collected.
    by_token = seen.groupBy("host", "token", "is_text").agg(F.count(F.lit(1)).alias("pages"), vector.alias("vector")).filter(F.col("pages") >= MIN_SHARE * MIN_PAGES)
    by_token = written(by_token, "page-tokens")
    sizes = by_token.filter((F.col("token") == 0) & (F.col("pages") >= MIN_PAGES)).select("host", F.col("pages").alias("all"))
    common = by_token.join(sizes, "host").filter(F.col("pages") >= MIN_SHARE * F.col("all"))
    classes = common.groupBy("host", "vector", "pages").agg(F.collect_list(F.struct("token", "is_text")).alias("class")).filter(F.size("class") > 1)
    texts = classes.select("host", F.inline("class")).filter("is_text")
    return texts.groupBy("host").agg(F.collect_list("token").alias("template"))


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``main_text``: the article's blocks, one on each line.

    With an ``article`` or ``main`` element, its text counts; else all text that is
    no template text of the host. Menus, headers, footers, sidebars, notices,
    adverts, form controls, comments, scripts and styles never count. A null or empty page
    has the empty text. Pages of a host with fewer than ``MIN_PAGES`` different pages, or
    without a url, are read by their own markup. Every row comes back once.
    """
    host, template = free_name(pages, "page_host"), free_name(pages, "template")
    templates = written(deduce_templates(pages, url_col, html_col), "page-templates")

    @F.arrow_udf("string")
    def main_text(html: pa.Array, template: pa.Array) -> pa.Array:
        out = []
        for page, known in zip(html, template):
            blocks = list(text_blocks(page.as_py() or ""))
            article = article_blocks(blocks)
            drop = set(known.as_py() or ()) if not article else ()
            out.append("\n".join(article or [text for text, _, other in blocks if other == KEPT and not (drop and token_hash(text) in drop)]))
        return pa.array(out, pa.string())

    known = pages.withColumn(host, url_host(F.col(url_col))).join(
        templates.select(F.col("host").alias(host), F.col("template").alias(template)), host, "left"
    )
    return known.withColumn(free_name(pages, "main_text"), main_text(F.col(html_col).cast("string"), F.col(template))).drop(host, template)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every fetched page."""
    pages = extract_main_text(read_table(spark, tables_dir, "pages", ["page_id", "url", "html"]))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("bigint").alias("n_chars"))
