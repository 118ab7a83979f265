"""Main text of web pages, without the parts a site repeats on its pages.

Every element's subtree gets a hash. Hashes are counted for each host, and subtrees found on
many different pages of a host are its template and are deleted, inside an article as well.
Single paragraphs and headings of an article stay, as articles of one host share sentences.
Parts that HTML itself names, such as menus, forms and scripts, go by their tag, role or class.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartline.llm.flat import pieces
from chartline.llm.tables import saved
from chartline.sources.tables import read_table

#: A template subtree is on this many different pages of its host, however large the host is.
LEAST_PAGES = 5
#: A single paragraph or heading, and any part of an article, must also be on this share of the pages with such texts, or on so many that no text shares it by chance.
LEAST_SHARE, MANY_PAGES = 0.2, 100
PART, SINGLE, INNER = range(3)

#: A quote opens a value only right after its equals sign.
_TAG = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_MAIN = {"article", "main"}
_ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "head"}
#: Elements that hold one piece of running text, of a list or of a table, and no part of a page.
_TEXTS = {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "blockquote", "pre", "caption", "figcaption", "legend", "summary",
    "thead", "tbody", "tfoot", "tr", "th", "td",
}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Words in a class or role that name what is not the article, where a page part stands outside one.
_ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "popup", "promo", "related", "search", "share", "sidebar", "social", "sponsored", "subscribe",
}
#: Words that only say where or in what form such a part stands. Ids made from titles have others.
_PLACE_WORDS = {"area", "bar", "box", "bottom", "container", "header", "left", "links", "list", "main", "page", "right", "site", "top", "wrapper"}
#: Whole classes and roles of parts that stand inside articles without belonging to their text.
_PARTS_INSIDE = {
    "class": {
        "ad", "ads", "advert", "adverts", "advertisement", "breadcrumb", "breadcrumbs", "comment-form", "comment-list", "comments", "comments-area",
        "cookie-banner", "cookie-notice", "navbar", "newsletter-signup", "related-articles", "related-links", "related-posts", "share-bar",
        "share-buttons", "share-links", "sharedaddy", "sidebar", "social-buttons", "social-links", "social-share", "subscribe-form", "user-comments",
        "ad-box", "advert-box", "comment", "comment-section", "commentlist", "notice", "notice-box",
    },
    "id": {"comment-list", "comment-section", "commentlist", "comments", "disqus-thread", "respond", "user-comments"},
    "role": {"banner", "complementary", "contentinfo", "dialog", "menu", "menubar", "navigation", "search"},
}


def _is_aside(tag: str, attributes: str, in_main: bool) -> bool:
    if tag in _ASIDE or tag == "header" and not in_main:
        return True
    if tag in ("html", "body") or "=" not in attributes:
        return False
    in_main = in_main or tag in _MAIN
    for kind, *value in _NAMES.findall(attributes):
        kind, named = kind.lower(), "".join(value).lower()
        words = set(re.findall(r"[a-z]+", named))
        if in_main:
            aside = tag not in _TEXTS - {"li"} and not _PARTS_INSIDE.get(kind, set()).isdisjoint(named.replace("_", "-").split())
        elif kind == "id":
            aside = tag not in _TEXTS and not _ASIDE_WORDS.isdisjoint(words) and words <= _ASIDE_WORDS | _PLACE_WORDS
        else:
            aside = not _ASIDE_WORDS.isdisjoint(words)
        if aside:
            return True
    return False


def _digest(parts: list[str]) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


class Page:
    """One pass over a page: its text blocks, and the hashes of its subtrees.

    ``subtrees`` gives for each hash what it was found in, the article or else the whole page,
    and its kind: ``PART`` of a page, ``SINGLE`` paragraph or the like, or ``INNER`` part of an article. ``template`` holds subtree hashes whose text is left out.
    """

    def __init__(self, html: str, template: frozenset[int] = frozenset()) -> None:
        self.blocks: list[tuple[bool, str]] = []
        self.subtrees: dict[int, tuple[int, int]] = {}
        self.inside: set[int] = set()
        self.outside: dict[int, int] = {}
        self.has_article = False
        self.template, self.text = template, []
        # Each open element: tag, left out, in the article, first block, parts to hash.
        self.open: list[tuple[str, bool, bool, int, list[str]]] = [("", False, False, 0, [])]
        at = 0
        while match := _TAG.search(html, at):
            self.say(html[at : match.start()])
            at = match.end()
            if not match[2]:
                continue
            tag = match[2].lower()
            if match[1]:
                self.close(tag)
            elif tag in _RAW:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(html, at)
                at = end.end() if end else len(html)
            else:
                self.start(tag, match[3])
        self.say(html[at:])
        while len(self.open) > 1:
            self.end()
        self.flush()
        whole = _digest(self.open[0][4])
        self.subtrees = {subtree: (whole, kind) for subtree, kind in self.outside.items()} | self.subtrees

    def say(self, text: str) -> None:
        if text and not self.open[-1][1]:
            self.text.append(text)

    def flush(self) -> None:
        """End the block: white space becomes single spaces."""
        if self.text:
            block = " ".join(unescape("".join(self.text)).split())
            self.text = []
            if block:
                self.blocks.append((self.open[-1][2], block))
                self.has_article |= self.open[-1][2]
                self.open[-1][4].append(block)

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.say(" ")
        elif tag not in _INLINE:
            self.flush()
            if tag not in _VOID:
                _, out, main, *_ = self.open[-1]
                self.open.append((tag, out or _is_aside(tag, attributes, main), main or tag in _MAIN, len(self.blocks), [tag]))

    def close(self, tag: str) -> None:
        if tag in _INLINE or all(element[0] != tag for element in self.open[1:]):
            return
        while self.open[-1][0] != tag:
            self.end()
        self.end()

    def end(self) -> None:
        self.flush()
        tag, out, main, first, parts = self.open.pop()
        if out or len(parts) == 1:
            return
        subtree = _digest(parts)
        self.open[-1][4].append(str(subtree))
        if main and not self.open[-1][2]:
            self.subtrees |= {inner: (subtree, INNER) for inner in self.inside | {subtree}}
            self.inside = set()
        elif not main or tag not in _TEXTS | _MAIN:
            if main:
                self.inside.add(subtree)
            else:
                self.outside[subtree] = SINGLE if tag in _TEXTS else PART
            if subtree in self.template:
                del self.blocks[first:]

    def main_text(self) -> str:
        """The article's blocks, or all blocks of a page that marks no article."""
        return "\n".join(block for main, block in self.blocks if main or not self.has_article)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "html"):
        rows = []
        for row, host, html in zip(*(batch.column(name).to_pylist() for name in ("row", "host", "html")), strict=True):
            page = Page(html or "")
            rows += [(row, host, *where, subtree) for subtree, where in page.subtrees.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["row", "host", "page", "kind", "subtree"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "html"):
        templates = batch.column("template").to_pylist()
        texts = [Page(h or "", frozenset(t or ())).main_text() for h, t in zip(batch.column("html").to_pylist(), templates, strict=True)]
        columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``(page_id, url, text, n_chars)``.

    Text comes in blocks joined by line breaks, with character references decoded and white
    space inside a block as one space. A page's ``<article>`` or ``<main>`` is its main text
    where it has one. Template subtrees are deleted from all pages. Equal pages count once, and
    so do equal articles for what is inside them, so a copied text is no template.

    Null and empty pages have an empty text. Pages without a host are counted together.
    Repeated rows give equal rows.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1), F.lit(""))).alias("host")
    pages = pages.select("page_id", "url", "html", host, F.xxhash64("page_id", "url").alias("row"))
    schema = "row bigint, host string, page bigint, kind bigint, subtree bigint"
    found = saved(pages.select("row", "host", "html").mapInArrow(_subtrees, schema), "web-pages")
    counted = found.select("host", "page", "kind", "subtree").distinct().groupBy("host", "subtree", "kind")
    counted = counted.agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES)
    different = found.where(F.col("kind") != PART).select("host", "kind", "page").distinct().groupBy("host", "kind").agg(F.count("*").alias("pages"))
    enough = F.least(LEAST_SHARE * F.col("pages"), F.lit(MANY_PAGES))
    counted = counted.join(different, ["host", "kind"], "left").where((F.col("kind") == PART) | (F.col("n") >= enough))
    counted = counted.select("host", "subtree").distinct()
    # Each page gets the template subtrees it has itself, so that pages are not gathered by host.
    template = found.join(counted, ["host", "subtree"]).groupBy("row").agg(F.collect_set("subtree").alias("template"))
    kind = pages.schema["page_id"].dataType.simpleString()
    rows = pages.join(template, "row", "left").select("page_id", "url", "html", "template")
    return rows.mapInArrow(_texts, f"page_id {kind}, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_texts(read_table(spark, folder, "pages"))
