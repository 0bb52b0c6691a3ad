"""Main text of web pages, without what the site puts on all of them.

Menus, adverts and notices come from a site's template, so the same piece of markup turns
up on many pages of a host. Every element's subtree is hashed, Spark counts beside how many
different main texts of the host each hash occurs, and subtrees that recur are deleted,
but never one that holds the article. Copies of an article have one main text, whatever
else differs on their pages, so they do not make it a template. What
HTML or common class names declare to be a menu, a footer, a form or a comment goes as
well, since a host with few pages gives nothing to count.

Headings, list items and table cells say the same on many pages without being template, so
only whole containers and paragraphs are deleted. Paragraphs inside an article are the
author's own, however often they are quoted; only containers can be template there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import stored

# A subtree is template if it is beside this many different main texts of a host.
MIN_PAGES = 5

VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements that break a line; all others are part of the text around them.
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset "
             "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre "
             "section summary table tbody td tfoot th thead title tr ul".split())
# What can be template: inside the article, and outside it.
CONTAINERS = set("aside details div dl fieldset figure footer form header menu nav ol section table ul".split())
TEMPLATES = CONTAINERS | set("address center p".split())
MAIN = {"article", "main"}
# A form that holds one of these is wrapped around the page, as some servers do.
PAGE_PARTS = MAIN | {"footer", "h1", "header", "nav"}
# Never part of the text a reader came for.
LEFT_OUT = set("applet aside audio button canvas datalist dialog footer frameset head iframe label legend math menu nav "
               "noscript object option script select style svg template textarea title video".split())
ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search "
            "toolbar".split())
# Class names and ids that mark the same, alone or joined, as in "cookie-banner". Others that only
# contain one, such as "has-sidebar", describe the layout around the text.
NAMES = set("ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent "
            "cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice "
            "notices notification pager pagination popup promo promotion recommended related replies share sharing "
            "sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
# These may stand beside them, as in "comment-list".
NAME_PARTS = set("area bar block blog body box container content group holder inner item items link links list page "
                 "post posts reader readers section site slot thread user users wrap wrapper".split())
# Names of what holds other texts than the page's own, in articles too.
OTHERS = set("comment comments recommended related replies".split())
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def declared_extra(tag: str, attributes: dict[str, str | None], in_main: bool) -> bool:
    """Whether markup says that an element is no main text, even if it holds an article."""
    if tag in LEFT_OUT or tag == "header" and not in_main:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    if "hidden" in attributes or attributes.get("aria-hidden") == "true" \
            or (attributes.get("role") or "").lower() in ROLES or HIDDEN.search(attributes.get("style") or ""):
        return True
    return named(attributes, {"comment", "comments"} if tag == "article" else OTHERS)


def named(attributes: dict[str, str | None], names: set[str]) -> bool:
    """Whether a class name or the id is made of these names only."""
    for key in ("class", "id"):
        for name in (attributes.get(key) or "").split():
            words = {word.lower() for word in WORDS.findall(name)}
            if words & names and words <= NAMES | NAME_PARTS:
                return True
    return False


LEFT, OUTSIDE, INSIDE = 0, 1, 2  # left out, outside the article, in it


class Element:
    """An open element: where it begins, what becomes of its text, and the hash of its subtree."""

    __slots__ = "tag", "first", "kept", "linked", "by_name", "subtree", "has_text"

    def __init__(self, tag: str, first: int, kept: int, linked: bool, by_name: bool):
        self.tag, self.first, self.kept, self.linked, self.by_name = tag, first, kept, linked, by_name
        self.subtree, self.has_text = xxhash.xxh3_64(tag), False

    def add(self, content: str | bytes) -> None:
        self.subtree.update(content)
        self.subtree.update(b"\0")
        self.has_text = True


class Page(HTMLParser):
    """Reads one page; unclosed and stray tags are tolerated."""

    def __init__(self, html: str, templates: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.parts: list[tuple[str, int, bool]] = []  # text in page order, where it stands, and if in a link
        self.dropped: list[tuple[int, int]] = []  # from which part to which
        self.forms: list[tuple[int, int]] = []
        self.open = [Element("", 0, OUTSIDE, False, False)]
        self.names: Counter[str] = Counter()  # open elements by tag
        # First parts of the latest article and page part: elements that began before hold it.
        self.last_main = self.last_page_part = -1
        self.has_main = False
        self.subtrees: set[int] = set()
        self.templates = templates
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self._close_last()

    def _add(self, text: str) -> None:
        around = self.open[-1]
        if around.kept != LEFT:
            self.parts.append((text, around.kept, around.linked))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag == "br":
            while self.open[-1].tag == "p" and tag != "br" or self.open[-1].tag == tag == "li":
                self._close_last()  # a paragraph or list item ends where the next block begins
            self._add(" ")
        if tag in VOID:
            return
        around = self.open[-1]
        kept, attributes, by_name = around.kept, dict(attrs), False
        if kept != LEFT:
            if tag in PAGE_PARTS:
                self.last_page_part = len(self.parts) + 1
            by_name = bool(attributes) and tag not in ("html", "body", "main", "article") and named(attributes, NAMES)
            if declared_extra(tag, attributes, kept == INSIDE):
                kept = LEFT
            elif tag in MAIN:
                kept = INSIDE
                self.last_main = len(self.parts) + 1
                self.has_main |= tag == "main"
        self.names[tag] += 1
        self.open.append(Element(tag, len(self.parts), kept, around.linked or tag == "a", by_name))

    def handle_endtag(self, tag: str) -> None:
        if self.names[tag]:
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at].tag == tag:
                    while len(self.open) > at:
                        self._close_last()
                    break
                if tag not in BLOCKS and self.open[at].tag in BLOCKS:
                    break  # a stray end of inline markup closes no block
        if tag in BLOCKS:
            self._add(" ")

    def handle_data(self, data: str) -> None:
        self._add(data)
        words = data.split()
        if words and self.open[-1].kept != LEFT:
            self.open[-1].add(" ".join(words))

    def _close_last(self) -> None:
        element = self.open.pop()
        tag, place = element.tag, (element.first, len(self.parts))
        self.names[tag] -= 1
        if not element.has_text:
            return
        self.open[-1].add(element.subtree.digest())
        holds_main = self.last_main > element.first
        if element.by_name and not holds_main:
            self.dropped.append(place)
        if tag == "form" and self.last_page_part <= element.first:
            self.forms.append(place)
        if holds_main or tag not in (CONTAINERS if element.kept == INSIDE else TEMPLATES):
            return  # what holds the article is no template
        subtree = element.subtree.intdigest() - (1 << 63)
        self.subtrees.add(subtree)
        if subtree in self.templates:
            self.dropped.append(place)

    def text(self) -> str:
        """The article, or if there is none, all that is not left out.

        A form is left out too, unless the page has no other text.
        """
        return self._text(self.dropped + self.forms) or (self._text(self.dropped) if self.forms else "")

    def _text(self, dropped: list[tuple[int, int]]) -> str:
        borders = [0] * (len(self.parts) + 1)
        for first, end in dropped:
            borders[first] += 1
            borders[end] -= 1
        texts: dict[int, list[str]] = {OUTSIDE: [], INSIDE: []}
        sizes = {OUTSIDE: 0, INSIDE: 0}
        for (text, kept, linked), depth in zip(self.parts, accumulate(borders)):
            if depth == 0:
                texts[kept].append(text)
                texts[OUTSIDE + INSIDE - kept].append(" ")
                if not linked:
                    sizes[kept] += len(text.strip())
            elif text == " ":
                texts[OUTSIDE].append(" ")
                texts[INSIDE].append(" ")
        inside, outside = (" ".join("".join(texts[kept]).split()) for kept in (INSIDE, OUTSIDE))
        # Articles beside a much longer text are teasers for other pages.
        is_main = inside and (self.has_main or 2 * sizes[INSIDE] >= sizes[OUTSIDE])
        return inside if is_main else outside


def host(url: Column | str) -> Column:
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)


def _subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        read = [Page(html) for html in batch["html"]]
        yield pd.DataFrame({"host": batch["host"], "page": batch["page"], "main": [_hash(page.text()) for page in read],
                            "subtrees": [list(page.subtrees) for page in read]})


def page_templates(pages: DataFrame) -> DataFrame:
    """(host, page, templates): for each page, hashes of its subtrees that recur on the host.

    ``page`` is the hash of the html. Pages with the same main text count as one, so an
    article is not taken for a template because it was saved often or beside changing
    adverts. Pages without templates have no row.
    """
    found = (pages.select(host("url").alias("host"), F.xxhash64("html").alias("page"), "html")
             .where("host IS NOT NULL AND html IS NOT NULL")
             .mapInPandas(_subtrees, "host string, page long, main long, subtrees array<long>"))
    found = stored(found, "page-subtrees").withColumn("subtree", F.explode("subtrees")).drop("subtrees")
    recurring = (found.select("host", "subtree", "main").distinct().groupBy("host", "subtree").count()
                 .where(F.col("count") >= MIN_PAGES).drop("count"))
    return found.join(recurring, ["host", "subtree"]).groupBy("host", "page").agg(
        F.collect_set("subtree").alias("templates"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page, to pages with ``url`` and ``html``.

    White space is one space everywhere and character references are decoded. A null or
    empty page has an empty text. Pages without a readable host are cleaned by their own
    markup only. All columns but a former ``text`` stay, and repeated rows too.
    """
    def extract(html: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([Page(page or "", frozenset(() if known is None else known)).text()
                          for page, known in zip(html, templates)], dtype=object)

    templates = page_templates(pages).toDF("_host", "_page", "_templates")
    same = (host("url") == F.col("_host")) & (F.xxhash64("html") == F.col("_page"))
    return (pages.join(templates, same, "left").withColumn("text", F.pandas_udf(extract, "string")("html", "_templates"))
            .drop("_host", "_page", "_templates"))


def run_page_text(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page in ``pages``."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
