"""The main text of web pages, by comparing each page with its neighbour.

Pages of one host share their menus, notices and footers, and pages whose URLs
lie next to each other share most. So each page is paired with the page of its
host whose path is nearest, the lines of both are aligned by their longest
common subsequence, and what they share is taken out.

Markup is a second witness where the comparison can't tell. Lines inside an
``article`` or ``main`` element stay even if the neighbour has them, since
articles get copied and quoted too. Lines in elements for navigation, forms
and the like go even if no neighbour has them, as on a host with a single page.

Names that authors give to elements are weaker: "widget" or "sidebar" can stand
on a part of the layout that holds the whole text. On a page with an ``article``
or ``main``, elements outside it go by their names, and so do adverts and readers'
comments inside it, which no comparison finds. Elsewhere a name only leaves the
lines to the comparison. No element rules out an ``article`` or ``main`` that it
holds, unless it is one for comments or the like and the page has another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from html.parser import HTMLParser
from itertools import accumulate
from math import isqrt
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rendertrack.llm.rows import map_rows, written
from rendertrack.operators.ranking import with_global_rank

MAIN = {"article", "main"}

#: Elements that show no text of their own, and those that may stand around an
#: article but are none.
HIDDEN = {
    "head", "script", "style", "template", "noscript", "svg", "iframe", "object", "button", "select", "textarea",
}
BESIDE = {"nav", "footer", "aside", "dialog", "menu"}
NEVER_TEXT = HIDDEN | BESIDE | {"form"}

#: Words in a class, id or role of elements that may be no main text.
DOUBTFUL = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu"
    r"|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|share|sharing|sidebar|skip|social|sponsor\w*"
    r"|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)

#: Words, and whole names, of elements that are no part of the article around them.
FOREIGN = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|cookies?|consent)(?:$|[\s_-])", re.I)
FOREIGN_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertisements", "advertising", "sponsored", "sidebar", "notice",
}

BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir", "div",
    "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header",
    "hgroup", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "option", "p", "pre", "search", "section",
    "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
}


class Element(NamedTuple):
    tag: str = ""
    in_main: bool = False
    doubtful: bool = False  # the comparison decides
    out: bool = False  # by its tag
    aside: bool = False  # by its name, if the page has an article
    foreign: bool = False  # an article in it is not the page's, if there is another
    second: bool = False  # in such an article


class Lines(HTMLParser):
    """Collects the text of each block as ``(text, surely main text)``, without
    the blocks that markup rules out."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, Element]] = []
        self.open: list[Element] = []
        self.words: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()
        articles = [around for _, around in self.found if around.in_main and not around.aside]
        first = any(not around.second for around in articles)
        self.lines = [
            (text, around.in_main and not around.doubtful)
            for text, around in self.found
            if not articles or not around.aside and not (first and around.second)
        ]

    def around(self) -> Element:
        return self.open[-1] if self.open else Element()

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words.clear()
        if text and not self.around().out:
            self.found.append((text, self.around()))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag in NEVER_TEXT:
            self.end_block()
        elif tag == "br":
            self.words.append(" ")
        if tag in VOID:
            return
        if tag == "p" and self.open and self.open[-1].tag == "p":
            self.open.pop()
        _, in_main, doubtful, out, aside, foreign, second = self.around()
        if tag in MAIN:
            hidden = any(element.tag in HIDDEN for element in self.open)
            self.open.append(Element(tag, in_main=True, out=hidden, second=second or foreign))
            return
        out = out or tag in NEVER_TEXT or tag == "header" and not in_main
        foreign = foreign or tag in BESIDE
        if tag != "body" and (named := " ".join(v or "" for name, v in attrs if name in ("class", "id", "role"))):
            is_doubtful = bool(DOUBTFUL.search(named))
            is_foreign = bool(FOREIGN.search(named)) or not FOREIGN_NAMES.isdisjoint(named.lower().split())
            doubtful, foreign = doubtful or is_doubtful, foreign or is_foreign
            aside = aside or is_foreign or is_doubtful and not in_main
        self.open.append(Element(tag, in_main, doubtful, out, aside, foreign, second))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in NEVER_TEXT:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        self.words.append(data)


def shared_lines(mine: list[int], other: list[int]) -> list[int]:
    """Positions of ``mine`` in a longest common subsequence with ``other``.

    The usual table of lengths is kept as one integer a row, with a bit for each
    line of ``other``: 0 where the length grows by one. Adding and masking whole
    integers gives the next row. Only some rows are kept; those between are made
    again on the way back through the table, so long pages need little memory.
    """
    both = set(mine) & set(other)
    places = [i for i, line in enumerate(mine) if line in both]
    columns = np.array([line for line in other if line in both], np.int64)
    ones = (1 << len(columns)) - 1

    def next_row(row: int, place: int) -> int:
        equal = np.packbits(columns == mine[place], bitorder="little").tobytes()
        here = row & int.from_bytes(equal, "little")
        return (row + here | row - here) & ones

    step = isqrt(len(places)) + 1
    parts = [places[at : at + step] for at in range(0, len(places), step)]
    kept = list(accumulate(parts, lambda row, part: reduce(next_row, part, row), initial=ones))
    found, column = [], len(columns) - 1
    for part, first in zip(reversed(parts), reversed(kept[:-1])):
        rows = list(accumulate(part, next_row, initial=first))
        for place, above, row in zip(reversed(part), rows[-2::-1], rows[:0:-1]):
            while column >= 0 and row >> column & 1:
                column -= 1
            if column >= 0 and above >> column & 1:
                found.append(place)
                column -= 1
    return found[::-1]


def page_key() -> Column:
    return F.struct("page_id", F.xxhash64("html").alias("html_hash"))


def undecided_lines(pages: DataFrame) -> DataFrame:
    """``page_id``, ``html_hash``, ``host``, ``path`` and the hashed ``lines``
    that markup doesn't decide, for pages that have any."""

    def rows(page_ids, urls, html_hashes, pages_html) -> Iterator[tuple]:
        for page_id, url, html_hash, html in zip(page_ids, urls, html_hashes, pages_html):
            lines = [xxhash.xxh3_64_intdigest(text) >> 1 for text, in_main in Lines(html or "").lines if not in_main]
            host, _, path = (url or "").partition("//")[2].partition("/")
            if lines and host:
                yield page_id, html_hash, host.lower(), re.split("[?#]", path)[0], lines

    schema = "page_id long, html_hash long, host string, path string, lines array<long>"
    return map_rows(pages.select("page_id", "url", F.xxhash64("html"), "html"), rows, schema)


def shared_with_neighbour(lines: DataFrame) -> DataFrame:
    """``key`` of a page and the positions in its ``lines`` that it shares with
    the nearest page of its host.

    All pages are put in one order of host and path, and joined with the places
    before and after their own, so a host of any size is spread over all tasks.
    Of these two neighbours, the one whose path has more in common is taken.
    """
    lines = written(lines, "page-lines")
    ranked = with_global_rank(lines, ["host", "path", "page_id", "html_hash"], "place")
    ranked = ranked.select(F.struct("page_id", "html_hash").alias("key"), "host", "path", "lines", "place")
    beside = ranked.select(
        F.explode(F.array(F.col("place") - 1, F.col("place") + 1)).alias("place"),
        F.col("host").alias("its_host"),
        F.struct("path", "lines").alias("neighbour"),
    )
    pairs = ranked.join(beside, "place").where(F.col("host") == F.col("its_host"))
    neighbours = pairs.groupBy("place").agg(
        F.first("key").alias("key"), F.first("path"), F.first("lines"), F.sort_array(F.collect_list("neighbour"))
    )

    def rows(keys, paths, all_lines, all_neighbours) -> Iterator[tuple]:
        for key, path, mine, others in zip(keys, paths, all_lines, all_neighbours):
            nearest = max(others, key=lambda other: len(commonprefix([path, other["path"]])))
            if shared := shared_lines(mine, nearest["lines"]):
                yield key, shared

    key = "struct<page_id:long,html_hash:long>"
    return map_rows(neighbours.drop("place"), rows, f"key {key}, shared array<int>")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page: its main lines, joined by
    line breaks. White space inside a line becomes one space. A page without
    html or without main text has an empty text."""
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    shared = written(shared_with_neighbour(undecided_lines(pages)).dropDuplicates(["key"]), "shared-lines")
    joined = pages.withColumn("key", page_key()).join(shared, "key", "left")

    def rows(page_ids, urls, pages_html, all_shared) -> Iterator[tuple]:
        for page_id, url, html, dropped in zip(page_ids, urls, pages_html, all_shared):
            lines = Lines(html or "").lines
            outside = [i for i, (_, in_main) in enumerate(lines) if not in_main]
            gone = {outside[i] for i in dropped or ()}
            yield page_id, url, "\n".join(text for i, (text, _) in enumerate(lines) if i not in gone)

    return map_rows(joined.select("page_id", "url", "html", "shared"), rows, "page_id long, url string, text string")
