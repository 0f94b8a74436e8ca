"""Main text of web pages, by wrappers inferred for each host.

Pages of one host come from few templates. Each page is a stream of block tags and texts; it is
aligned with those of its host seen before. Where streams disagree, an element becomes optional
or repeated and a text becomes a slot; the result is a regular expression without unions, kept
as one row per place in it. What stays the same text on pages with different articles belongs to
the template, and places that hold little but links are menus. Names of elements and of their
classes tell the other page furniture.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.common import landed, text_slices

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html "
    "legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
"""Elements that end a line of text."""

RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
"""Elements whose content holds no tags, none of which is article text."""

HIDDEN = frozenset("audio button canvas datalist noscript object select svg template video".split())

FURNITURE = frozenset("aside dialog footer form menu nav".split())

FOREIGN_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements advertising comment comments consent contentinfo cookie cookies disqus gdpr modal newsletter notice notices "
    "popup promo promotion recommended related replies reply respond share sharing social sponsor sponsored sponsors subscribe teaser teasers".split()
)
"""Words in class, id or role of elements that are no part of the article they may stand in."""

LAYOUT_NAMES = frozenset("alert banner breadcrumb breadcrumbs complementary footer header masthead menu nav navbar navigation search sidebar skip toolbar topbar widget widgets".split())
"""Such words for page layout; an article inside is one nevertheless."""

ENDED_BY = {
    "li": ("li", {"ul", "ol", "menu", "dir"}),
    "dt": ("dt dd", {"dl"}),
    "dd": ("dt dd", {"dl"}),
    "tr": ("tr td th caption", {"table"}),
    "td": ("td th", {"tr", "table"}),
    "th": ("td th", {"tr", "table"}),
}
"""Elements that end open ones of certain names, and where the search for these stops."""

DIFFERENT_ARTICLES = 5
"""Pages with different articles on which a text must be the same to count as the template's."""

LINKED = 0.8
"""Share of linked characters from which a place is a menu."""

STATE = 100_000
"""Places of wrappers that a task holds before it passes them on."""

TAG = re.compile(r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)|[!?/][^>]*(?:>|\Z))""", re.DOTALL)
NAMES = re.compile(r"""(?<![^\s"'])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in RAW}


@dataclass(slots=True)
class Element:
    """An open element. ``place`` numbers the names from the root to it."""

    tag: str
    place: int
    kept: bool = True
    layout: bool = False
    article: int = 0
    children: dict[int, int] | None = None


@dataclass(slots=True)
class Line:
    """A line of text, and how many of its characters are linked. ``article`` is 2 within an
    article, 1 within the page's main part, else 0."""

    place: int
    text: str
    linked: int
    kept: bool
    article: int


@lru_cache(maxsize=50_000)
def _place(parent: int, name: str) -> int:
    return int.from_bytes(blake2b(f"{parent} {name}".encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


@lru_cache(maxsize=10_000)
def _named(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """An element's name with its classes, and whether these hold foreign or layout names."""
    names = " ".join("".join(found[1:]) for found in NAMES.findall(attributes)).lower()
    words = set(re.split("[^a-z]+", names))
    return f"{tag} {re.sub('[0-9]+', '0', names)}".strip(), not words.isdisjoint(FOREIGN_NAMES), not words.isdisjoint(LAYOUT_NAMES)


class PageReader:
    """Reads a page into ``lines`` and ``elements``: (parent's place, place, name, how often it
    stands in this parent)."""

    def __init__(self, page: str):
        self.lines: list[Line] = []
        self.elements: list[tuple[int, int, str, int]] = []
        self._names: dict[int, str] = {}
        self._open = [Element("", 0, children={})]
        self._counts: dict[str, int] = {}
        self._text: list[str] = []
        self._linked = self._links = self._hidden = 0
        start = 0
        while found := TAG.search(page, start):
            if found.start() > start:
                self._add(page[start : found.start()])
            start = found.end()
            if found[2]:
                tag = found[2].lower()
                if found[1]:
                    self._end(tag)
                elif tag in RAW:
                    end = RAW_END[tag].search(page, start)
                    start = end.start() if end else len(page)
                else:
                    self._start(tag, found[3])
        self._add(page[start:])
        self._close(1)
        self._count_children(self._open[0])

    def _add(self, text: str) -> None:
        if not self._hidden:
            self._text.append(text)
            if self._links:
                self._linked += len(text)

    def _break(self) -> None:
        """Ends the line of text."""
        if self._text:
            text = " ".join(html.unescape("".join(self._text)).split())
            if text:
                inner = self._open[-1]
                self.lines.append(Line(inner.place, text, min(self._linked, len(text)), inner.kept, inner.article))
            self._text, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in HIDDEN:
            self._hidden += not attributes.endswith("/")
        elif tag == "a":
            self._links = 1
        elif tag == "br":
            self._add(" ")
        elif tag in BLOCKS:
            self._break()
            if self._counts.get("p"):
                self._end("p")
            if tag in ENDED_BY:
                ended, stop = ENDED_BY[tag]
                for depth in range(len(self._open) - 1, 0, -1):
                    if self._open[depth].tag in stop:
                        break
                    if self._open[depth].tag in ended:
                        self._close(depth)
                        break
            if tag == "hr":
                return
            name, foreign, layout = _named(tag, attributes)
            outer = self._open[-1]
            inner = Element(tag, _place(outer.place, name), outer.kept, outer.layout, outer.article)
            self._names[inner.place] = name
            if tag in ("article", "main"):
                inner.article = max(outer.article, 2 if tag == "article" else 1)
                inner.kept, inner.layout = (outer.kept or outer.layout) and not foreign, False
            elif tag in FURNITURE or foreign or (tag == "header" and not outer.article):
                inner.kept = inner.layout = False
            elif layout and outer.kept and outer.article < 2 and tag not in ("html", "body"):
                inner.kept, inner.layout = False, True
            if outer.children is None:
                outer.children = {}
            outer.children[inner.place] = outer.children.get(inner.place, 0) + 1
            self._open.append(inner)
            self._counts[tag] = self._counts.get(tag, 0) + 1

    def _end(self, tag: str) -> None:
        if tag in HIDDEN:
            self._hidden = max(0, self._hidden - 1)
        elif tag == "a":
            self._links = 0
        elif tag in BLOCKS:
            self._break()
            if self._counts.get(tag):
                depth = len(self._open) - 1
                while self._open[depth].tag != tag:
                    depth -= 1
                self._close(depth)

    def _close(self, depth: int) -> None:
        self._break()
        for element in self._open[depth:]:
            self._counts[element.tag] -= 1
            self._count_children(element)
        del self._open[depth:]

    def _count_children(self, element: Element) -> None:
        self.elements += [(element.place, place, self._names[place], times) for place, times in (element.children or {}).items()]


def infer_wrappers(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """The wrapper of each host, one row per place: the names of the elements from the root.

    ``host``, ``place``, ``parent`` and ``name``; ``optional`` (the parent also stands without
    it), ``repeated`` (several stand in one parent), and for places with text ``text``: one of
    ``template``, ``menu`` and ``slot``. Aligning gives the same wrapper in any order of pages,
    so each task aligns its own and the results are added up.
    """

    def align(batches):
        wrappers: dict[tuple[str, int], list] = {}
        for batch in text_slices(batches, "page"):
            for host, text in zip(batch.column("host").to_pylist(), batch.column("page").to_pylist()):
                _align(wrappers, host, PageReader(text))
                if len(wrappers) >= STATE:
                    yield _wrapper_rows(wrappers)
                    wrappers = {}
        if wrappers:
            yield _wrapper_rows(wrappers)

    aligned = _with_host(pages, url, page).select("host", "page").mapInArrow(align, ", ".join(f"{name} {kind}" for name, kind in WRAPPER.items()))
    sums = {"times": F.sum, "parents": F.sum, "most": F.max, "articles": F.bit_or, "lines": F.max, "low": F.min, "high": F.max, "characters": F.sum, "linked": F.sum, "parent": F.min, "name": F.min}
    places = landed(aligned.groupBy("host", "place").agg(*(add(name).alias(name) for name, add in sums.items())), "wrappers")
    outer = places.select("host", F.col("place").alias("parent"), F.col("times").alias("chances"))
    template = (F.col("lines") == 1) & (F.col("low") == F.col("high")) & (F.bit_count("articles") >= DIFFERENT_ARTICLES)
    menu = ~F.split("name", " ")[0].rlike("^(h[1-6]|p)$") & (F.col("most") > 1) & (F.col("linked") >= LINKED * F.col("characters"))
    return places.join(outer, ["host", "parent"], "left").select(
        "host",
        "place",
        "parent",
        "name",
        (F.col("parents") < F.col("chances")).alias("optional"),
        (F.col("most") > 1).alias("repeated"),
        F.when(F.col("lines") > 0, F.when(template, "template").when(menu, "menu").otherwise("slot")).alias("text"),
    )


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """The article on each page, without page furniture, adverts, forms and comments.

    Returns the key, the url, ``text`` (one line per block of the page, white space within made
    one blank, character references decoded) and ``n_chars``, one row per row of ``pages``; other
    columns are not read. Where a page marks articles or a main part, only text inside counts.
    Null and empty pages give an empty text. Pages without host share a wrapper.
    """
    noise = infer_wrappers(pages, url, page).where("text IN ('template', 'menu')").groupBy("host").agg(F.collect_set("place").alias("noise"))
    kept = _with_host(pages, url, page, F.col(key).alias("key"), F.col(url).alias("url")).join(noise, "host", "left")

    def extract(batches):
        for batch in text_slices(batches, "page"):
            texts = [_main_text(PageReader(text), set(places or ())) for text, places in zip(batch.column("page").to_pylist(), batch.column("noise").to_pylist())]
            found = [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("url"), *found], [key, url, "text", "n_chars"])

    types = {field: pages.schema[field].dataType.simpleString() for field in (key, url)}
    return kept.select("key", "url", "page", "noise").mapInArrow(extract, f"{key} {types[key]}, {url} {types[url]}, text string, n_chars long")


WRAPPER = {
    "host": "string",
    "place": "long",
    "parent": "long",
    "name": "string",
    "times": "long",
    "parents": "long",
    "most": "long",
    "articles": "long",
    "lines": "long",
    "low": "long",
    "high": "long",
    "characters": "long",
    "linked": "long",
}
"""What is known of a place while pages are aligned: how often it stood and in how many parents,
the most in one parent, a sketch of the articles around it, the most lines on one page, the least
and greatest digest of these, and their characters."""


def _with_host(pages: DataFrame, url: str, page: str, *more) -> DataFrame:
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), "://([^/?#]*)", 1))
    return pages.select(*more, host.alias("host"), F.coalesce(F.col(page), F.lit("")).alias("page"))


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _align(wrappers: dict[tuple[str, int], list], host: str, page: PageReader) -> None:
    """Aligns a page with its host's wrapper so far."""
    for parent, place, name, times in page.elements:
        known = wrappers.setdefault((host, place), [parent, name, 0, 0, 0, 0, 0, None, None, 0, 0])
        known[2] += times
        known[3] += 1
        known[4] = max(known[4], times)
    longest = max((line.text for line in page.lines if line.kept), key=len, default="")
    article = 1 << (_digest(longest) & 63)
    article -= (article >> 63) << 64
    lines: dict[int, list[Line]] = {}
    for line in page.lines:
        lines.setdefault(line.place, []).append(line)
    for place, found in lines.items():
        known = wrappers.setdefault((host, place), [0, "", 0, 0, 0, 0, 0, None, None, 0, 0])
        digest = _digest(found[0].text)
        known[5] |= article
        known[6] = max(known[6], len(found))
        known[7] = digest if known[7] is None else min(known[7], digest)
        known[8] = digest if known[8] is None else max(known[8], digest)
        known[9] += sum(len(line.text) for line in found)
        known[10] += sum(line.linked for line in found)


def _wrapper_rows(wrappers: dict[tuple[str, int], list]) -> pa.RecordBatch:
    columns = zip(*((*key, *known) for key, known in wrappers.items()))
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if WRAPPER[n] == "string" else pa.int64()) for c, n in zip(columns, WRAPPER)], list(WRAPPER))


def _main_text(page: PageReader, noise: set[int]) -> str:
    lines = [line for line in page.lines if line.kept and line.place not in noise]
    part = max((line.article for line in lines), default=0)
    return "\n".join(line.text for line in lines if line.article == part)
